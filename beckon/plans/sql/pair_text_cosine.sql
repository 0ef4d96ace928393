-- The cosines between each target question's topics and title and the text its member has written.
SELECT snapshot, uid, qid,
    list_dot_product(topic_mean, text_mean)
        / nullif(sqrt(list_dot_product(topic_mean, topic_mean) * list_dot_product(text_mean, text_mean)), 0)
        AS cos_topics,
    list_dot_product(title_mean, text_mean)
        / nullif(sqrt(list_dot_product(title_mean, title_mean) * list_dot_product(text_mean, text_mean)), 0)
        AS cos_title
FROM (SELECT DISTINCT snapshot, uid, qid FROM snapshot_targets)
LEFT JOIN question_embeddings USING (qid)
LEFT JOIN user_answer_text_embeddings USING (snapshot, uid)
