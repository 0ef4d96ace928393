-- The topics of each target question that its member has answered in.
SELECT snapshot, uid, qid,
    coalesce(list(topic ORDER BY topic) FILTER (words IS NOT NULL), []) AS shared_topics,
    coalesce(list(words ORDER BY topic) FILTER (words IS NOT NULL), []) AS shared_words,
    count(words)::INT AS answered_overlap
FROM (SELECT DISTINCT snapshot, uid, qid FROM snapshot_targets)
LEFT JOIN question_topics USING (qid)
LEFT JOIN answered_topics USING (snapshot, uid, topic)
GROUP BY snapshot, uid, qid
