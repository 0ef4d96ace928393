-- The cosines between each target question's topics and three topic sets of its member.
WITH by_answered AS (
    SELECT snapshot, uid, list(mean ORDER BY place) AS answered
    FROM (
        SELECT snapshot, uid, place, avg(x) AS mean
        FROM answered_topics JOIN topic_coordinates USING (topic)
        GROUP BY snapshot, uid, place
    )
    GROUP BY snapshot, uid
), sides AS (
    SELECT snapshot, uid, qid, topic_mean AS asked, followed_mean AS followed, interest_mean AS liked, answered
    FROM (SELECT DISTINCT snapshot, uid, qid FROM snapshot_targets)
    LEFT JOIN question_embeddings USING (qid)
    LEFT JOIN user_interest_embeddings USING (uid)
    LEFT JOIN by_answered USING (snapshot, uid)
)
SELECT snapshot, uid, qid,
    list_dot_product(asked, followed)
        / nullif(sqrt(list_dot_product(asked, asked) * list_dot_product(followed, followed)), 0)
        AS cos_followed,
    list_dot_product(asked, liked)
        / nullif(sqrt(list_dot_product(asked, asked) * list_dot_product(liked, liked)), 0)
        AS cos_interest,
    list_dot_product(asked, answered)
        / nullif(sqrt(list_dot_product(asked, asked) * list_dot_product(answered, answered)), 0)
        AS cos_answered
FROM sides
