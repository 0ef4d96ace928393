-- For each question to score, the 20 members with the greatest interest in one of its topics.
WITH best AS (
    SELECT qid, uid, first(topic ORDER BY weight DESC, topic) AS topic, max(weight) AS strength
    FROM question_topics SEMI JOIN invites_eval USING (qid) JOIN member_interests USING (topic)
    WHERE weight > 0
    GROUP BY qid, uid
)
SELECT qid, (row_number() OVER (PARTITION BY qid ORDER BY strength DESC, uid))::INT AS position,
    uid, topic, strength
FROM best
QUALIFY position <= 20
