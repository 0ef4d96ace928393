-- For each question to score, the 20 members with the most answers in one of its topics.
WITH strengths AS (
    SELECT uid, topic, count(DISTINCT aid) AS strength
    FROM topic_answers
    WHERE snapshot = 'eval' AND uid IS NOT NULL
    GROUP BY uid, topic
), best AS (
    SELECT qid, uid, arg_min(topic, (-strength, topic)) AS topic, max(strength) AS strength
    FROM question_topics SEMI JOIN invites_eval USING (qid) JOIN strengths USING (topic)
    GROUP BY qid, uid
)
SELECT qid, (row_number() OVER (PARTITION BY qid ORDER BY strength DESC, uid))::INT AS position,
    uid, topic, strength
FROM best
QUALIFY position <= 20
