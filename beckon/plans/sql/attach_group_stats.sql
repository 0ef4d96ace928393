-- The totals of each answer's author and question.
SELECT aid, qid, uid,
    CASE WHEN uid IS NOT NULL THEN max(a_day) OVER (PARTITION BY uid) END AS u_last_answer_day,
    CASE WHEN uid IS NOT NULL THEN avg(a_hour) OVER (PARTITION BY uid) END AS u_mean_hour,
    count(DISTINCT aid) OVER (PARTITION BY qid) AS q_answers,
    max(a_day) OVER (PARTITION BY qid) AS q_last_answer_day
FROM ingest_answers
