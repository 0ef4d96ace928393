-- For each day, the labels that disagree with the answers.
SELECT day, count(*) AS invitations, count(*) FILTER (label = 1) AS accepted,
    count(*) FILTER (label = 1 AND NOT answered) AS accepted_unanswered,
    count(*) FILTER (label = 0 AND answered) AS declined_answered
FROM (
    SELECT day, label, EXISTS (
        SELECT 1 FROM ingest_answers AS a
        WHERE a.uid = i.uid AND a.qid = i.qid AND 24 * (a_day - day) + a_hour - hour BETWEEN 0 AND 168
    ) AS answered
    FROM labelled_invites AS i
    WHERE day IS NOT NULL
)
GROUP BY day
