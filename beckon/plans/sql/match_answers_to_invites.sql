-- Every answer with its question and each invitation of its author to that question.
SELECT aid, qid, uid, a_day, a_hour, coalesce(topics, []) AS topics, a_day - q_day AS delay_days,
    line_no, day, hour, label
FROM ingest_answers
LEFT JOIN ingest_questions USING (qid)
LEFT JOIN labelled_invites USING (uid, qid)
