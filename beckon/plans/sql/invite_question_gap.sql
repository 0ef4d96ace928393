-- The weekdays of each invitation and its question, and the time between them.
SELECT split, line_no, qid, day % 7 AS weekday, q_day % 7 AS q_weekday,
    day - q_day AS gap_days, hour - q_hour + 23 AS gap_hours
FROM ingest_invites LEFT JOIN ingest_questions USING (qid)
