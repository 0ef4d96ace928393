-- The answers to known questions, with the days from question to answer.
SELECT a.*, a_day - q_day AS delay_days FROM ingest_answers AS a JOIN ingest_questions USING (qid)
