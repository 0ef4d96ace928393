-- One row per question and distinct topic.
SELECT DISTINCT qid, unnest(topics) AS topic FROM ingest_questions
