-- Each answer once for its author, if known, and once for its question.
SELECT 'member' AS entity, uid AS id, * FROM ingest_answers WHERE uid IS NOT NULL
UNION ALL SELECT 'question', qid, * FROM ingest_answers
