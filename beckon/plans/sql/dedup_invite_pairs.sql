-- The first logged invitation of each member and question.
SELECT uid, qid, split, line_no, invite_time, label
FROM ingest_invites
QUALIFY row_number() OVER (PARTITION BY uid, qid ORDER BY split = 'eval', line_no) = 1
