-- Every invitation with the ranks of its ids among all questions and all members.
SELECT split, line_no, qid, uid, qid_code, uid_code
FROM ingest_invites
LEFT JOIN (SELECT qid, row_number() OVER (ORDER BY qid) - 1 AS qid_code FROM questions) USING (qid)
LEFT JOIN (SELECT uid, row_number() OVER (ORDER BY uid) - 1 AS uid_code FROM members) USING (uid)
