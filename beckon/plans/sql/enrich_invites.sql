-- Every invitation with its typed question and member.
SELECT i.* EXCLUDE (invite_time), q_day, q_hour, topics,
    m.* EXCLUDE (uid, keywords, volume_grade, heat_grade, signup_type, signup_platform)
FROM ingest_invites AS i
LEFT JOIN ingest_questions USING (qid)
LEFT JOIN ingest_members AS m USING (uid)
