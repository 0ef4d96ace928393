-- Every invitation with its member, question and pair features.
SELECT split, line_no, qid, uid, label, hour,
    m.* EXCLUDE (uid, top_interest), q.* EXCLUDE (qid, q_day), p.* EXCLUDE (uid, qid)
FROM ingest_invites
LEFT JOIN member_profile_features AS m USING (uid)
LEFT JOIN question_profile_features AS q USING (qid)
LEFT JOIN pair_topic_features AS p USING (uid, qid)
