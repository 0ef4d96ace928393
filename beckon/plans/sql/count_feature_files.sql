-- Every invitation with raw categories, list lengths, overlap counts and the question's age.
SELECT split, line_no, qid, uid, invite_time, label, day,
    gender, visit_freq, flag_a, flag_b, flag_c, flag_d, flag_e, cat_a, cat_b, cat_c, cat_d, cat_e, score,
    len(followed)::INT AS followed_count, len(interest_topics)::INT AS interest_count,
    title_char_count, title_word_count, desc_char_count, desc_word_count, topic_count,
    followed_overlap, interest_overlap, day - q_day AS gap_days
FROM ingest_invites
LEFT JOIN ingest_members USING (uid)
LEFT JOIN question_profile_features USING (qid)
LEFT JOIN pair_topic_features USING (uid, qid)
