-- The days since each target's member last answered a question they were invited to.
SELECT snapshot, line_no, uid, day, u_last_answer_day, day - u_last_answer_day AS u_recency_days
FROM snapshot_targets
LEFT JOIN (SELECT snapshot, uid, max(a_day) AS u_last_answer_day FROM answer_matches GROUP BY snapshot, uid)
    USING (snapshot, uid)
