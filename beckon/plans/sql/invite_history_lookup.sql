-- Each target with the acceptance statistics of its member and its question.
SELECT t.snapshot, line_no, qid, uid, label,
    u.inv_mean AS u_inv_mean, u.inv_sum AS u_inv_sum, u.inv_std AS u_inv_std, u.inv_count AS u_inv_count,
    q.inv_mean AS q_inv_mean, q.inv_sum AS q_inv_sum, q.inv_std AS q_inv_std, q.inv_count AS q_inv_count
FROM snapshot_targets AS t
LEFT JOIN materialize_features AS u ON u.snapshot = t.snapshot AND u.entity = 'member' AND u.id = uid
LEFT JOIN materialize_features AS q ON q.snapshot = t.snapshot AND q.entity = 'question' AND q.id = qid
