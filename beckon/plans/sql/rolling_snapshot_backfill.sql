-- Each invitation with the acceptance statistics of the 23 days before its own day.
WITH rolled AS (
    SELECT entity, id, day + ahead AS for_day,
        avg(label) AS inv_mean, sum(label)::BIGINT AS inv_sum,
        stddev_samp(label) AS inv_std, count(*) AS inv_count
    FROM (SELECT *, unnest(generate_series(1, 23)) AS ahead FROM entity_invites)
    GROUP BY entity, id, for_day
)
SELECT split, line_no, qid, uid, day,
    u.inv_mean AS u_inv_mean, u.inv_sum AS u_inv_sum, u.inv_std AS u_inv_std, u.inv_count AS u_inv_count,
    q.inv_mean AS q_inv_mean, q.inv_sum AS q_inv_sum, q.inv_std AS q_inv_std, q.inv_count AS q_inv_count
FROM ingest_invites
LEFT JOIN rolled AS u ON u.for_day = day AND u.entity = 'member' AND u.id = uid
LEFT JOIN rolled AS q ON q.for_day = day AND q.entity = 'question' AND q.id = qid
