-- How many days after a question each member answers it.
SELECT snapshot, uid,
    avg(delay_days) AS u_delay_mean, sum(delay_days)::BIGINT AS u_delay_sum,
    max(delay_days) AS u_delay_max, min(delay_days) AS u_delay_min
FROM delayed_answers JOIN snapshots ON a_day BETWEEN cutoff - 53 AND cutoff
WHERE uid IS NOT NULL AND delay_days < 100
GROUP BY snapshot, uid
