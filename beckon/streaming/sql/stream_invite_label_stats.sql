-- The acceptance statistics of each member and question over the latest 23 days.
SELECT entity, id, cutoff,
    avg(label) AS inv_mean, sum(label)::BIGINT AS inv_sum, stddev_samp(label) AS inv_std, count(*) AS inv_count
FROM (SELECT *, max(day) OVER () AS cutoff FROM entity_invites)
WHERE day >= cutoff - 22
GROUP BY entity, id, cutoff
