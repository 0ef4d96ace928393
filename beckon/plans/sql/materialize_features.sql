-- The acceptance statistics of each member and question at each cutoff.
SELECT snapshot, entity, id,
    avg(label) AS inv_mean, sum(label)::BIGINT AS inv_sum, stddev_samp(label) AS inv_std, count(*) AS inv_count
FROM entity_invites JOIN snapshots ON day BETWEEN cutoff - 22 AND cutoff
GROUP BY snapshot, entity, id
