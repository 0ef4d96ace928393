-- How common each target's values are in its own snapshot's history. The rare group has a null name.
WITH cells AS (
    SELECT snapshot, is_target, line_no,
        unnest(['uid', 'qid', 'hour', 'weekday', 'visit_freq', 'cat_a', 'cat_c', 'cat_d']) AS field,
        unnest([uid, qid, hour::TEXT, (day % 7)::TEXT, visit_freq, cat_a, cat_c, cat_d]) AS value
    FROM (
        SELECT snapshot, true AS is_target, line_no, uid, qid, day, hour FROM snapshot_targets
        UNION ALL SELECT snapshot, false, line_no, uid, qid, day, hour
        FROM labelled_invites JOIN snapshots ON day BETWEEN cutoff - 22 AND cutoff
    )
    LEFT JOIN members USING (uid)
), grouped AS (
    SELECT *,
        CASE WHEN count_if(NOT is_target) OVER (PARTITION BY snapshot, field, value) >= 2 THEN value END AS name
    FROM cells
), sized AS (
    SELECT *, nullif(count_if(NOT is_target) OVER (PARTITION BY snapshot, field, name), 0) AS n FROM grouped
), scaled AS (
    SELECT *, name IS NULL AS rare, (n - min(n) OVER f) / nullif(max(n) OVER f - min(n) OVER f, 0) AS freq
    FROM sized
    WINDOW f AS (PARTITION BY snapshot, field)
)
SELECT snapshot, line_no,
    max(rare) FILTER (field = 'uid') AS uid_rare,
    max(freq) FILTER (field = 'uid') AS uid_freq,
    max(rare) FILTER (field = 'qid') AS qid_rare,
    max(freq) FILTER (field = 'qid') AS qid_freq,
    max(rare) FILTER (field = 'hour') AS hour_rare,
    max(freq) FILTER (field = 'hour') AS hour_freq,
    max(rare) FILTER (field = 'weekday') AS weekday_rare,
    max(freq) FILTER (field = 'weekday') AS weekday_freq,
    max(rare) FILTER (field = 'visit_freq') AS visit_freq_rare,
    max(freq) FILTER (field = 'visit_freq') AS visit_freq_freq,
    max(rare) FILTER (field = 'cat_a') AS cat_a_rare,
    max(freq) FILTER (field = 'cat_a') AS cat_a_freq,
    max(rare) FILTER (field = 'cat_c') AS cat_c_rare,
    max(freq) FILTER (field = 'cat_c') AS cat_c_freq,
    max(rare) FILTER (field = 'cat_d') AS cat_d_rare,
    max(freq) FILTER (field = 'cat_d') AS cat_d_freq
FROM scaled
WHERE is_target
GROUP BY snapshot, line_no
