-- The rows, positives and days in each window of each snapshot.
WITH staged AS (
    SELECT snapshot, unnest(['targets', 'assembled']) AS stage, label, day FROM snapshot_targets
    UNION ALL SELECT snapshot, 'invite_history', label, day
    FROM labelled_invites JOIN snapshots ON day BETWEEN cutoff - 22 AND cutoff
    UNION ALL SELECT snapshot, 'conversion_history', label, day
    FROM labelled_invites JOIN snapshots ON day BETWEEN cutoff - 23 AND cutoff
    UNION ALL SELECT snapshot, 'answer_history', NULL, a_day
    FROM delayed_answers JOIN snapshots ON a_day BETWEEN cutoff - 50 AND cutoff
    UNION ALL SELECT snapshot, 'topic_history', NULL, a_day
    FROM ingest_answers JOIN snapshots ON a_day BETWEEN cutoff - 53 AND cutoff
), stages AS (
    SELECT snapshot, unnest(
        ['targets', 'assembled', 'invite_history', 'conversion_history', 'answer_history', 'topic_history']
    ) AS stage
    FROM snapshots
)
SELECT snapshot, stage, count(staged.stage) AS row_count,
    CASE WHEN stage IN ('invite_history', 'conversion_history')
        OR stage IN ('targets', 'assembled') AND snapshot = 'train'
    THEN count(*) FILTER (label = 1) END AS accepted,
    min(day) AS first_day, max(day) AS last_day
FROM stages LEFT JOIN staged USING (snapshot, stage)
GROUP BY snapshot, stage
