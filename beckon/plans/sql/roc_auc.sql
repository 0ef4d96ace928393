-- The area under the ROC curve of three simple predictors, by the rank-sum formula.
WITH week AS (
    SELECT label, segment,
        unnest(['reputation', 'member_rate', 'question_rate']) AS predictor,
        unnest([score, u_inv_sum / u_inv_count, q_inv_sum / q_inv_count]) AS value
    FROM invite_history_lookup
    JOIN cold_start_segments USING (snapshot, line_no, uid)
    LEFT JOIN members USING (uid)
    WHERE snapshot = 'train'
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY predictor, segment ORDER BY value)
        + (count(*) OVER (PARTITION BY predictor, segment, value) - 1) / 2 AS mean_rank
    FROM (SELECT label, predictor, value, unnest(['all', segment]) AS segment FROM week WHERE value IS NOT NULL)
)
SELECT predictor, segment, count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
    (sum(mean_rank * label) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
FROM ranked
GROUP BY predictor, segment
