-- The errors of past acceptance rates as probabilities for the training week.
WITH week AS (
    SELECT *,
        (SELECT coalesce(avg(label), 0.5) FROM labelled_invites WHERE day BETWEEN 3838 AND 3860) AS overall
    FROM invite_history_lookup
    WHERE snapshot = 'train'
), scored AS (
    SELECT label, unnest(['overall_rate', 'member_rate', 'question_rate']) AS predictor,
        unnest([overall, coalesce(u_inv_mean, overall), coalesce(q_inv_mean, overall)]) AS p
    FROM week
)
SELECT predictor, count(label) AS row_count,
    avg(-ln(greatest(if(label = 1, p, 1 - p), 1e-15))) FILTER (label IS NOT NULL) AS log_loss,
    avg((p - label) ** 2) AS mse, avg(abs(p - label)) AS mae, avg(((p > 0.5) = (label = 1))::INT) AS accuracy
FROM (SELECT unnest(['overall_rate', 'member_rate', 'question_rate']) AS predictor)
LEFT JOIN scored USING (predictor)
GROUP BY predictor
