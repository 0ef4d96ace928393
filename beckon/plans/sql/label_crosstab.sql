-- Accepted and declined invitations by four member features.
WITH described AS (
    SELECT label, gender, visit_freq, flag_a,
        CASE
            WHEN score <= 0 THEN score WHEN score < 1 THEN NULL
            WHEN score <= 10 THEN 1 WHEN score <= 100 THEN 2 WHEN score <= 200 THEN 3 WHEN score <= 300 THEN 4
            WHEN score <= 400 THEN NULL
            WHEN score <= 500 THEN 5 WHEN score <= 600 THEN 6 WHEN score > 600 THEN 7
        END AS score_bucket
    FROM invites LEFT JOIN members USING (uid)
)
SELECT feature, text_value, number_value,
    count(*) FILTER (label = 1) AS accepted, count(*) FILTER (label = 0) AS declined
FROM (
    SELECT 'gender' AS feature, gender AS text_value, NULL::DOUBLE AS number_value, label FROM described
    UNION ALL SELECT 'visit_freq', visit_freq, NULL, label FROM described
    UNION ALL SELECT 'flag_a', NULL, flag_a, label FROM described
    UNION ALL SELECT 'score_bucket', NULL, score_bucket, label FROM described
)
GROUP BY feature, text_value, number_value
