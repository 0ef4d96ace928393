-- The history-free features of each member.
WITH described AS (
    SELECT *,
        coalesce(interest_topics[list_position(interest_weights, list_max(interest_weights))], -1)
            AS top_interest
    FROM ingest_members
)
SELECT uid,
    CASE WHEN gender IS NOT NULL THEN (dense_rank() OVER (ORDER BY gender) - 1)::INT END AS gender_code,
    CASE WHEN visit_freq IS NOT NULL THEN (dense_rank() OVER (ORDER BY visit_freq) - 1)::INT END
        AS visit_freq_code,
    CASE WHEN flag_a IS NOT NULL THEN (dense_rank() OVER (ORDER BY flag_a) - 1)::INT END AS flag_a_code,
    CASE WHEN flag_b IS NOT NULL THEN (dense_rank() OVER (ORDER BY flag_b) - 1)::INT END AS flag_b_code,
    CASE WHEN flag_c IS NOT NULL THEN (dense_rank() OVER (ORDER BY flag_c) - 1)::INT END AS flag_c_code,
    CASE WHEN flag_d IS NOT NULL THEN (dense_rank() OVER (ORDER BY flag_d) - 1)::INT END AS flag_d_code,
    CASE WHEN flag_e IS NOT NULL THEN (dense_rank() OVER (ORDER BY flag_e) - 1)::INT END AS flag_e_code,
    CASE WHEN cat_a IS NOT NULL THEN (dense_rank() OVER (ORDER BY cat_a) - 1)::INT END AS cat_a_code,
    CASE WHEN cat_b IS NOT NULL THEN (dense_rank() OVER (ORDER BY cat_b) - 1)::INT END AS cat_b_code,
    CASE WHEN cat_c IS NOT NULL THEN (dense_rank() OVER (ORDER BY cat_c) - 1)::INT END AS cat_c_code,
    CASE WHEN cat_d IS NOT NULL THEN (dense_rank() OVER (ORDER BY cat_d) - 1)::INT END AS cat_d_code,
    CASE WHEN cat_e IS NOT NULL THEN (dense_rank() OVER (ORDER BY cat_e) - 1)::INT END AS cat_e_code,
    score,
    len(followed)::INT AS followed_count,
    len(interest_topics)::INT AS interest_count,
    (dense_rank() OVER (ORDER BY top_interest) - 1)::INT AS top_interest_code,
    coalesce(list_min(interest_weights), 0) AS interest_min,
    coalesce(list_max(interest_weights), 0) AS interest_max,
    coalesce(list_avg(interest_weights), 0) AS interest_mean,
    coalesce(list_stddev_pop(interest_weights), 0) AS interest_std,
    top_interest
FROM described
