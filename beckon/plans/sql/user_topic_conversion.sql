-- Acceptance measures rolled up to each target member; a missing measure counts as 0.
WITH measured AS (
    SELECT snapshot, uid, coalesce(accept_rate, 0) AS accept, coalesce(decline_rate, 0) AS decline,
        coalesce(inv_sum, 0) AS inv_sum, coalesce(inv_std, 0) AS inv_std, coalesce(inv_count, 0) AS inv_count
    FROM answered_topics LEFT JOIN topic_conversion USING (snapshot, topic)
)
SELECT snapshot, uid,
    sum(accept) AS u_topic_accept_sum, avg(accept) AS u_topic_accept_mean,
    max(accept) AS u_topic_accept_max, min(accept) AS u_topic_accept_min,
    stddev_samp(accept) AS u_topic_accept_std,
    sum(decline) AS u_topic_decline_sum, avg(decline) AS u_topic_decline_mean,
    max(decline) AS u_topic_decline_max, min(decline) AS u_topic_decline_min,
    stddev_samp(decline) AS u_topic_decline_std,
    sum(inv_sum)::BIGINT AS u_topic_inv_sum_sum, avg(inv_sum) AS u_topic_inv_sum_mean,
    max(inv_sum) AS u_topic_inv_sum_max, min(inv_sum) AS u_topic_inv_sum_min,
    stddev_samp(inv_sum) AS u_topic_inv_sum_std,
    sum(inv_std) AS u_topic_inv_std_sum, avg(inv_std) AS u_topic_inv_std_mean,
    max(inv_std) AS u_topic_inv_std_max, min(inv_std) AS u_topic_inv_std_min,
    stddev_samp(inv_std) AS u_topic_inv_std_std,
    sum(inv_count)::BIGINT AS u_topic_inv_count_sum, avg(inv_count) AS u_topic_inv_count_mean,
    max(inv_count) AS u_topic_inv_count_max, min(inv_count) AS u_topic_inv_count_min,
    stddev_samp(inv_count) AS u_topic_inv_count_std
FROM measured
GROUP BY snapshot, uid
