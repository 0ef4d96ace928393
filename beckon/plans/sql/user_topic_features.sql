-- Topic measures rolled up to each target member, and the topics they cover per answer.
WITH measured AS (
    SELECT *, answer_count AS answers, coalesce(accept_rate, 0) AS accept
    FROM answered_topics
    JOIN topic_answer_stats USING (snapshot, topic)
    LEFT JOIN topic_conversion USING (snapshot, topic)
), written AS (
    SELECT snapshot, uid, count(*) AS answer_rows
    FROM delayed_answers JOIN snapshots ON a_day BETWEEN cutoff - 50 AND cutoff
    GROUP BY snapshot, uid
)
SELECT snapshot, uid,
    sum(answers)::BIGINT AS u_topic_answers_sum, avg(answers) AS u_topic_answers_mean,
    max(answers) AS u_topic_answers_max, min(answers) AS u_topic_answers_min,
    stddev_samp(answers) AS u_topic_answers_std,
    sum(likes)::BIGINT AS u_topic_likes_sum, avg(likes) AS u_topic_likes_mean,
    max(likes) AS u_topic_likes_max, min(likes) AS u_topic_likes_min,
    stddev_samp(likes) AS u_topic_likes_std,
    sum(bookmarks)::BIGINT AS u_topic_bookmarks_sum, avg(bookmarks) AS u_topic_bookmarks_mean,
    max(bookmarks) AS u_topic_bookmarks_max, min(bookmarks) AS u_topic_bookmarks_min,
    stddev_samp(bookmarks) AS u_topic_bookmarks_std,
    sum(thanks)::BIGINT AS u_topic_thanks_sum, avg(thanks) AS u_topic_thanks_mean,
    max(thanks) AS u_topic_thanks_max, min(thanks) AS u_topic_thanks_min,
    stddev_samp(thanks) AS u_topic_thanks_std,
    sum(accept) AS u_topic_accept_sum, avg(accept) AS u_topic_accept_mean,
    max(accept) AS u_topic_accept_max, min(accept) AS u_topic_accept_min,
    stddev_samp(accept) AS u_topic_accept_std,
    count(*) AS u_topic_count,
    count(*) / any_value(answer_rows) AS u_topics_per_answer
FROM measured LEFT JOIN written USING (snapshot, uid)
GROUP BY snapshot, uid
