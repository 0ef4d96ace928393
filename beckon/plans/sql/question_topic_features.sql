-- Topic measures rolled up to each question, skipping the topics that lack them.
WITH measures AS (
    SELECT *, answer_count AS answers, accept_rate AS accept, decline_rate AS decline
    FROM topic_answer_stats FULL JOIN topic_conversion USING (snapshot, topic)
)
SELECT snapshot, qid,
    sum(answers)::BIGINT AS q_topic_answers_sum, avg(answers) AS q_topic_answers_mean,
    max(answers) AS q_topic_answers_max, min(answers) AS q_topic_answers_min,
    stddev_samp(answers) AS q_topic_answers_std,
    sum(likes)::BIGINT AS q_topic_likes_sum, avg(likes) AS q_topic_likes_mean,
    max(likes) AS q_topic_likes_max, min(likes) AS q_topic_likes_min,
    stddev_samp(likes) AS q_topic_likes_std,
    sum(bookmarks)::BIGINT AS q_topic_bookmarks_sum, avg(bookmarks) AS q_topic_bookmarks_mean,
    max(bookmarks) AS q_topic_bookmarks_max, min(bookmarks) AS q_topic_bookmarks_min,
    stddev_samp(bookmarks) AS q_topic_bookmarks_std,
    sum(thanks)::BIGINT AS q_topic_thanks_sum, avg(thanks) AS q_topic_thanks_mean,
    max(thanks) AS q_topic_thanks_max, min(thanks) AS q_topic_thanks_min,
    stddev_samp(thanks) AS q_topic_thanks_std,
    sum(accept) AS q_topic_accept_sum, avg(accept) AS q_topic_accept_mean,
    max(accept) AS q_topic_accept_max, min(accept) AS q_topic_accept_min,
    stddev_samp(accept) AS q_topic_accept_std,
    sum(decline) AS q_topic_decline_sum, avg(decline) AS q_topic_decline_mean,
    max(decline) AS q_topic_decline_max, min(decline) AS q_topic_decline_min,
    stddev_samp(decline) AS q_topic_decline_std,
    avg(inv_std) AS q_topic_inv_std_mean,
    avg(inv_sum) AS q_topic_inv_sum_mean,
    avg(inv_count) AS q_topic_inv_count_mean
FROM question_topics JOIN measures USING (topic)
GROUP BY snapshot, qid
