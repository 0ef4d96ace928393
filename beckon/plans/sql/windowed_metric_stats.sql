-- The answer metrics of each member and question over the last 3, 7, 14 and 51 days.
SELECT snapshot, entity, id, window_days, count(*) AS ans_count,
    sum(is_excellent)::BIGINT AS is_excellent_sum, max(is_excellent) AS is_excellent_max,
    avg(is_excellent) AS is_excellent_mean,
    sum(is_recommended)::BIGINT AS is_recommended_sum, max(is_recommended) AS is_recommended_max,
    avg(is_recommended) AS is_recommended_mean,
    sum(is_roundtable)::BIGINT AS is_roundtable_sum, max(is_roundtable) AS is_roundtable_max,
    avg(is_roundtable) AS is_roundtable_mean,
    sum(has_image)::BIGINT AS has_image_sum, max(has_image) AS has_image_max,
    avg(has_image) AS has_image_mean,
    sum(has_video)::BIGINT AS has_video_sum, max(has_video) AS has_video_max,
    avg(has_video) AS has_video_mean,
    sum(word_count)::BIGINT AS word_count_sum, max(word_count) AS word_count_max,
    avg(word_count) AS word_count_mean,
    sum(likes)::BIGINT AS likes_sum, max(likes) AS likes_max, avg(likes) AS likes_mean,
    sum(unlikes)::BIGINT AS unlikes_sum, max(unlikes) AS unlikes_max, avg(unlikes) AS unlikes_mean,
    sum(comments)::BIGINT AS comments_sum, max(comments) AS comments_max, avg(comments) AS comments_mean,
    sum(bookmarks)::BIGINT AS bookmarks_sum, max(bookmarks) AS bookmarks_max,
    avg(bookmarks) AS bookmarks_mean,
    sum(thanks)::BIGINT AS thanks_sum, max(thanks) AS thanks_max, avg(thanks) AS thanks_mean,
    sum(reports)::BIGINT AS reports_sum, max(reports) AS reports_max, avg(reports) AS reports_mean,
    sum(unhelpful)::BIGINT AS unhelpful_sum, max(unhelpful) AS unhelpful_max,
    avg(unhelpful) AS unhelpful_mean,
    sum(downvotes)::BIGINT AS downvotes_sum, max(downvotes) AS downvotes_max,
    avg(downvotes) AS downvotes_mean,
    sum(delay_days)::BIGINT AS delay_days_sum, max(delay_days) AS delay_days_max,
    avg(delay_days) AS delay_days_mean
FROM (
    SELECT *, a_day - q_day AS delay_days, unnest([3, 7, 14, 51]) AS window_days
    FROM entity_answers JOIN question_profile_features USING (qid)
)
JOIN snapshots ON a_day BETWEEN cutoff - window_days + 1 AND cutoff
GROUP BY snapshot, entity, id, window_days
