-- The popularity, quality and reach of each topic.
SELECT snapshot, topic,
    count(*) AS answer_count,
    coalesce(sum(likes), 0)::BIGINT AS likes,
    coalesce(sum(bookmarks), 0)::BIGINT AS bookmarks,
    coalesce(sum(thanks), 0)::BIGINT AS thanks,
    count(DISTINCT uid) AS member_count
FROM topic_answers
GROUP BY snapshot, topic
