-- Daily totals per topic, counting each answer once.
SELECT topic, a_day AS day,
    count(*) AS answer_count,
    coalesce(sum(likes), 0)::BIGINT AS likes,
    coalesce(sum(bookmarks), 0)::BIGINT AS bookmarks,
    coalesce(sum(thanks), 0)::BIGINT AS thanks
FROM (SELECT DISTINCT aid, qid, a_day, likes, bookmarks, thanks FROM ingest_answers WHERE a_day IS NOT NULL)
JOIN question_topics USING (qid)
GROUP BY topic, a_day
