-- How each target member's words spread over topics.
SELECT snapshot, uid, count(*) AS topic_count,
    min(words) AS words_min, max(words) AS words_max, avg(words) AS words_mean, stddev_pop(words) AS words_std,
    first(topic ORDER BY words DESC, topic) AS top_topic
FROM answered_topics
GROUP BY snapshot, uid
