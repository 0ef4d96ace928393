-- Each question's topic and title vectors, pooled position by position.
WITH by_topics AS (
    SELECT qid, list(mean ORDER BY place) AS topic_mean, list(total ORDER BY place) AS topic_sum,
        list(peak ORDER BY place) AS topic_max
    FROM (
        SELECT qid, place, avg(x) AS mean, sum(x) AS total, max(x) AS peak
        FROM question_topics JOIN topic_coordinates USING (topic)
        GROUP BY qid, place
    )
    GROUP BY qid
), by_title AS (
    SELECT qid, list(mean ORDER BY place) AS title_mean
    FROM (
        SELECT qid, place, avg(x) AS mean
        FROM (SELECT qid, unnest(title_words) AS word FROM ingest_questions) JOIN word_coordinates USING (word)
        GROUP BY qid, place
    )
    GROUP BY qid
)
SELECT qid, topic_mean, topic_sum, topic_max, title_mean
FROM questions LEFT JOIN by_topics USING (qid) LEFT JOIN by_title USING (qid)
