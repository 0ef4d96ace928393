-- The mean vector of all words that each member wrote in a snapshot's activity window.
WITH written AS (
    SELECT snapshot, uid, unnest(body_words) AS word
    FROM ingest_answers JOIN snapshots ON a_day BETWEEN cutoff - 53 AND cutoff
    WHERE uid IS NOT NULL
)
SELECT snapshot, uid, any_value(words) AS words_used, list(mean ORDER BY place) AS text_mean
FROM (
    SELECT snapshot, uid, place, count(*) AS words, avg(x) AS mean
    FROM written JOIN word_coordinates USING (word)
    GROUP BY snapshot, uid, place
)
GROUP BY snapshot, uid
