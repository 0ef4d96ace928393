-- Each answer of a snapshot's activity window, once for every distinct topic of its question.
SELECT snapshot, topic, a.*
FROM ingest_answers AS a
JOIN question_topics USING (qid)
JOIN snapshots ON a_day BETWEEN cutoff - 53 AND cutoff
