-- Each target member's answered topics and words as two lists.
SELECT snapshot, uid, list(topic ORDER BY topic) AS topics, list(words ORDER BY topic) AS words
FROM answered_topics
GROUP BY snapshot, uid
