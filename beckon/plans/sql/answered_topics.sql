-- The topics that each target member answered in, and the words written there.
SELECT snapshot, uid, topic, coalesce(sum(word_count), 0)::BIGINT AS words
FROM topic_answers SEMI JOIN snapshot_targets USING (snapshot, uid)
GROUP BY snapshot, uid, topic
