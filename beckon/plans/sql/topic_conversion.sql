-- How often invitations to each topic's questions are accepted.
SELECT snapshot, topic, avg(label) AS accept_rate, 1 - avg(label) AS decline_rate,
    sum(label)::BIGINT AS inv_sum, stddev_samp(label) AS inv_std, count(*) AS inv_count
FROM labelled_invites
JOIN question_topics USING (qid)
JOIN snapshots ON day BETWEEN cutoff - 23 AND cutoff
GROUP BY snapshot, topic
