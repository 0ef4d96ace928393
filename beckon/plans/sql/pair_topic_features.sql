-- The topics that the member and the question of each invited pair have in common.
SELECT uid, qid,
    count(f.topic)::INT AS followed_overlap,
    count(i.topic)::INT AS interest_overlap,
    coalesce(min(weight), 0) AS overlap_min,
    coalesce(max(weight), 0) AS overlap_max,
    coalesce(avg(weight), 0) AS overlap_mean,
    coalesce(stddev_pop(weight), 0) AS overlap_std
FROM (SELECT DISTINCT uid, qid FROM ingest_invites)
LEFT JOIN question_topics USING (qid)
LEFT JOIN followed_topics AS f USING (uid, topic)
LEFT JOIN member_interests AS i USING (uid, topic)
GROUP BY uid, qid
