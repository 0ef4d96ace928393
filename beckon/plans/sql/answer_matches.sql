-- Every pairing of an answer with an invitation of its author to that question, as known at each cutoff.
SELECT snapshot, uid, qid, aid, a_day, a_hour, day, hour, cutoff - day AS age
FROM ingest_answers
JOIN labelled_invites USING (uid, qid)
JOIN snapshots ON day BETWEEN cutoff - 53 AND cutoff AND a_day <= cutoff
