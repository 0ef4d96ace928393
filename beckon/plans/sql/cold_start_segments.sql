-- Whether each target's member and question had been invited by the cutoff.
SELECT snapshot, line_no, qid, uid,
    if(EXISTS (SELECT 1 FROM labelled_invites AS i WHERE i.uid = t.uid AND i.day <= cutoff), 'ou', 'nu')
    || if(EXISTS (SELECT 1 FROM labelled_invites AS i WHERE i.qid = t.qid AND i.day <= cutoff), 'oq', 'nq')
    AS segment
FROM snapshot_targets AS t JOIN snapshots USING (snapshot)
