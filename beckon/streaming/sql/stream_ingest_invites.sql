-- Where each streamed invitation ends up.
SELECT line_no, if(day IS NULL, 'quarantine', 'typed') AS destination, qid, uid, invite_time, day, hour, label
FROM labelled_invites
