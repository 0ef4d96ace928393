-- How often each invitation's member is invited at that hour.
SELECT split, line_no, uid, hour, nullif(count(hour) OVER (PARTITION BY split, uid, hour), 0) AS u_hour_count
FROM ingest_invites
