-- The first answer within seven days of each invitation.
SELECT line_no, i.qid, i.uid, aid IS NOT NULL AS answered, aid, 24 * (a_day - day) + a_hour - hour AS lag_hours
FROM labelled_invites AS i
LEFT JOIN ingest_answers AS a
    ON a.uid = i.uid AND a.qid = i.qid AND 24 * (a_day - day) + a_hour - hour BETWEEN 0 AND 168
WHERE day IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY line_no ORDER BY lag_hours, aid) = 1
