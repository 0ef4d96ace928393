-- Both invitation logs with day and hour.
SELECT split, line_no, qid, uid, invite_time,
    CASE WHEN readable THEN split_part(invite_time, '-H', 1)[2:]::INT END AS day,
    CASE WHEN readable THEN split_part(invite_time, '-H', 2)::INT END AS hour,
    label
FROM (
    SELECT *, regexp_full_match(invite_time, 'D[0-9]{1,5}-H([01]?[0-9]|2[0-3])') AS readable
    FROM (SELECT 'train' AS split, * FROM invites UNION ALL SELECT 'eval', *, NULL FROM invites_eval)
)
