-- The members and questions seen by each cutoff, and their first day in either log.
SELECT snapshot, entity, id, min(day) AS first_invite_day, min(a_day) AS first_answer_day
FROM (
    SELECT entity, id, day FROM entity_invites
    UNION ALL BY NAME SELECT entity, id, a_day FROM entity_answers
)
JOIN snapshots ON coalesce(day, a_day) <= cutoff
GROUP BY snapshot, entity, id
