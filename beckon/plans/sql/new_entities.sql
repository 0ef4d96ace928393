-- The target members and questions that were never invited by the cutoff.
SELECT snapshot, entity, id, count(*) AS target_rows, count(first_answer_day) > 0 AS known_from_answers
FROM (
    SELECT snapshot, 'member' AS entity, uid AS id FROM snapshot_targets
    UNION ALL SELECT snapshot, 'question', qid FROM snapshot_targets
)
LEFT JOIN known_entities USING (snapshot, entity, id)
WHERE first_invite_day IS NULL
GROUP BY snapshot, entity, id
