-- Each labelled invitation once for its member and once for its question.
SELECT 'member' AS entity, uid AS id, day, label FROM labelled_invites
UNION ALL SELECT 'question', qid, day, label FROM labelled_invites
