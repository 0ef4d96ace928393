-- The invitations that each snapshot is to predict.
SELECT split AS snapshot, * EXCLUDE (split)
FROM ingest_invites
WHERE split = 'eval' OR day BETWEEN 3861 AND 3867
