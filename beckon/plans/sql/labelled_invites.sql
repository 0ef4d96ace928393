-- The typed invitations that have a label.
SELECT * EXCLUDE (split) FROM ingest_invites WHERE split = 'train'
