-- One row per member and distinct followed topic.
SELECT DISTINCT uid, unnest(followed) AS topic FROM ingest_members
