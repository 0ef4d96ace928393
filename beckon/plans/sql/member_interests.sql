-- One row per member and interest.
SELECT uid, unnest(interest_topics) AS topic, unnest(interest_weights) AS weight FROM ingest_members
