-- The default snapshots and their cutoff days.
SELECT * FROM (VALUES ('train', 3860), ('eval', 3867)) AS s(snapshot, cutoff)
