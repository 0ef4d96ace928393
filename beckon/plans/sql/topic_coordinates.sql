-- One row per topic with a usable vector and position in that vector.
SELECT id AS topic, generate_subscripts(embedding, 1) AS place, unnest(embedding) AS x
FROM ingest_embeddings
WHERE kind = 'topic'
