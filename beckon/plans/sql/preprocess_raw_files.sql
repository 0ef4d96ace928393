-- What loading each export reads, flags and writes.
WITH dated AS (
    SELECT 'invites' AS table_name, count(*) AS total, count(day) AS sound, min(day) AS low, max(day) AS high
    FROM labelled_invites
    UNION ALL
    SELECT 'invites_eval', count(*), count(day), min(day), max(day) FROM ingest_invites WHERE split = 'eval'
    UNION ALL SELECT 'members', count(*), count(*), NULL, NULL FROM members
    UNION ALL SELECT 'questions', count(*), count(q_day), min(q_day), max(q_day) FROM ingest_questions
    UNION ALL SELECT 'answers', count(*), count(a_day), min(a_day), max(a_day) FROM ingest_answers
), vectors AS (
    SELECT *, (SELECT count(*) FROM ingest_embeddings AS e WHERE e.kind = v.kind) AS sound
    FROM (
        SELECT 'topic' AS kind, count(*) AS total FROM topic_vectors
        UNION ALL SELECT 'word', count(*) FROM word_vectors
        UNION ALL SELECT 'char', count(*) FROM char_vectors
    ) AS v
)
SELECT table_name, total AS rows_read, total - sound AS rows_flawed, total AS rows_written,
    low AS first_day, high AS last_day
FROM dated
UNION ALL SELECT kind || '_vectors', total, total - sound, sound, NULL, NULL FROM vectors
