-- The usable vectors of all three kinds.
WITH exported AS (
    SELECT 'topic' AS kind, 'T' AS prefix, * FROM topic_vectors
    UNION ALL SELECT 'word', 'W', * FROM word_vectors
    UNION ALL SELECT 'char', 'SW', * FROM char_vectors
), separated AS (
    SELECT kind, prefix, id, [e FOR e IN string_split(embedding, ' ') IF e <> ''] AS parts FROM exported
)
SELECT kind, id[len(prefix) + 1:]::INT AS id, parts::DOUBLE[] AS embedding
FROM separated
WHERE starts_with(id, prefix) AND regexp_full_match(id[len(prefix) + 1:], '[1-9][0-9]{0,8}')
    AND len(parts) = 64
    AND len([e FOR e IN parts IF regexp_full_match(e, '-?[0-9]{1,9}(\.[0-9]+)?([eE]-[0-9]+)?')]) = 64
