-- Everything but text_crc32, for which there is no SQL function.
WITH sized AS (
    SELECT doc_id, coalesce(strlen(text), 0) + 1 AS size FROM documents
), lined_up AS (
    SELECT *, sum(size) OVER (ORDER BY doc_id NULLS FIRST, size ROWS UNBOUNDED PRECEDING) - size AS start FROM sized
), cut AS (
    SELECT *, ((2 * start + size) * 16 // (2 * sum(size) OVER ()))::INTEGER AS shard FROM lined_up
)
SELECT doc_id, size, 'bytes' AS law, shard, row_number() OVER (PARTITION BY shard ORDER BY start) - 1 AS slot,
    NULL::INTEGER AS grown_shard, (start - min(start) OVER (PARTITION BY shard))::BIGINT AS byte_offset
FROM cut
