WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS node, vec_id, embedding::DOUBLE[] AS vector FROM embeddings
), usable AS MATERIALIZED (
    SELECT * FROM numbered
    WHERE len([x FOR x IN vector IF isfinite(x)]) = len(vector) AND len([x FOR x IN vector IF x <> 0]) > 0
), links AS MATERIALIZED (
    SELECT a.node, b.node AS other
    FROM usable a JOIN usable b ON a.node <> b.node AND list_cosine_similarity(a.vector, b.vector) >= 0.95
), reached(node, vec_id) AS (
    SELECT node, vec_id FROM numbered
    UNION
    SELECT links.other, reached.vec_id FROM reached JOIN links USING (node)
)
SELECT vec_id,
    (SELECT count(*) FROM links WHERE links.node = n.node) AS n_links,
    (SELECT min(vec_id) FROM reached WHERE reached.node = n.node) AS component_id,
    coalesce(vec_id = (SELECT min(vec_id) FROM reached WHERE reached.node = n.node), false) AS kept
FROM numbered n
