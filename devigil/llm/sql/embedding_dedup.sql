-- What the query of this name returns, for DuckDB.
WITH RECURSIVE usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector, len(embedding) AS width
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        AND len(list_filter(embedding, lambda x: x != 0)) > 0
), links AS MATERIALIZED (
    SELECT one.vec_id AS a, other.vec_id AS b
    FROM usable one
    JOIN usable other USING (width)
    WHERE one.vec_id != other.vec_id AND list_cosine_similarity(one.vector, other.vector) >= 0.9
), reachable AS (
    SELECT vec_id, vec_id AS reached FROM embeddings
    UNION
    SELECT vec_id, b FROM reachable JOIN links ON a = reached
)
SELECT vec_id, (SELECT count(*) FROM links WHERE a = vec_id) AS n_links, min(reached) AS component_id,
    vec_id = min(reached) AS kept
FROM reachable
GROUP BY vec_id
