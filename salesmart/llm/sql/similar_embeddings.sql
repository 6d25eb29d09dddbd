WITH RECURSIVE usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS embedding
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS MATERIALIZED (
    SELECT one.vec_id, other.vec_id AS neighbour
    FROM usable AS one JOIN usable AS other ON one.vec_id <> other.vec_id
    WHERE list_cosine_similarity(one.embedding, other.embedding) >= 0.9
), reached AS (
    SELECT vec_id, vec_id AS target FROM embeddings
    UNION
    SELECT reached.vec_id, links.neighbour FROM reached JOIN links ON links.vec_id = reached.target
)
SELECT vec_id,
       (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(target) AS component_id,
       vec_id = min(target) AS kept
FROM reached
GROUP BY vec_id
