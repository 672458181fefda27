WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS place, vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
), usable AS MATERIALIZED (
    SELECT * FROM numbered
    WHERE vec_id IS NOT NULL
      AND len(list_filter(vector, lambda x: isfinite(x))) = len(vector)
      AND len(list_filter(vector, lambda x: x != 0)) > 0
), links AS MATERIALIZED (
    SELECT a.place, a.vec_id, b.vec_id AS other_id
    FROM usable a JOIN usable b ON a.label = b.label AND a.place != b.place
    WHERE CASE WHEN len(a.vector) = len(b.vector) THEN list_cosine_similarity(a.vector, b.vector) END >= 0.98
), reached(vec_id, other_id) AS (
    SELECT vec_id, vec_id FROM numbered
    UNION
    SELECT r.vec_id, l.other_id FROM reached r JOIN links l ON l.vec_id = r.other_id
)
SELECT vec_id,
       (SELECT count(*) FROM links l WHERE l.place = n.place) AS n_links,
       (SELECT min(other_id) FROM reached r WHERE r.vec_id = n.vec_id) AS component_id,
       NOT EXISTS (SELECT 1 FROM reached r WHERE r.vec_id = n.vec_id AND other_id < n.vec_id) AS kept
FROM numbered n
