WITH listed AS (
    SELECT rerank_id, kind, rank, content FROM rerank_candidates JOIN content_vectors USING (page)
)
SELECT a.rerank_id, a.kind, max(a.rank) AS n_articles,
       round(1 - avg(list_dot_product(a.content, b.content)), 9) AS diversity
FROM listed a
LEFT JOIN listed b ON a.rerank_id = b.rerank_id AND a.rank < b.rank
GROUP BY ALL
