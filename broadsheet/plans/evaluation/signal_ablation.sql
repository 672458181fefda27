WITH methods(method, m, p, r) AS (
    VALUES ('model', 1, 0, 0), ('popularity', 0, 1, 0), ('recency', 0, 0, 1),
           ('hybrid', 0.60, 0.25, 0.15), ('cold_start', 0, 0.7, 0.3)
), ranked AS (
    SELECT method, rerank_id, user_id, page,
           row_number() OVER (
               PARTITION BY method, rerank_id
               ORDER BY round(m * model_score + p * popularity + r * recency, 9) DESC, article_idx
           ) AS place
    FROM rerank_contenders SEMI JOIN shortlisted_pages USING (rerank_id), methods
), firsts AS (
    SELECT method, min(place) AS best
    FROM ranked
    SEMI JOIN distinct_views USING (user_id, page)
    GROUP BY method, rerank_id
)
SELECT method, count(best) AS n_requests, avg((best <= 5)::INT) AS hit_rate_at_5,
       avg(1 / best) AS mean_reciprocal_rank
FROM methods
LEFT JOIN firsts USING (method)
GROUP BY method
