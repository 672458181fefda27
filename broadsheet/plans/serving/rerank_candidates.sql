WITH scored AS (
    SELECT *, 0.60 * model_score + 0.25 * popularity + 0.15 * recency AS score
    FROM rerank_contenders
)
SELECT rerank_id,
       row_number() OVER (PARTITION BY rerank_id ORDER BY round(score, 9) DESC, article_idx)::INT
           AS rank,
       'modelo' AS kind, page, score, model_score, popularity, recency, published_on
FROM scored
JOIN rerank_requests USING (rerank_id)
QUALIFY rank <= coalesce(top_k, 10)
UNION ALL
SELECT rerank_id, rank, 'cold_start', page, score, NULL, popularity, recency, published_on
FROM rerank_requests
ANTI JOIN user_read_sets USING (user_id)
JOIN reader_ranking ON rank <= coalesce(top_k, 10)
