-- The articles that compete in each request of a user with a read set, and their signals.
WITH pairs AS (
    SELECT rerank_id, user_id, page FROM shortlisted_pages
    UNION ALL
    SELECT rerank_id, user_id, page
    FROM rerank_requests
    JOIN network_scores USING (user_id)
    WHERE coalesce(len(candidates), 0) = 0
)
SELECT rerank_id, user_id, page, article_idx, model_score, popularity,
       epoch_us(effective_at - min(effective_at) OVER w)
           / greatest(epoch_us(max(effective_at) OVER w - min(effective_at) OVER w), 1) AS recency,
       strftime(effective_at, '%Y-%m-%d') AS published_on
FROM pairs
SEMI JOIN user_read_sets USING (user_id)
JOIN network_scores USING (user_id, page)
JOIN article_catalogue USING (page)
JOIN reader_popularity USING (page)
JOIN recency_minmax USING (page)
WINDOW w AS (PARTITION BY rerank_id)
