WITH clocked AS (
    SELECT *, (SELECT coalesce(max(received_at), TIMESTAMP '2025-03-01') FROM page_views) AS as_of
    FROM article_catalogue
    JOIN stream_live_popularity USING (page)
), scored AS (
    SELECT *, epoch(as_of - published_at) / 86400 AS age,
           CASE WHEN age > 180 THEN 0.1 WHEN age > 90 THEN 0.2 WHEN age > 30 THEN 0.4
                WHEN age > 7 THEN 0.6 WHEN age > 1 THEN 0.8 ELSE 1.0 END::DOUBLE AS recency,
           0.7 * popularity + 0.3 * recency AS score
    FROM clocked
)
SELECT row_number() OVER (ORDER BY round(score, 9) DESC, record_id)::INT AS rank,
       page, score, popularity, recency, as_of
FROM scored
QUALIFY rank <= 5
