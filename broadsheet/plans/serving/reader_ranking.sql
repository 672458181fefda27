-- The whole catalogue ranked by distinct readers and relative recency.
WITH scored AS (
    SELECT *, 0.7 * popularity + 0.3 * recency AS score
    FROM article_catalogue
    JOIN reader_popularity USING (page)
    JOIN recency_minmax USING (page)
)
SELECT row_number() OVER (ORDER BY round(score, 9) DESC, article_idx)::INT AS rank,
       page, score, popularity, recency, strftime(effective_at, '%Y-%m-%d') AS published_on
FROM scored
