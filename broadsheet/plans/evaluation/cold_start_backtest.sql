WITH days AS (
    SELECT unnest(generate_series(TIMESTAMP '2025-03-01', TIMESTAMP '2025-03-14', INTERVAL 1 DAY))
        AS clock
), seen AS (
    SELECT page, n_interactions AS n, TIMESTAMP '-infinity' AS known_at FROM interaction_popularity
    UNION ALL
    SELECT page, 1, dated_at FROM distinct_views WHERE page IS NOT NULL
), counts AS (
    SELECT clock, page, sum(n) AS n FROM days JOIN seen ON known_at < clock GROUP BY ALL
), scaled AS (
    SELECT clock, page,
           coalesce((n - min(n) OVER w) / nullif(max(n) OVER w - min(n) OVER w, 0), 0.5) AS share
    FROM counts
    WINDOW w AS (PARTITION BY clock)
), scored AS (
    SELECT clock::DATE AS day, page, article_idx, epoch(clock - published_at) / 86400 AS age,
           0.7 * share + 0.3 * CASE
               WHEN age > 180 THEN 0.1 WHEN age > 90 THEN 0.2 WHEN age > 30 THEN 0.4
               WHEN age > 7 THEN 0.6 WHEN age > 1 THEN 0.8 ELSE 1.0 END AS score
    FROM scaled
    JOIN article_catalogue USING (page)
    WHERE published_at <= clock
), daily AS (
    SELECT dated_at::DATE AS day, page, count(*) AS n FROM distinct_views GROUP BY ALL
)
SELECT day,
       row_number() OVER (PARTITION BY day ORDER BY round(score, 9) DESC, article_idx)::INT AS rank,
       page, score, coalesce(n, 0) AS n_views
FROM scored
LEFT JOIN daily USING (day, page)
QUALIFY rank <= 5
