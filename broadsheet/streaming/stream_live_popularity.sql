WITH viewed AS (
    SELECT page, count(*) AS seen FROM distinct_views WHERE page IS NOT NULL GROUP BY page
), totals AS (
    SELECT page, coalesce(n_interactions, 0) AS n_history, coalesce(seen, 0) AS n_views,
           n_history + n_views AS n
    FROM interaction_popularity
    FULL JOIN viewed USING (page)
)
SELECT page, n_history, n_views,
       coalesce((n - min(n) OVER ()) / nullif(max(n) OVER () - min(n) OVER (), 0), 0.5) AS popularity
FROM totals
