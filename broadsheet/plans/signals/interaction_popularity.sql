WITH counts AS (SELECT page, count(*) AS n FROM explode_visits GROUP BY page)
SELECT page, n AS n_interactions,
       coalesce((n - min(n) OVER ()) / nullif(max(n) OVER () - min(n) OVER (), 0), 0.5) AS popularity
FROM counts
