WITH counts AS (
    SELECT page, count(user_id) AS n
    FROM article_catalogue
    LEFT JOIN user_read_sets USING (page)
    GROUP BY page
)
SELECT page, n AS n_readers,
       coalesce((n - min(n) OVER ()) / nullif(max(n) OVER () - min(n) OVER (), 0), 0.5) AS popularity
FROM counts
