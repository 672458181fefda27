WITH viewed AS (
    SELECT user_id, page, count(*) AS n, max(dated_at) AS last_viewed_at
    FROM distinct_views
    SEMI JOIN article_catalogue USING (page)
    WHERE user_id IS NOT NULL
    GROUP BY ALL
)
SELECT user_id, page, record_id IS NOT NULL AS in_history, coalesce(n, 0) AS n_views, last_viewed_at
FROM user_read_sets
FULL JOIN viewed USING (user_id, page)
