SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY max(dated_at) DESC, page)::INT AS rank,
       page, max(dated_at) AS last_viewed_at
FROM distinct_views
WHERE user_id IS NOT NULL AND page IS NOT NULL AND dated_at IS NOT NULL
GROUP BY user_id, page
QUALIFY rank <= 5
