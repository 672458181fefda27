SELECT user_id,
       last(user_type ORDER BY viewed_at, view_id) FILTER (user_type <> '') AS user_type,
       count(*)::INT AS history_size,
       list(page ORDER BY viewed_at, view_id) AS pages,
       list(date_trunc('second', viewed_at) ORDER BY viewed_at, view_id) AS times,
       list(click_count ORDER BY viewed_at, view_id) AS clicks,
       list(if(isfinite(time_on_page), time_on_page, NULL) ORDER BY viewed_at, view_id)
           AS time_on_page,
       list(if(isfinite(scroll_percentage), scroll_percentage, NULL) ORDER BY viewed_at, view_id)
           AS scroll_percentage,
       list(page_visits ORDER BY viewed_at, view_id) AS page_visits
FROM distinct_views
WHERE user_id IS NOT NULL AND page IS NOT NULL AND dated_at IS NOT NULL
GROUP BY user_id
