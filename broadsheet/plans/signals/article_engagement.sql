SELECT page, count(*) AS n_visits, count(DISTINCT user_id) AS n_users,
       sum(clicks)::BIGINT AS total_clicks, sum(page_visits)::BIGINT AS total_page_visits,
       avg(time_on_page) FILTER (time_on_page >= 0) AS mean_time_on_page,
       avg(scroll_percentage) FILTER (scroll_percentage BETWEEN 0 AND 100) AS mean_scroll_percentage
FROM explode_visits
SEMI JOIN article_catalogue USING (page)
GROUP BY page
