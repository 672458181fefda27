WITH exposure AS (
    SELECT printf('%.1f', recency) AS step, page, count(user_id) AS n
    FROM recency_steps
    LEFT JOIN (SELECT user_id, page FROM hybrid_top_articles) USING (page)
    GROUP BY ALL
)
SELECT coalesce(step, 'all') AS segment, count(*) AS n_articles,
       count(*) FILTER (n > 0) AS n_recommended, coalesce(sum(n), 0)::BIGINT AS n_slots,
       avg((n > 0)::INT) AS coverage, max(n) / nullif(sum(n), 0) AS top_share
FROM exposure
GROUP BY ROLLUP (step)
