WITH matched AS (
    SELECT rerank_id, view_id, page, viewed_at
    FROM rerank_requests
    JOIN distinct_views USING (user_id)
    WHERE list_contains([trim(c, E' \t\n\r\f\x0B') FOR c IN candidates], page)
      AND viewed_at >= requested_at AND viewed_at < requested_at + INTERVAL 1 HOUR
      AND received_at <= viewed_at + INTERVAL 24 HOUR
)
SELECT rerank_id, count(view_id) AS n_hits,
       first(page ORDER BY viewed_at, view_id) AS first_page, min(viewed_at) AS first_viewed_at
FROM rerank_requests
LEFT JOIN matched USING (rerank_id)
GROUP BY rerank_id
