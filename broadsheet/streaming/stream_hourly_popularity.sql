SELECT date_trunc('hour', viewed_at) AS hour_start, page, count(*) AS n_views
FROM distinct_views
WHERE page IS NOT NULL
  AND viewed_at BETWEEN received_at - INTERVAL 24 HOUR AND received_at + INTERVAL 1 HOUR
GROUP BY ALL
