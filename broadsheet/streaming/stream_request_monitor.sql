WITH marked AS (
    SELECT date_trunc('hour', received_at) AS hour_start,
           CASE WHEN NOT valid THEN reason
                WHEN starts_with(user_id, 'novo_usuario_') THEN 'new_user'
                WHEN user_idx IS NOT NULL THEN 'known_user'
                ELSE 'unknown_user' END AS outcome,
           CASE WHEN isfinite(latency_ms) AND latency_ms >= 0 THEN latency_ms END AS ms
    FROM api_requests
    JOIN check_requests USING (request_id)
    LEFT JOIN user_index USING (user_id)
)
SELECT hour_start, outcome, count(*) AS n_requests, avg(ms) AS mean_ms, max(ms) AS max_ms
FROM marked
GROUP BY ALL
