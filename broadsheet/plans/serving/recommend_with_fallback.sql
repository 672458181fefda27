WITH callers AS (
    SELECT DISTINCT user_id,
           starts_with(user_id, 'novo_usuario_')
               OR user_id NOT IN (SELECT user_id FROM user_read_sets) AS cold
    FROM check_requests
    WHERE user_id <> ''
)
SELECT user_id, rank, 'modelo' AS kind, page, score, model_score, popularity, recency
FROM hybrid_top_articles
JOIN callers USING (user_id)
WHERE NOT cold
UNION ALL
SELECT user_id, rank, 'cold_start', page, score, NULL, popularity, recency
FROM callers
JOIN cold_start_top ON cold
