WITH offered AS (
    SELECT request_id, rank, page, score
    FROM check_requests
    JOIN cold_start_ranking ON rank <= n AND starts_with(user_id, 'novo_usuario_')
    UNION ALL
    SELECT request_id, rank, page, score
    FROM check_requests
    JOIN hybrid_ranking USING (user_id)
    WHERE rank <= n
), lists AS (
    SELECT request_id, list(page ORDER BY rank) AS found, list(score ORDER BY rank) AS marks
    FROM offered
    GROUP BY request_id
)
SELECT request_id,
       CASE WHEN NOT valid THEN 400 WHEN found IS NULL THEN 404 ELSE 200 END AS status,
       user_id,
       CASE WHEN valid THEN if(starts_with(user_id, 'novo_usuario_'), 'novo', 'existente') END
           AS user_kind,
       CASE WHEN valid THEN coalesce(len(found), 0)::INT END AS n_returned,
       CASE WHEN valid THEN coalesce(found, []) END AS pages,
       CASE WHEN valid THEN coalesce(marks, []) END AS scores
FROM check_requests
LEFT JOIN lists USING (request_id)
