WITH aged AS (
    SELECT request_id, user_id, n, page, s.article_idx, popularity,
           date_diff('microsecond', published_at, received_at) / 86400e6 AS age,
           CASE WHEN age > 180 THEN 0.1 WHEN age > 90 THEN 0.2 WHEN age > 30 THEN 0.4
                WHEN age > 7 THEN 0.6 WHEN age > 1 THEN 0.8 ELSE 1.0 END::DOUBLE AS freshness
    FROM check_requests
    JOIN api_requests USING (request_id)
    JOIN servable_articles s ON valid
    JOIN article_catalogue USING (page)
), scored AS (
    SELECT aged.*, 0.7 * popularity + 0.3 * freshness AS score
    FROM aged
    WHERE starts_with(user_id, 'novo_usuario_')
    UNION ALL
    SELECT aged.*, 0.60 * model_score + 0.25 * popularity + 0.15 * freshness
    FROM aged
    JOIN network_scores USING (user_id, page)
    SEMI JOIN user_index USING (user_id)
    ANTI JOIN user_read_sets USING (user_id, page)
    WHERE NOT starts_with(user_id, 'novo_usuario_')
), lists AS (
    SELECT request_id,
           list({'page': page, 'score': score, 'recency': freshness}
                ORDER BY round(score, 9) DESC, article_idx)[:any_value(n)] AS best
    FROM scored
    GROUP BY request_id
)
SELECT request_id, received_at AS as_of,
       CASE WHEN NOT valid THEN 400 WHEN best IS NULL THEN 404 ELSE 200 END AS status,
       user_id,
       CASE WHEN valid THEN if(starts_with(user_id, 'novo_usuario_'), 'novo', 'existente') END
           AS user_kind,
       CASE WHEN valid THEN coalesce([entry.page FOR entry IN best], []) END AS pages,
       CASE WHEN valid THEN coalesce([entry.score FOR entry IN best], []) END AS scores,
       CASE WHEN valid THEN coalesce([entry.recency FOR entry IN best], []) END AS recencies
FROM check_requests
JOIN api_requests USING (request_id)
LEFT JOIN lists USING (request_id)
