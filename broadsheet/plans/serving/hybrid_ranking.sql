-- Every unread servable article of every known caller, ranked.
WITH scored AS (
    SELECT *, 0.60 * model_score + 0.25 * popularity + 0.15 * recency AS score
    FROM network_scores
    JOIN servable_articles USING (page)
    SEMI JOIN check_requests USING (user_id)
    SEMI JOIN user_index USING (user_id)
    ANTI JOIN user_read_sets USING (user_id, page)
    WHERE NOT starts_with(user_id, 'novo_usuario_')
)
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, article_idx)::INT
           AS rank,
       page, score, model_score, popularity, recency, published_on
FROM scored
