WITH callers AS (
    SELECT DISTINCT user_id AS id, starts_with(user_id, 'novo_usuario_') AS is_new
    FROM check_requests
    WHERE user_id <> ''
), answers AS (
    SELECT id, is_new,
           (SELECT count(*) FROM user_read_sets WHERE user_id = id AND NOT is_new) AS n_history,
           (SELECT list(page ORDER BY rank) FROM last_read_articles WHERE user_id = id) AS latest,
           if(is_new, (SELECT list(page ORDER BY rank) FROM cold_start_top),
              (SELECT list(page ORDER BY rank) FROM hybrid_top_articles WHERE user_id = id)) AS best
    FROM callers
)
SELECT id AS user_id, if(is_new, 'novo', 'existente') AS user_kind,
       if(best IS NULL, 404, 200) AS status, n_history,
       CASE WHEN NOT is_new THEN coalesce(latest, []) END AS last_pages,
       coalesce(best, []) AS pages
FROM answers
