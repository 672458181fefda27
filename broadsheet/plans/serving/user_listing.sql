WITH listed AS (
    SELECT i AS position, 'novo_usuario_' || i AS user_id, 'novo' AS user_kind, 0 AS n_history
    FROM range(1, 6) stock(i)
    UNION ALL
    SELECT u.user_idx + 6, user_id, 'existente', count(page)
    FROM user_index u
    LEFT JOIN user_read_sets USING (user_id)
    GROUP BY u.user_idx, user_id
)
SELECT *, ceil(position / 20)::BIGINT AS page_no, ceil(count(*) OVER () / 20)::BIGINT AS total_pages,
       greatest(page_no - 2, 1) AS first_link, least(page_no + 2, total_pages) AS last_link
FROM listed
