WITH bodies AS (
    SELECT request_id,
           CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{\s*"')
                THEN payload::JSON END AS body
    FROM api_requests
), marked AS (
    SELECT request_id, body, try_cast(body ->> 'n_recomendacoes' AS INT) AS wanted,
           CASE WHEN body IS NULL THEN 'no_json'
                WHEN NOT json_exists(body, '$.id_usuario') THEN 'missing_user'
                WHEN json_type(body, '$.id_usuario') <> 'VARCHAR' THEN 'bad_user'
                WHEN NOT json_exists(body, '$.n_recomendacoes') THEN NULL
                WHEN json_type(body, '$.n_recomendacoes') NOT IN ('BIGINT', 'UBIGINT')
                     OR coalesce(wanted, 0) < 1 THEN 'bad_count' END AS reason
    FROM bodies
)
SELECT request_id, reason IS NULL AS valid, reason,
       CASE WHEN valid THEN body ->> 'id_usuario' END AS user_id,
       CASE WHEN valid THEN coalesce(wanted, 5) END AS n
FROM marked
