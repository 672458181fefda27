WITH latest AS (
    SELECT user_id, page, visited_at, position
    FROM catalogued_visits
    SEMI JOIN user_read_sets USING (record_id)
    QUALIFY row_number() OVER (
        PARTITION BY user_id, page ORDER BY visited_at DESC NULLS LAST, position DESC) = 1
)
SELECT user_id,
       row_number() OVER (
           PARTITION BY user_id ORDER BY visited_at DESC NULLS LAST, position DESC)::INT AS rank,
       page, visited_at
FROM latest
QUALIFY rank <= 5
