WITH lists AS (
    SELECT record_id, field, string_split(translate(text, '[]"''', ''), ',') AS items
    FROM reading_histories
    UNPIVOT (text FOR field IN (history, timestamp_history, timestamp_history_new))
), pieces AS (
    SELECT record_id, field, generate_subscripts(items, 1)::INT AS position,
           trim(unnest(items), E' \t\n\r\f\x0B') AS piece
    FROM lists
), parsed AS (
    SELECT record_id, field, position,
           CASE WHEN regexp_full_match(piece, '\+?\d{1,15}')
                THEN make_timestamp(piece::BIGINT * if(piece::BIGINT >= 1e11, 1000, 1000000))
                WHEN regexp_full_match(piece, '\d{4}-\d\d-\d\d[ T][\d:.]+[+-][\d:]+')
                THEN make_timestamp(epoch_us(try_cast(piece AS TIMESTAMPTZ)))
                WHEN regexp_full_match(piece, '\d{4}-\d\d-\d\d[ T][\d:.]+Z?')
                THEN try_cast(piece AS TIMESTAMP) END AS moment
    FROM pieces
), usable AS (
    SELECT record_id, position,
           max(moment) FILTER (field = 'timestamp_history') AS main,
           max(moment) FILTER (field = 'timestamp_history_new') AS spare
    FROM parsed
    WHERE year(moment) BETWEEN 1970 AND 2030
    GROUP BY ALL
)
SELECT record_id, position, nullif(user_id, '') AS user_id, piece AS page,
       coalesce(main, spare) AS visited_at,
       CASE WHEN main IS NOT NULL THEN 'main'
            WHEN spare IS NOT NULL THEN 'fallback'
            ELSE 'none' END AS time_source
FROM pieces
JOIN reading_histories USING (record_id)
LEFT JOIN usable USING (record_id, position)
WHERE field = 'history' AND piece NOT IN ('', 'null')
