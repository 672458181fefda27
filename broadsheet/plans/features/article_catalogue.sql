WITH latest AS (
    SELECT trim(page, E' \t\n\r\f\x0B') AS bare, record_id, published_at, content_text
    FROM prepare_articles
    WHERE published_at IS NOT NULL AND bare <> ''
    QUALIFY record_id = max(record_id) OVER (PARTITION BY bare)
)
SELECT bare AS page, row_number() OVER (ORDER BY record_id) - 1 AS article_idx,
       record_id, published_at, content_text
FROM latest
