-- The distinct catalogue pages on each request's shortlist.
WITH listed AS (
    SELECT rerank_id, user_id, trim(unnest(candidates), E' \t\n\r\f\x0B') AS page
    FROM rerank_requests
)
SELECT DISTINCT * FROM listed SEMI JOIN article_catalogue USING (page)
