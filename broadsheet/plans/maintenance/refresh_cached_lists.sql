WITH frequent AS (
    SELECT user_id FROM check_requests WHERE valid GROUP BY user_id HAVING count(*) >= 5
), stale AS (
    SELECT user_id FROM hybrid_top_articles SEMI JOIN distinct_views USING (user_id, page)
), unseen AS (
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY rank)::INT AS place, page, score
    FROM hybrid_ranking
    SEMI JOIN frequent USING (user_id)
    ANTI JOIN distinct_views USING (user_id, page)
)
SELECT user_id, place AS rank, page, score, user_id IN (SELECT user_id FROM stale) AS refreshed
FROM unseen
WHERE place <= 5
