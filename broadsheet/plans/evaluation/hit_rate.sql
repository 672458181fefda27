WITH later AS (
    SELECT user_id, page FROM distinct_views WHERE page IS NOT NULL AND dated_at >= '2025-03-01'
), marked AS (
    SELECT * FROM later SEMI JOIN hybrid_top_articles USING (user_id)
), hits AS (
    SELECT 'hybrid' AS source, user_id, rank
    FROM marked JOIN hybrid_top_articles USING (user_id, page)
    UNION ALL
    SELECT 'cold_start', user_id, rank FROM marked JOIN cold_start_top USING (page)
), counts AS (
    SELECT method, k::INT AS k, (SELECT count(DISTINCT user_id) FROM marked) AS n_users,
           (SELECT count(DISTINCT user_id) FROM hits WHERE source = method AND rank <= k) AS n_hits
    FROM (VALUES ('hybrid'), ('cold_start')) methods(method), range(1, 6) depths(k)
)
SELECT *, n_hits / nullif(n_users, 0) AS hit_rate FROM counts
