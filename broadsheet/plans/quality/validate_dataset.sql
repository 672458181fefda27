WITH checks(check_name, n_bad) AS (
    SELECT 'null_user_id', count(*) FROM prepare_histories WHERE user_id IS NULL
    UNION ALL SELECT 'null_history', count(*) FROM prepare_histories WHERE pages IS NULL
    UNION ALL SELECT 'null_page', count(*) FROM prepare_articles WHERE page IS NULL
    UNION ALL SELECT 'null_content_text', count(*) FROM prepare_articles WHERE content_text IS NULL
    UNION ALL SELECT 'null_published_at', count(*) FROM prepare_articles WHERE published_at IS NULL
    UNION ALL SELECT 'length_mismatch', count(*) FROM array_length_mismatches
    UNION ALL
    SELECT 'missing_articles',
           count(*) + (EXISTS (FROM prepare_histories WHERE list_count(pages) < len(pages)))::INT
    FROM missing_articles
)
SELECT coalesce(check_name, 'overall') AS check_name, sum(n_bad)::BIGINT AS n_bad,
       sum(n_bad) = 0 AS passed
FROM checks
GROUP BY ROLLUP (checks.check_name)
