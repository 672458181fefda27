WITH history_counts AS (
    SELECT count(*) AS n_records, count(*) - count(user_id) AS n_null_users,
           count(*) - count(pages) AS n_null_histories,
           count(*) FILTER (len(pages) > 0) AS n_valid_histories
    FROM prepare_histories
), article_counts AS (
    SELECT count(*) AS n_articles, count(*) - count(page) AS n_null_pages,
           count(DISTINCT page) AS n_distinct_pages,
           count(*) FILTER (regexp_matches(content_text, '[^\s\v]')) AS n_with_text
    FROM prepare_articles
    WHERE published_at IS NOT NULL
)
SELECT *, CASE WHEN n_records = 0 THEN 'no_histories'
               WHEN n_articles = 0 THEN 'no_articles'
               WHEN n_valid_histories = 0 THEN 'no_valid_history'
               ELSE 'ok' END AS verdict
FROM history_counts POSITIONAL JOIN article_counts
