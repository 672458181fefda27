WITH fates AS (
    SELECT CASE WHEN user_id IS NULL THEN 'no_user'
                WHEN pages IS NULL THEN 'no_history'
                WHEN record_id NOT IN (SELECT record_id FROM catalogued_visits) THEN 'invalid'
                WHEN record_id NOT IN (SELECT record_id FROM user_read_sets) THEN 'replaced'
                ELSE 'valid' END AS fate
    FROM prepare_histories
)
SELECT (SELECT count(*) FROM user_index) AS n_users,
       (SELECT count(*) FROM article_catalogue) AS n_articles,
       (SELECT count(*) FROM user_read_sets) AS n_pairs,
       count(*) AS n_records,
       count(*) FILTER (fate = 'no_user') AS n_no_user,
       count(*) FILTER (fate = 'no_history') AS n_no_history,
       count(*) FILTER (fate = 'invalid') AS n_invalid,
       count(*) FILTER (fate = 'replaced') AS n_replaced,
       count(*) FILTER (fate = 'valid') AS n_valid
FROM fates
