SELECT count(*) AS n_records,
       (SELECT count(*) FROM (SELECT DISTINCT user_id FROM prepare_histories)) AS n_users,
       avg(len(pages)) AS mean_history,
       min(len(pages))::INT AS min_history,
       max(len(pages))::INT AS max_history,
       (SELECT count(*) FROM prepare_articles) AS n_articles,
       (SELECT min(published_at) FROM prepare_articles) AS first_published,
       (SELECT max(published_at) FROM prepare_articles) AS last_published
FROM prepare_histories
