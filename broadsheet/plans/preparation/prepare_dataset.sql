SELECT count(*) AS n_records,
       (SELECT count(*) FROM history_lists WHERE raw_history IS NULL) AS n_null_history,
       count(*) FILTER (len(pages) > 0) AS n_with_history,
       count(*) FILTER (len(times) > 0) AS n_with_times,
       avg(len(times)) AS mean_times,
       min(len(times))::INT AS min_times,
       max(len(times))::INT AS max_times,
       (SELECT count(*) FROM prepare_articles) AS n_articles,
       (SELECT min(published_at) FROM prepare_articles) AS first_published,
       (SELECT max(published_at) FROM prepare_articles) AS last_published,
       1970 AS min_year, 2030 AS max_year, 50 AS max_timestamps
FROM prepare_histories
