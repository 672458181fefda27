SELECT user_id, count(page) AS n_read,
       (SELECT count(*) FROM article_catalogue) - count(page) AS n_candidates,
       (SELECT count(*) FROM servable_articles) - count(popularity) AS n_rankable,
       (SELECT count(*) FROM servable_articles) = count(popularity) AS exhausted
FROM user_index
LEFT JOIN user_read_sets USING (user_id)
LEFT JOIN servable_articles USING (page)
GROUP BY user_id
