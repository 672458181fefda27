SELECT count(*) AS n_dated,
       (SELECT count(*) FROM interaction_popularity) AS n_popular,
       count(popularity) AS n_rankable,
       min(published_at) AS first_published, max(published_at) AS last_published,
       (SELECT count(*) FROM user_index) AS n_users,
       (SELECT count(*) FROM user_index ANTI JOIN saved_user_vectors USING (user_id))
           AS n_users_without_vector,
       count(*) - count(embedding) AS n_articles_without_vector,
       count(popularity) > 0 AS ready
FROM article_catalogue
LEFT JOIN interaction_popularity USING (page)
LEFT JOIN saved_article_vectors USING (page)
