SELECT page, published_at, coalesce(n_interactions, 0) AS n_interactions, popularity, recency,
       published_at IS NOT NULL AND popularity IS NOT NULL AS rankable
FROM article_catalogue
JOIN recency_steps USING (page)
FULL JOIN interaction_popularity USING (page)
