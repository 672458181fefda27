-- The catalogue articles that occur in a history, with their serving signals.
SELECT page, article_idx, popularity, recency, age_days, published_on
FROM article_catalogue
JOIN interaction_popularity USING (page)
JOIN recency_steps USING (page)
