WITH sparse AS (
    SELECT page, list(slot ORDER BY slot) AS slots, list(weight ORDER BY slot) AS weights
    FROM tfidf_weights
    JOIN tfidf_vocabulary USING (term)
    GROUP BY page
)
SELECT page, article_idx,
       [coalesce(weights[list_position(slots, slot)], 0) FOR slot IN range(100)] AS content
FROM article_catalogue
LEFT JOIN sparse USING (page)
