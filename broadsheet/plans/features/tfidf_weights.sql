SELECT page, term, count(*) AS term_count,
       count(*) * idf / sqrt(sum((count(*) * idf) ** 2) OVER (PARTITION BY page)) AS weight
FROM term_occurrences
JOIN tfidf_vocabulary USING (term)
GROUP BY page, term, idf
