WITH chosen AS (
    SELECT term, count(*) AS total_count, count(DISTINCT page) AS n_documents
    FROM term_occurrences
    GROUP BY term
    ORDER BY total_count DESC, term
    LIMIT 100
)
SELECT term, (row_number() OVER (ORDER BY term) - 1)::INT AS slot, total_count, n_documents,
       ln((1 + (SELECT count(*) FROM article_catalogue)) / (1 + n_documents)) + 1 AS idf
FROM chosen
