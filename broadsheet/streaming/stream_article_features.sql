WITH fitted AS (
    SELECT page FROM article_catalogue WHERE published_at < TIMESTAMP '2025-03-01'
), chosen AS (
    SELECT term, ln((1 + (SELECT count(*) FROM fitted)) / (1 + count(DISTINCT page))) + 1 AS idf
    FROM term_occurrences
    SEMI JOIN fitted USING (page)
    GROUP BY term
    ORDER BY count(*) DESC, term
    LIMIT 100
), products AS (
    SELECT page, slot, sum(idf) AS product
    FROM term_occurrences
    JOIN (SELECT *, row_number() OVER (ORDER BY term) AS slot FROM chosen) USING (term)
    GROUP BY ALL
), sparse AS (
    SELECT page, list(slot ORDER BY slot) AS slots, list(product ORDER BY slot) AS raw,
           sqrt(sum(product ** 2)) AS norm
    FROM products
    GROUP BY page
)
SELECT page, record_id, coalesce(len(slots), 0)::INT AS n_terms,
       [coalesce(raw[list_position(slots, slot)] / norm, 0) FOR slot IN range(1, 101)] AS content
FROM article_catalogue
LEFT JOIN sparse USING (page)
