SELECT count(*) AS n_articles,
       count(*) FILTER (regexp_full_match(content_text, '[\s\v]*')) AS n_blank_texts,
       count(*) - (SELECT count(DISTINCT page) FROM tfidf_weights) AS n_zero_vectors,
       (SELECT count(DISTINCT term) FROM term_occurrences) AS n_distinct_terms,
       (SELECT count(*)::INT FROM tfidf_vocabulary) AS vocabulary_size,
       (SELECT sum(total_count) FROM tfidf_vocabulary)
           / (SELECT count(*) FROM term_occurrences) AS covered_share
FROM article_catalogue
