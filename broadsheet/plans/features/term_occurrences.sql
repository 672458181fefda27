-- One row for each occurrence of a term, other than a stop word, in a catalogue text.
WITH words AS (
    SELECT page, unnest(regexp_extract_all(lower(content_text), '[\pL\pN_]+')) AS term
    FROM article_catalogue
)
SELECT * FROM words WHERE length(term) > 1 AND term NOT IN (SELECT word FROM stop_words)
