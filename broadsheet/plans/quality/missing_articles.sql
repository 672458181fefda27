WITH entries AS (SELECT record_id, unnest(pages) AS page FROM prepare_histories)
SELECT page, count(*) AS n_entries, count(DISTINCT record_id) AS n_records,
       coalesce(nullif(trim(page, E' \t\n\r\f\x0B'), '')
                IN (SELECT trim(page, E' \t\n\r\f\x0B') FROM articles), false) AS found_when_trimmed
FROM entries
ANTI JOIN prepare_articles USING (page)
WHERE page IS NOT NULL
GROUP BY page
