-- Each view once, with missing ids as null and the page trimmed.
SELECT DISTINCT * REPLACE (
           nullif(user_id, '') AS user_id, nullif(trim(page, E' \t\n\r\f\x0B'), '') AS page),
       CASE WHEN year(viewed_at) BETWEEN 1970 AND 2030 THEN viewed_at END AS dated_at
FROM page_views
