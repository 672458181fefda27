SELECT record_id, nullif(page, '') AS page, nullif(url, '') AS url, issued, modified,
       nullif(title, '') AS title, nullif(body, '') AS body, nullif(caption, '') AS caption,
       CASE WHEN year(issued) BETWEEN 1970 AND 2030 THEN issued END AS published_at,
       concat(title, ' ', caption) AS content_text
FROM articles
