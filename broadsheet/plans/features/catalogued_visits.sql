-- The visits that make a record usable: it has a user and the page is in the catalogue.
SELECT v.*, c.article_idx
FROM explode_visits v
JOIN article_catalogue c USING (page)
WHERE user_id IS NOT NULL
