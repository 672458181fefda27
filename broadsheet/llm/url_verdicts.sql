WITH rules(verdict, host, path) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
           ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
), addresses AS (
    SELECT page_id,
           coalesce(split_part(split_part(substr(url, nullif(strpos(url, '://'), 0) + 3), '#', 1), '?', 1), '') AS address
    FROM pages
), parts AS (
    SELECT page_id,
           translate(split_part(address, '/', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           substr(address, length(split_part(address, '/', 1)) + 1) AS path
    FROM addresses
), matched AS (
    SELECT *, (SELECT arg_max(r, length(r.host || r.path))
               FROM rules r
               WHERE ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)) AS winner
    FROM parts p
)
SELECT page_id, host, path, winner.host || winner.path AS rule, coalesce(winner.verdict, 'allow') AS verdict
FROM matched
