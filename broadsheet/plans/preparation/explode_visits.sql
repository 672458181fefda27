WITH entries AS (
    SELECT *, unnest(pages) AS raw_page, generate_subscripts(pages, 1) AS i FROM history_lists
)
SELECT record_id, i::INT AS position, user_id, trim(raw_page, E' \t\n\r\f\x0B') AS page,
       CASE WHEN year(raw_times[i]) BETWEEN 1970 AND 2030 THEN raw_times[i] END AS visited_at,
       clicks[i] AS clicks, time_on_page[i] AS time_on_page,
       scroll_percentage[i] AS scroll_percentage, page_visits[i] AS page_visits
FROM entries
WHERE page <> ''
