SELECT record_id, user_id, nullif(user_type, '') AS user_type, pages,
       coalesce([t FOR t IN raw_times[1:50] IF year(t) BETWEEN 1970 AND 2030], []) AS times,
       clicks, time_on_page, scroll_percentage, page_visits
FROM history_lists
