SELECT record_id, json_pages, split_pages,
       CASE WHEN json_pages IS NOT NULL THEN 'json'
            WHEN split_pages IS NOT NULL THEN 'delimited'
            ELSE 'missing' END AS format,
       format = 'delimited' AND json_export AS lost
FROM history_lists
