WITH sizes AS (SELECT record_id, count(*) AS n FROM explode_visits GROUP BY record_id)
SELECT file_no,
       CASE WHEN user_id IS NULL THEN 'no_user'
            WHEN raw_history IS NULL THEN 'no_history'
            WHEN json_pages IS NULL THEN 'malformed'
            WHEN n IS NULL THEN 'no_pages'
            ELSE 'accepted' END AS outcome,
       count(*) AS n_records, if(outcome = 'accepted', sum(n), 0)::BIGINT AS n_visits
FROM history_lists
LEFT JOIN sizes USING (record_id)
GROUP BY file_no, outcome
