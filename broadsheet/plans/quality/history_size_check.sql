WITH sizes AS (
    SELECT record_id,
           try_cast(regexp_extract(history_size, '^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS INT)
               AS declared_size,
           len(pages)::INT AS actual_size
    FROM history_lists
)
SELECT *, CASE WHEN actual_size IS NULL THEN 'no_history'
               WHEN declared_size IS NULL THEN 'bad_size'
               ELSE 'differs' END AS problem
FROM sizes
WHERE (declared_size = actual_size) IS NOT TRUE
