WITH lists AS (
    SELECT rerank_id, list(page ORDER BY rank) AS found, list(score ORDER BY rank) AS marks
    FROM rerank_candidates
    GROUP BY rerank_id
)
SELECT rerank_id, if(user_id IN (SELECT user_id FROM user_read_sets), 'modelo', 'cold_start') AS kind,
       coalesce(len(found), 0)::INT AS n_returned,
       coalesce(found, []) AS pages, coalesce(marks, []) AS scores
FROM rerank_requests
LEFT JOIN lists USING (rerank_id)
