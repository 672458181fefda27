SELECT user_id, row_number() OVER (ORDER BY user_id) - 1 AS user_idx
FROM reading_histories
WHERE user_id <> ''
GROUP BY user_id
