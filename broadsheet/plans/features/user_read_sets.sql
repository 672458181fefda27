SELECT DISTINCT user_id, page, record_id, user_idx, article_idx
FROM catalogued_visits
JOIN user_index USING (user_id)
QUALIFY record_id = max(record_id) OVER (PARTITION BY user_id)
