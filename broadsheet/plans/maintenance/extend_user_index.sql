SELECT user_id, user_idx, false AS is_new, NULL::TIMESTAMP AS first_seen_at FROM user_index
UNION ALL
SELECT user_id,
       (SELECT count(*) FROM user_index) - 1 + row_number() OVER (ORDER BY min(received_at), user_id),
       true, min(received_at)
FROM page_views
ANTI JOIN user_index USING (user_id)
WHERE user_id <> ''
GROUP BY user_id
