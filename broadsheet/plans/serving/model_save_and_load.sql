SELECT user_id, page, u.user_idx, c.article_idx, r.record_id IS NOT NULL AS already_read,
       model_score
FROM score_pairs
JOIN article_catalogue c USING (page)
LEFT JOIN user_index u USING (user_id)
LEFT JOIN user_read_sets r USING (user_id, page)
