SELECT * FROM network_scores SEMI JOIN shortlisted_pages USING (user_id, page)
