WITH profiles AS (
    SELECT user_id, term,
           sum(weight) / sqrt(sum(sum(weight) ** 2) OVER (PARTITION BY user_id)) AS taste
    FROM user_read_sets
    JOIN tfidf_weights USING (page)
    GROUP BY user_id, term
), scored AS (
    SELECT rerank_id, page, coalesce(sum(weight * taste), 0) AS similarity
    FROM shortlisted_pages
    SEMI JOIN user_read_sets reader USING (user_id)
    ANTI JOIN user_read_sets seen USING (user_id, page)
    LEFT JOIN tfidf_weights USING (page)
    LEFT JOIN profiles USING (user_id, term)
    GROUP BY rerank_id, page
)
SELECT rerank_id,
       row_number() OVER (
           PARTITION BY rerank_id ORDER BY round(similarity, 9) DESC, article_idx)::INT AS rank,
       page, similarity
FROM scored
JOIN article_catalogue USING (page)
JOIN rerank_requests USING (rerank_id)
QUALIFY rank <= coalesce(top_k, 10)
