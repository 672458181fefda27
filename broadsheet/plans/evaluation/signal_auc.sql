WITH pairs AS (
    SELECT model_score, popularity, recency,
           EXISTS (FROM distinct_views v WHERE v.user_id = p.user_id AND v.page = p.page) AS viewed
    FROM score_pairs p
    JOIN reader_popularity USING (page)
    JOIN recency_minmax USING (page)
), ranked AS (
    SELECT signal, viewed, (rank() OVER w + count(*) OVER w) / 2 AS mean_rank
    FROM pairs UNPIVOT (score FOR signal IN (model_score, popularity, recency))
    WINDOW w AS (PARTITION BY signal ORDER BY round(score, 9))
)
SELECT signal, count(*) FILTER (viewed) AS n_positive, count(*) FILTER (NOT viewed) AS n_negative,
       (avg(mean_rank) FILTER (viewed) - (n_positive + 1) / 2) / nullif(n_negative, 0) AS auc
FROM ranked
GROUP BY signal
