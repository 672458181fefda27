WITH dated AS (
    SELECT page,
           if(published_at = TIMESTAMP '1970-01-01', TIMESTAMP '2024-01-01', published_at)
               AS effective_at,
           epoch_us(effective_at) AS t
    FROM article_catalogue
)
SELECT page, effective_at,
       (t - min(t) OVER ()) / greatest(max(t) OVER () - min(t) OVER (), 1) AS recency
FROM dated
