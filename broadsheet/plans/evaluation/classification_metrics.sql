WITH marked AS (
    SELECT model_score, model_score > 0.5 AS predicted,
           EXISTS (FROM distinct_views v WHERE v.user_id = p.user_id AND v.page = p.page) AS viewed
    FROM score_pairs p
)
SELECT count(*) AS n_pairs,
       count(*) FILTER (predicted AND viewed) AS true_positives,
       count(*) FILTER (predicted AND NOT viewed) AS false_positives,
       count(*) FILTER (NOT predicted AND viewed) AS false_negatives,
       count(*) FILTER (NOT predicted AND NOT viewed) AS true_negatives,
       avg((predicted = viewed)::INT) AS accuracy,
       coalesce(avg(viewed::INT) FILTER (predicted), 0) AS "precision",
       coalesce(avg(predicted::INT) FILTER (viewed), 0) AS recall,
       avg(-ln(least(greatest(if(viewed, model_score, 1 - model_score), 1e-7), 1 - 1e-7)))
           AS log_loss
FROM marked
