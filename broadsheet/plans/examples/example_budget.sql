WITH sizes AS (
    SELECT user_id, least(25, count(*))::INT AS n_positive,
           least(n_positive, (SELECT count(*) FROM article_catalogue) - count(*))::INT AS n_negative
    FROM user_read_sets
    GROUP BY user_id
), arrivals AS (
    SELECT user_id, min(record_id) AS first_record FROM catalogued_visits GROUP BY user_id
)
SELECT user_id, n_positive, n_negative,
       coalesce(sum(n_positive + n_negative) OVER (
           ORDER BY first_record ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::BIGINT
           AS examples_before,
       examples_before < 1000000 AS kept
FROM sizes
JOIN arrivals USING (user_id)
