WITH logged AS (
    SELECT DISTINCT *, trim(metric_text, E' \t\n\r\f\x0B') AS bare FROM run_metrics
), numbers AS (
    SELECT *, CASE WHEN regexp_full_match(
                       lower(bare), '[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|inf|infinity)')
                   THEN bare::DOUBLE END AS number
    FROM logged
)
SELECT run_id, metric_name, count(number) AS n_numeric, count(*) - count(number) AS n_skipped,
       last(number ORDER BY logged_at, number) FILTER (isfinite(number)) AS latest_value,
       max(logged_at) FILTER (isfinite(number)) AS latest_at
FROM numbers
GROUP BY run_id, metric_name
