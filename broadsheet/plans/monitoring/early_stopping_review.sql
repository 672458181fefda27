WITH losses AS (
    SELECT run_id, latest_value AS loss,
           try_cast(regexp_extract(metric_name, '^epoch_([1-9]\d{0,3})_val_loss$', 1) AS INT) AS n
    FROM log_run_metrics
    WHERE n IS NOT NULL AND loss IS NOT NULL
), marked AS (
    SELECT *, NOT EXISTS (
        FROM losses e WHERE e.run_id = l.run_id AND e.n < l.n AND e.loss <= l.loss) AS improves
    FROM losses l
), paired AS (
    SELECT *, NOT improves AND NOT lag(improves) OVER (PARTITION BY run_id ORDER BY n) AS stops
    FROM marked
), stopped AS (
    SELECT *, min(n) FILTER (stops) OVER (PARTITION BY run_id) AS stop_epoch FROM paired
)
SELECT run_id, count(*)::INT AS n_epochs, stop_epoch,
       max(n) FILTER (improves AND n < coalesce(stop_epoch, 10000)) AS best_epoch,
       arg_max(loss, n) FILTER (improves AND n < coalesce(stop_epoch, 10000)) AS best_val_loss,
       (count(*) FILTER (n > stop_epoch))::INT AS n_wasted
FROM stopped
GROUP BY run_id, stop_epoch
