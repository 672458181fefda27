WITH runs AS (
    SELECT run_id,
           min(latest_value) FILTER (regexp_full_match(metric_name, 'epoch_[1-9]\d{0,3}_val_loss'))
               AS best_val_loss,
           bool_or(ends_with(metric_name, '_final')) AS finished,
           max(latest_at) AS last_value_at, sum(n_skipped)::BIGINT AS n_skipped
    FROM log_run_metrics
    GROUP BY run_id
)
SELECT *, row_number() OVER (ORDER BY best_val_loss NULLS LAST, run_id) AS rank FROM runs
