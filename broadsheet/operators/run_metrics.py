"""Parse and summarise the metrics that training runs log as text."""

from pyspark.sql import DataFrame

from broadsheet.functions.scores import is_finite
from broadsheet.functions.text import trim_whitespace
from broadsheet.operators.ordering import with_row_number
from broadsheet.operators.summaries import aggregate

LOGGED_COLUMNS = ("run_id", "logged_at", "metric_name", "metric_text")

_DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"
_VALIDATION_LOSS_PATTERN = r"^epoch_([1-9]\d{0,3})_val_loss\z"


def parse_metric_values(metric_logs: DataFrame) -> DataFrame:
    """Deduplicate log rows and add a numeric `value`, which is null for non-numeric text."""
    text = trim_whitespace("metric_text")
    value_expr = rf"""
        CASE WHEN {text} RLIKE r'{_DECIMAL_PATTERN}' THEN try_cast({text} AS double)
             WHEN {text} RLIKE r'(?i)^[+-]?inf(inity)?\z' THEN try_cast({text} AS double)
             WHEN {text} RLIKE r'(?i)^[+-]?nan\z' THEN double('NaN') END"""
    return (
        metric_logs.select(*LOGGED_COLUMNS)
        .distinct()
        .selectExpr("*", f"{value_expr} AS value")
    )


def get_latest_metric_values(metric_values: DataFrame) -> DataFrame:
    """Return the latest finite value and the numeric and skipped row counts per run and metric."""
    metrics = aggregate(
        metric_values,
        ["run_id", "metric_name"],
        "count(value) AS n_numeric",
        "count_if(value IS NULL) AS n_skipped",
        f"max(if({is_finite('value')}, struct(logged_at, value), NULL)) AS latest",
    )
    return metrics.selectExpr(
        "* EXCEPT (latest)",
        "latest.value AS latest_value",
        "latest.logged_at AS latest_at",
    )


def collect_metrics_by_run(latest_metrics: DataFrame) -> DataFrame:
    """Return one row per run with a `metrics` map, omitting metrics that have no finite value."""
    entry_expr = "if(latest_value IS NULL, NULL, struct(metric_name, latest_value))"
    return aggregate(
        latest_metrics,
        ["run_id"],
        f"map_from_entries(sort_array(collect_list({entry_expr}))) AS metrics",
    )


def build_leaderboard(latest_metrics: DataFrame) -> DataFrame:
    """Rank all runs by their lowest validation loss, with nulls last."""
    is_val_loss = f"metric_name RLIKE r'{_VALIDATION_LOSS_PATTERN}'"
    runs = aggregate(
        latest_metrics,
        ["run_id"],
        f"min(latest_value) FILTER (WHERE {is_val_loss}) AS best_val_loss",
        "any(endswith(metric_name, '_final')) AS finished",
        "max(latest_at) AS last_value_at",
        "sum(n_skipped) AS n_skipped",
    )
    sort_keys = ["isnull(best_val_loss)", "best_val_loss", "run_id"]
    return with_row_number(runs, sort_keys, "rank", start=1)


def simulate_early_stopping(latest_metrics: DataFrame, patience: int = 2) -> DataFrame:
    """Return each run's early-stopping epoch and best epoch. Assumes fewer than 10,000 epochs."""
    epochs = latest_metrics.selectExpr(
        "run_id",
        f"try_cast(regexp_extract(metric_name, r'{_VALIDATION_LOSS_PATTERN}') AS int) AS epoch",
        "latest_value AS loss",
    ).filter("epoch IS NOT NULL AND loss IS NOT NULL")
    epoch_window = "PARTITION BY run_id ORDER BY epoch ROWS"
    previous_best_loss = (
        f"min(loss) OVER ({epoch_window} BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    recently_improved = f"any(improves) OVER ({epoch_window} {patience - 1} PRECEDING)"
    flagged_epochs = (
        epochs.selectExpr(
            "*", f"coalesce(loss < {previous_best_loss}, true) AS improves"
        )
        .selectExpr("*", f"if({recently_improved}, NULL, epoch) AS stalled")
        .selectExpr("*", "min(stalled) OVER (PARTITION BY run_id) AS stop")
    )
    runs = aggregate(
        flagged_epochs,
        ["run_id"],
        "int(count(*)) AS n_epochs",
        "min(stop) AS stop_epoch",
        "min(struct(loss, epoch)) FILTER (WHERE stop IS NULL OR epoch < stop) AS best",
        "int(count_if(epoch > stop)) AS n_wasted",
    )
    return runs.selectExpr(
        "run_id",
        "n_epochs",
        "stop_epoch",
        "best.epoch AS best_epoch",
        "best.loss AS best_val_loss",
        "n_wasted",
    )
