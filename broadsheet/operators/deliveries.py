"""Split a stored feed into ordered batches (deliveries) for incremental processing."""

from itertools import pairwise

from pyspark.sql import DataFrame


def _quantile_boundaries(df: DataFrame, arrival_expr: str, n_batches: int) -> list[int]:
    """Return the values of the integer `arrival_expr` that split `df` into roughly equal batches."""
    fractions = ", ".join(f"{i / n_batches}D" for i in range(1, n_batches + 1))
    (quantiles,) = df.selectExpr(
        f"percentile_approx({arrival_expr}, array({fractions}), 100)"
    ).first()
    return (quantiles or [])[:-1]


def with_delivery(df: DataFrame, arrival_expr: str, n_batches: int) -> DataFrame:
    """Add `delivery`, a zero-based batch index that increases with the integer `arrival_expr`."""
    indicators = (
        f"int({arrival_expr} > {boundary}L)"
        for boundary in _quantile_boundaries(df, arrival_expr, n_batches)
    )
    return df.selectExpr("*", f"int({' + '.join(indicators) or 0}) AS delivery")


def split_by_time(df: DataFrame, time_col: str, n_batches: int) -> list[DataFrame]:
    """Return the batches in order, each as a range filter on `time_col` to allow data skipping."""
    boundaries = _quantile_boundaries(df, f"unix_micros({time_col})", n_batches)
    predicates = [
        "true",
        *(f"{time_col} > timestamp_micros({boundary})" for boundary in boundaries),
        "false",
    ]
    return [df.filter(f"{start} AND NOT {end}") for start, end in pairwise(predicates)]
