"""Row numbers, prefix sums and top-k lists that avoid moving a whole table to one partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.lists import collection_literal
from broadsheet.functions.scores import rank_key
from broadsheet.session import materialise

# Highest score first, with ties broken by catalogue insertion order.
RANKING_ORDER = (rank_key("score"), "record_id")

# Largest top-k result merged in a single task; larger rankings are range partitioned.
MAX_MERGED_ROWS = 10_000
# Maximum input rows for that merge task, regardless of the table's partition count.
_MAX_MERGE_INPUT = 1_000_000

# monotonically_increasing_id uses this many low bits for the row number, below the partition id.
_ROW_BITS = 33


def with_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str, start: int = 0
) -> DataFrame:
    """Add consecutive row numbers in ascending `order_by` order. The sort key must be unique."""
    partitioned_df = _range_partition_and_sort(df, order_by)
    index_in_partition = f"(_place & {(1 << _ROW_BITS) - 1})"
    row_number = (
        f"{_partition_offset(partitioned_df, '1')} + {index_in_partition} + {start}"
    )
    return partitioned_df.selectExpr(*df.columns, f"{row_number} AS {output_col}")


def with_exclusive_prefix_sum(
    df: DataFrame, order_by: Sequence[str], value_expr: str, output_col: str
) -> DataFrame:
    """Add the sum of the integer `value_expr` over all preceding rows in `order_by` order."""
    partitioned_df = _range_partition_and_sort(df, order_by)
    running_sum = f"sum({value_expr}) OVER (PARTITION BY _range ORDER BY _place ROWS UNBOUNDED PRECEDING)"
    prefix_sum = f"{_partition_offset(partitioned_df, value_expr)} + {running_sum} - ({value_expr})"
    return partitioned_df.selectExpr(*df.columns, f"{prefix_sum} AS {output_col}")


def _range_partition_and_sort(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort into range partitions and materialise, since sampled boundaries vary between runs."""
    sorted_df = df.orderBy(*map(F.expr, order_by))
    return materialise(
        sorted_df.selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _place",
        )
    )


def _partition_offset(partitioned_df: DataFrame, value_expr: str) -> str:
    n_partitions = partitioned_df.rdd.getNumPartitions()
    if n_partitions <= 1:
        return "0L"
    totals = dict(
        partitioned_df.groupBy("_range").agg(F.expr(f"sum({value_expr})")).collect()
    )
    offsets = list(
        accumulate((totals.get(i, 0) for i in range(n_partitions)), initial=0)
    )
    return f"{collection_literal(offsets, 'array<bigint>')}[_range]"


def take_ordered(df: DataFrame, k: int, order_by: Sequence[str]) -> DataFrame:
    """Return the first `k` rows in ascending `order_by` order, for a small constant `k`."""
    coalesced_df = df.coalesce(_MAX_MERGE_INPUT // max(k, 1))
    return coalesced_df.orderBy(*map(F.expr, order_by)).limit(max(k, 0))


def top_k(df: DataFrame, k: int, order_by: Sequence[str] = RANKING_ORDER) -> DataFrame:
    """Return the first `k` rows sorted by `order_by`, with a 1-based `rank`."""
    if k > MAX_MERGED_ROWS:
        ranked_df = with_row_number(df, order_by, "rank", start=1).filter(
            f"rank <= {k}"
        )
        return ranked_df.selectExpr(*df.columns, "int(rank) AS rank")
    top_df = take_ordered(df, k, order_by)
    return top_df.selectExpr(
        "*", f"row_number() OVER (ORDER BY {', '.join(order_by)}) AS rank"
    )


def top_k_per_group(
    df: DataFrame, group_col: str, k: int | str, order_by: Sequence[str] = RANKING_ORDER
) -> DataFrame:
    """Return each group's first `k` rows sorted by `order_by`, with a 1-based `rank`.

    With a constant `k`, each task applies the limit before the shuffle, so skewed groups are safe.
    Pass a column name as `k` only when the groups are known to be small.
    """
    rank_expr = (
        f"row_number() OVER (PARTITION BY {group_col} ORDER BY {', '.join(order_by)})"
    )
    return df.selectExpr("*", f"{rank_expr} AS rank").filter(f"rank <= {k}")


def collect_ranked_lists(
    ranked_df: DataFrame, group_col: str, **array_cols: str
) -> DataFrame:
    """Collect the given columns of a top-k table into rank-ordered arrays, one row per group."""
    entries_expr = (
        f"sort_array(collect_list(struct(rank, {', '.join(array_cols.values())})))"
    )
    grouped_df = ranked_df.groupBy(group_col).agg(F.expr(f"{entries_expr} AS entries"))
    return grouped_df.selectExpr(
        group_col, *(f"entries.{col} AS {alias}" for alias, col in array_cols.items())
    )
