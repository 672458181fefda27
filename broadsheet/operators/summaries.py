"""Aggregation helpers shared across jobs."""

from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from broadsheet.functions.lists import evaluate_once


def aggregate(df: DataFrame, group_keys: Sequence[str], *agg_exprs: str) -> DataFrame:
    """Run a `GROUP BY` with keys and aggregates given as SQL expressions."""
    return df.groupBy(*map(F.expr, group_keys)).agg(*map(F.expr, agg_exprs))


def union_tables(*tables: DataFrame) -> DataFrame:
    """Union tables by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def merge_summaries(*summaries: DataFrame) -> DataFrame:
    """Merge one-row summaries into one row. The union runs them concurrently and avoids a join."""
    combined = union_tables(*summaries)
    return combined.selectExpr(
        *(f"max({column}) AS {column}" for column in combined.columns)
    )


def with_scalar(
    df: DataFrame, output_col: str, source_df: DataFrame, agg_expr: str
) -> DataFrame:
    """Add an aggregate over `source_df` to every row using a scalar subquery."""
    return df.withColumn(output_col, source_df.selectExpr(agg_expr).scalar())


def with_min_max(df: DataFrame, value_expr: str) -> DataFrame:
    """Add `span`, a struct with the global minimum and maximum of `value_expr`."""
    bounds_expr = f"struct(min({value_expr}) AS lowest, max({value_expr}) AS highest)"
    return with_scalar(df, "span", df, bounds_expr)


def checksum_expr(columns: str) -> str:
    """Return a SQL aggregate that checksums `columns` independently of row order."""
    return f"concat_ws(':', count(*), sum(cast(xxhash64({columns}) AS decimal(28))))"


def count_elements(df: DataFrame, array_expr: str, element_col: str) -> DataFrame:
    """Count each element's occurrences (n_entries) and the arrays that contain it (n_lists).

    Arrays are deduplicated within each row, so both counts are partially aggregated before a
    single shuffle.
    """
    arrays = df.selectExpr(f"{evaluate_once(array_expr)} AS items").selectExpr(
        "stack(2, items, false, array_distinct(items), true) AS (items, deduplicated)"
    )
    return aggregate(
        arrays.selectExpr(f"explode(items) AS {element_col}", "deduplicated"),
        [element_col],
        "count_if(NOT deduplicated) AS n_entries",
        "count_if(deduplicated) AS n_lists",
    )


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def create_report(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a small DataFrame from a job's run summary rows."""
    report_schema = arrow_schema(schema)
    table = pa.Table.from_pylist(
        [dict(zip(report_schema.names, row)) for row in rows], report_schema
    )
    return spark.createDataFrame(table, schema)
