"""Helpers for running NumPy over a DataFrame in bounded blocks distributed by Spark."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.operators.summaries import aggregate, arrow_schema, union_tables
from broadsheet.session import materialise, get_compute_parallelism

TILE_ROWS = 4096

_TILE_KEYS = ["bucket", "down", "across"]


def release_memory() -> None:
    """Return memory freed by earlier tasks to the OS before a memory-intensive task.

    Spark reuses its Python workers, in which Arrow and NumPy each retain freed memory in their
    own allocators. A worker would otherwise hold the sum of their peak usage over all past steps.
    """
    # PyArrow only releases the current pool, so activate each in turn, ending with the default.
    for pool in (pa.system_memory_pool(), pa.default_memory_pool()):
        pa.set_memory_pool(pool)
        pool.release_unused()


def sum_over_partitions(
    df: DataFrame,
    terms: Callable[[Iterator[pa.RecordBatch]], Iterable[np.ndarray]],
    shape: int | tuple[int, ...],
) -> np.ndarray:
    """Sum the fixed-size arrays that `terms` yields for the batches of each partition.

    Each partition computes a partial sum and a shuffle combines them, so the driver collects
    only one array regardless of the number of tasks.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial = sum(
            terms(batch for batch in batches if batch.num_rows), np.zeros(shape)
        ).ravel()
        indices = np.flatnonzero(partial)
        yield pa.record_batch({"slot": indices, "value": partial[indices]})

    partials = df.mapInArrow(sum_partition, "slot bigint, value double")
    sums = aggregate(partials, ["slot"], "sum(value) AS value").toArrow()
    total = np.zeros(shape)
    total.flat[np.asarray(sums["slot"])] = np.asarray(sums["value"])
    return total


def compare_in_tiles(
    queries: DataFrame,
    candidates: DataFrame,
    id_cols: tuple[str, str],
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Apply `compare` to select the best candidates for queries in the same `bucket`.

    Each bucket is hash-partitioned by the two `id_cols` into a grid of tiles with about `tile_rows`
    rows per side. This spreads a skewed bucket over many tasks without materialising pairs as rows.
    """
    combined = union_tables(
        queries.selectExpr("bucket", "1 AS query"),
        candidates.selectExpr("bucket", "1 AS candidate"),
    )
    grid_sizes = materialise(
        aggregate(
            combined,
            ["bucket"],
            f"ceil(count(query) / {tile_rows}) AS n_down",
            f"ceil(count(candidate) / {tile_rows}) AS n_across",
        ).filter("n_down > 0 AND n_across > 0")
    )

    def group_by_tile(
        df: DataFrame, id_col: str, hash_axis: str, replication_axis: str
    ):
        # Spark's size estimates ignore the explode, so it would broadcast that side without a hint.
        tiled = df.join(F.broadcast(grid_sizes), "bucket").selectExpr(
            *df.columns,
            f"pmod(xxhash64({id_col}), n_{hash_axis}) AS {hash_axis}",
            f"explode(sequence(0L, n_{replication_axis} - 1)) AS {replication_axis}",
        )
        # Both sides may derive from one table; re-alias the columns to avoid ambiguous references.
        aliased = tiled.toDF(*tiled.columns)
        return aliased.repartition(
            get_compute_parallelism(df.sparkSession), *_TILE_KEYS
        ).groupBy(*_TILE_KEYS)

    empty_result = arrow_schema(schema).empty_table()

    def compare_tile(left: pa.Table, right: pa.Table) -> pa.Table:
        if not (left.num_rows and right.num_rows):
            return empty_result
        return compare(left.drop_columns(_TILE_KEYS), right.drop_columns(_TILE_KEYS))

    query_tiles = group_by_tile(
        queries, id_cols[0], hash_axis="down", replication_axis="across"
    )
    candidate_tiles = group_by_tile(
        candidates, id_cols[1], hash_axis="across", replication_axis="down"
    )
    return query_tiles.cogroup(candidate_tiles).applyInArrow(compare_tile, schema)
