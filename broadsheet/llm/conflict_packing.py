"""Best-fit bin packing of documents with conflict constraints."""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Collection, Iterable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from broadsheet.llm import documents
from broadsheet.session import set_aside, get_compute_parallelism

_DOCUMENT_COLUMNS = ("doc_id", "source", "cluster_id", "doc_tokens")
_PIECE_COLUMNS = ("doc_id", "copy", "source", "cluster_id", "doc_offset", "n_tokens")
_PLACEMENT_SCHEMA = (
    "doc_id bigint, copy bigint, source string, cluster_id bigint, doc_offset bigint, "
    "n_tokens int, bin_id bigint, bin_offset int"
)


class Piece(NamedTuple):
    """A document piece's size, with bitmasks for its source, conflicting sources and cluster."""

    size: int
    source: int
    shunned_sources: int
    cluster: int


def pack_without_conflicts(
    docs: DataFrame,
    capacity: int = 2048,
    distinct_sources: bool = True,
    rival_sources: Collection[tuple[str, str]] = (),
    shard_pieces: int = 4096,
    seed: int = 0,
) -> DataFrame:
    """Pack documents (`doc_id`, `n_tokens`, `source`, long `cluster_id`) into bins of `capacity`.

    Two pieces never share a bin if they come from the same duplicate cluster, from a pair in
    `rival_sources`, or from the same source when `distinct_sources` is set. Documents longer than
    `capacity` are split into full-size pieces and a remainder. Pieces are hash-partitioned into
    shards of about `shard_pieces`, without grouping by source or cluster, and each shard is packed
    longest first by `best_fit`. The result is the same on any Spark cluster.

    Returns one row per piece: `doc_id`, `copy`, `source`, `cluster_id`, `doc_offset`, `n_tokens`,
    `bin_id` and `bin_offset`. Duplicate rows are all packed and numbered by `copy`. Null sources
    and clusters never conflict, null ids are preserved, and a null or negative token count produces
    a zero-length piece. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive.")
    doc_sizes = set_aside(
        docs.select(
            documents.doc_id(),
            F.col("source").cast("string"),
            F.col("cluster_id").cast("bigint"),
            F.expr("greatest(bigint(n_tokens), 0)"),
        ).toDF(*_DOCUMENT_COLUMNS)
    )
    last_piece = f"greatest(doc_tokens - 1, 0) DIV {capacity}"
    n_pieces = doc_sizes.selectExpr(f"sum({last_piece} + 1)").first()[0] or 0
    pieces = (
        _with_copy_index(doc_sizes)
        .selectExpr("*", f"explode(sequence(0L, {last_piece})) AS piece")
        .selectExpr("*", f"piece * {capacity} AS doc_offset")
        .selectExpr("*", f"int(least(doc_tokens - doc_offset, {capacity})) AS n_tokens")
    )
    shard_id = F.pmod(
        F.xxhash64(F.lit(seed), *_PIECE_COLUMNS), F.lit(n_pieces // shard_pieces + 1)
    )
    pack_shard = partial(
        _pack_shard,
        capacity=capacity,
        distinct_sources=distinct_sources,
        rivals=rival_sources,
    )
    return (
        pieces.select(*_PIECE_COLUMNS, shard_id.alias("shard"))
        .repartition(get_compute_parallelism(docs.sparkSession), "shard")
        .groupBy("shard")
        .applyInArrow(lambda shard: pack_shard(shard), _PLACEMENT_SCHEMA)
    )


def best_fit(pieces: Iterable[Piece], capacity: int) -> list[tuple[int, int]]:
    """Return each piece's (bin, offset), choosing the fullest bin it fits without a conflict.

    Bins are sorted by free space, then by creation order. The search scans forward from the first
    bin with enough space.
    """
    sorted_bins: list[tuple[int, int]] = []
    source_masks = []
    cluster_masks = []
    placements = []
    for size, source, conflict_mask, cluster in pieces:
        for i in range(bisect_left(sorted_bins, (size, 0)), len(sorted_bins)):
            free_space, bin_id = sorted_bins[i]
            if not (
                source_masks[bin_id] & conflict_mask or cluster_masks[bin_id] & cluster
            ):
                del sorted_bins[i]
                break
        else:
            free_space, bin_id = capacity, len(source_masks)
            source_masks.append(0)
            cluster_masks.append(0)
        source_masks[bin_id] |= source
        cluster_masks[bin_id] |= cluster
        insort(sorted_bins, (free_space - size, bin_id))
        placements.append((bin_id, capacity - free_space))
    return placements


def _with_copy_index(doc_sizes: DataFrame) -> DataFrame:
    """Number duplicate rows from 0, using per-partition counts to avoid moving them to one task."""
    counts = (
        doc_sizes.withColumn("part", F.spark_partition_id())
        .groupBy(*_DOCUMENT_COLUMNS, "part")
        .count()
    )
    running_total = F.sum("count").over(
        Window.partitionBy(*_DOCUMENT_COLUMNS).orderBy("part")
    )
    repartitioned = counts.withColumn("upto", running_total).repartition(
        *_DOCUMENT_COLUMNS, "part"
    )
    return repartitioned.selectExpr(
        *_DOCUMENT_COLUMNS, "explode(sequence(upto - count, upto - 1)) AS copy"
    )


def _assign_bitmasks(keys: Iterable) -> Counter:
    """Assign a unique bit to each distinct key; null and unknown keys map to 0."""
    return Counter({key: 1 << i for i, key in enumerate(set(keys) - {None})})


def _pack_shard(
    shard: pa.Table,
    capacity: int,
    distinct_sources: bool,
    rivals: Collection[tuple[str, str]],
) -> pa.Table:
    sort_keys = [
        ("n_tokens", "descending"),
        *((name, "ascending") for name in _PIECE_COLUMNS[:-1]),
    ]
    rows = shard.select(_PIECE_COLUMNS).sort_by(sort_keys)
    sizes, sources, clusters = (
        rows[c].to_pylist() for c in ("n_tokens", "source", "cluster_id")
    )
    source_bits = _assign_bitmasks(sources)
    cluster_bits = _assign_bitmasks(
        cluster for cluster, n in Counter(clusters).items() if n > 1
    )
    conflict_masks = source_bits.copy() if distinct_sources else Counter()
    for source_a, source_b in rivals:
        conflict_masks[source_a] |= source_bits[source_b]
        conflict_masks[source_b] |= source_bits[source_a]
    pieces = (
        Piece(size, source_bits[source], conflict_masks[source], cluster_bits[cluster])
        for size, source, cluster in zip(sizes, sources, clusters)
    )
    bins, offsets = np.array(best_fit(pieces, capacity)).T
    packed = rows.append_column(
        "bin_id", pa.array(shard["shard"][0].as_py() << 32 | bins)
    )
    return packed.append_column("bin_offset", pa.array(offsets, pa.int32()))
