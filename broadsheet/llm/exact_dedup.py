"""Sort-based exact deduplication that compares full texts, so hash collisions cannot cause matches."""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.llm import documents
from broadsheet.llm.arrays import rebatch
from broadsheet.session import set_aside

Normaliser = Callable[[pa.Array], pa.Array]

# Prefix length for range partitioning. Keeps the boundary sample small regardless of text length.
_SPLITTER_BYTES = 24
_RUN_SCHEMA = (
    "doc_id bigint, text_key binary, text_sha256 string, run bigint, border binary"
)


def unchanged(texts: pa.Array) -> pa.Array:
    """Return the texts unchanged, so that only identical texts match."""
    return texts


def ascii_lowered(texts: pa.Array) -> pa.Array:
    """Lowercase A-Z for ASCII case-insensitive matching."""
    return pc.ascii_lower(texts)


def find_exact_duplicates(
    docs: DataFrame, normalise: Normaliser = unchanged, keep_largest: bool = False
) -> DataFrame:
    """Group documents by normalised text and keep the smallest id (the largest if `keep_largest`).

    The normalised bytes are range-partitioned and sorted within each partition, and every text is
    compared in full with the previous one. The partition key includes the digest and the id to
    avoid skew from a common prefix or a very large duplicate group. Runs of equal texts that span
    partition boundaries are then merged, again by comparing full texts.

    Returns one row per input row: `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256` of the
    normalised text and `text_key` of the original. Null texts are treated as empty. A null id is
    kept only if its group has no other id. Duplicate rows are each counted and get the same result.
    Other columns are ignored, and empty input gives empty output.
    """
    normalised = docs.select(
        documents.doc_id(), documents.text_key(), documents.text()
    ).mapInArrow(
        partial(_normalise_batches, normalise=normalise),
        "doc_id bigint, text_key binary, content binary",
    )
    keyed = normalised.selectExpr(
        "*",
        f"substr(content, 1, {_SPLITTER_BYTES}) AS head",
        "sha2(content, 256) AS text_sha256",
    )
    runs = set_aside(
        keyed.repartitionByRange("head", "text_sha256", "doc_id")
        .sortWithinPartitions("head", "text_sha256", "content")
        .mapInArrow(_number_runs, _RUN_SCHEMA)
    )
    members = runs.join(_merge_boundary_runs(runs), "run", "left").selectExpr(
        "doc_id", "text_key", "text_sha256", "coalesce(first_run, run) AS run"
    )
    keep_id = (F.max if keep_largest else F.min)("doc_id").alias("keep_id")
    duplicate_groups = (
        members.groupBy("run")
        .agg(keep_id, F.count("*").alias("size"))
        .filter("size > 1")
    )
    return members.join(set_aside(duplicate_groups), "run", "left").selectExpr(
        "doc_id",
        "coalesce(keep_id, doc_id) AS keep_id",
        "coalesce(size, 1L) AS group_size",
        "doc_id <=> coalesce(keep_id, doc_id) AS kept",
        "text_sha256",
        "text_key",
    )


def drop_exact_duplicates(
    docs: DataFrame, normalise: Normaliser = unchanged, keep_largest: bool = False
) -> DataFrame:
    """Return exactly one row of `docs`, with all columns, per `find_exact_duplicates` group."""
    kept_docs = find_exact_duplicates(docs, normalise, keep_largest).filter("kept")
    # One id may have several original texts that normalise to the same value.
    kept_keys = kept_docs.groupBy("doc_id", "text_sha256").agg(
        F.min("text_key").alias("text_key")
    )
    return documents.select_documents(docs, kept_keys)


def _normalise_batches(
    batches: Iterable[pa.RecordBatch], normalise: Normaliser
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch(batches, "text"):
        content = normalise(batch["text"]).cast(pa.binary())
        yield batch.drop_columns("text").append_column("content", content)


def _number_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Assign an id to each run of equal texts in a sorted partition.

    Only the first and last rows of the partition retain their text, in `border`.
    """
    last_run_id = TaskContext.get().partitionId() << 33
    previous_text = None
    for batch, next_batch in pairwise(chain(rebatch(batches, "content"), [None])):
        content = batch["content"]
        is_run_start = np.ones(len(batch), bool)
        is_run_start[0] = content[0].as_py() != previous_text
        is_run_start[1:] = pc.not_equal(content[1:], content[:-1])
        run_ids = last_run_id + np.cumsum(is_run_start)
        is_boundary = np.zeros(len(batch), bool)
        is_boundary[0] = previous_text is None
        is_boundary[-1] |= next_batch is None
        yield (
            batch.select(["doc_id", "text_key", "text_sha256"])
            .append_column("run", pa.array(run_ids))
            .append_column(
                "border",
                content.take(pa.array(np.arange(len(batch)), mask=~is_boundary)),
            )
        )
        last_run_id = run_ids[-1]
        previous_text = content[-1].as_py()


def _merge_boundary_runs(runs: DataFrame) -> DataFrame:
    """Map each `run` at a partition boundary to the `first_run` with the same text.

    At most two rows per partition are involved.
    """
    boundary_groups = runs.filter("border IS NOT NULL").groupBy("border")
    return boundary_groups.agg(F.collect_set("run").alias("runs")).selectExpr(
        "explode(runs) AS run", "array_min(runs) AS first_run"
    )
