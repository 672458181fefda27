"""TF-IDF weights of word shingles, with exact document frequencies over the whole corpus.

A corpus has about as many distinct shingles as words, and nearly all occur once. To avoid shuffling
one row per shingle, each block of texts pre-aggregates its counts into packed rows (`parcels`), one
per hash range. Totals are returned to the block only for shingles that occur in multiple texts.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, PandasCogroupedOps, Window
from pyspark.sql import functions as F

from broadsheet.llm import documents
from broadsheet.llm.arrays import (
    sizes_to_offsets,
    offsets_to_row_indices,
    pack,
    rebatch,
    run_offsets,
    unpack,
)
from broadsheet.llm.words import shingle_hashes, word_hashes
from broadsheet.session import set_aside, get_compute_parallelism

# Target number of shingles per hash range. Each range is aggregated in memory.
SHINGLES_PER_RANGE = 1 << 20

# A node id stores the row number in this many low bits and the partition id in the high bits.
_ROW_BITS = 33
_TEXT_SCHEMA = "text_key binary, node bigint, turn int, n_words bigint, words binary"
_SHINGLE_COUNT_SCHEMA = "block int, range int, shingles binary, counts binary"


class WeightedSets(NamedTuple):
    """Ragged array of distinct shingles and their weights, sorted by shingle within each text."""

    shingles: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray


class DistinctTexts:
    """The deduplicated texts of a corpus, stored as word hashes in blocks of bounded size.

    `rows` contains each text's `text_key`, unique `node` id, `block` and `words`.
    """

    def __init__(self, docs: DataFrame):
        texts = docs.select(documents.text_key(), documents.text())
        # Each task deduplicates its texts locally before the shuffle.
        row_number = F.row_number().over(
            Window.partitionBy("text_key").orderBy("text_key")
        )
        deduplicated = (
            texts.withColumn("copy", row_number).where("copy = 1").drop("copy")
        )
        hashed_texts = set_aside(deduplicated.mapInArrow(_hash_words, _TEXT_SCHEMA))
        partition_id = f"int(shiftright(node, {_ROW_BITS}))"
        self.n_texts, self._most_shingles, n_partitions = hashed_texts.selectExpr(
            "count(*)",
            "ifnull(sum(n_words + 1), 0)",
            f"ifnull(max({partition_id}), 0) + 1",
        ).first()
        # Interleave block ids across partitions so round-robin assignment spreads them evenly.
        self.rows = hashed_texts.selectExpr(
            "*", f"turn * {n_partitions} + {partition_id} AS block"
        )

    def with_frequencies(self, width: int) -> PandasCogroupedOps:
        """Cogroup each block with the document frequencies of its shingles, where above 1."""
        n_ranges = self._most_shingles // SHINGLES_PER_RANGE + 1
        n_partitions = get_compute_parallelism(self.rows.sparkSession)
        doc_frequencies = set_aside(
            self.rows.select("block", "words")
            .mapInArrow(
                partial(_emit_partial_counts, width=width, n_ranges=n_ranges),
                _SHINGLE_COUNT_SCHEMA,
            )
            .repartitionById(n_partitions, "range")
            .groupBy("range")
            .applyInArrow(_aggregate_counts, _SHINGLE_COUNT_SCHEMA)
        )
        grouped_texts, grouped_frequencies = (
            df.repartitionById(n_partitions, "block").groupBy("block")
            for df in (self.rows.select("block", "node", "words"), doc_frequencies)
        )
        return grouped_texts.cogroup(grouped_frequencies)


def compute_shingle_weights(
    texts: pa.Table, parcels: pa.Table, n_texts: int, width: int
) -> tuple[WeightedSets, np.ndarray]:
    """Return a block's weighted shingles and the fraction of each text's weight in shared shingles.

    IDF is normalised by the text's median IDF and capped at 1. Near-duplicates make their shared
    shingles frequent while their edits stay rare, so plain IDF would lower their similarity as
    their number grows. Boilerplate within a text is still down-weighted.
    """
    shingles, counts, offsets = _count_shingles_per_text(texts["words"], width)
    doc_frequencies = _lookup_totals(shingles, *_unpack_counts(parcels))
    idf = smoothed_idf(doc_frequencies, n_texts)
    median_idf = smoothed_idf(_medians(doc_frequencies, offsets), n_texts)
    weights = counts * np.minimum(idf / np.repeat(median_idf, np.diff(offsets)), 1)
    shared_weight = np.add.reduceat(weights * (doc_frequencies > 1), offsets[:-1])
    return WeightedSets(shingles, weights, offsets), shared_weight / np.add.reduceat(
        weights, offsets[:-1]
    )


def smoothed_idf(doc_frequencies: np.ndarray, n_texts: int) -> np.ndarray:
    """Return the smoothed IDF (at least 1) for document frequencies over all distinct texts."""
    return 1 + np.log((1 + n_texts) / (1 + doc_frequencies))


def _medians(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the lower median of each text's values."""
    sorted_values = values.copy()
    for text_values in np.split(sorted_values, offsets[1:-1]):
        text_values.sort()
    return sorted_values[(offsets[:-1] + offsets[1:] - 1) // 2]


def _hash_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    next_node_id = TaskContext.get().partitionId() << _ROW_BITS
    for batch_index, batch in enumerate(rebatch(batches, "text", 4 << 20)):
        words, offsets = word_hashes(batch["text"])
        yield pa.record_batch(
            {
                "text_key": batch["text_key"],
                "node": np.arange(next_node_id, next_node_id + len(batch)),
                "turn": np.full(len(batch), batch_index, np.int32),
                "n_words": np.diff(offsets),
                "words": pack(words, offsets),
            }
        )
        next_node_id += len(batch)


def _count_shingles_per_text(
    words: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's sorted distinct shingles, their counts and the per-text offsets."""
    shingles, offsets = shingle_hashes(*unpack(words, np.uint32), width)
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    runs = run_offsets(shingles, offsets_to_row_indices(offsets))
    return shingles[runs[:-1]], np.diff(runs), np.searchsorted(runs, offsets)


def _emit_partial_counts(
    batches: Iterable[pa.RecordBatch], width: int, n_ranges: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        block_ids = batch["block"].to_numpy()
        for block_id in np.unique(block_ids):
            block_shingles = _count_shingles_per_text(
                batch["words"].filter(block_ids == block_id), width
            )[0]
            shingles, counts = np.unique(block_shingles, return_counts=True)
            hash_ranges = ((shingles >> 32) * np.uint64(n_ranges) >> 32).astype(
                np.int32
            )
            offsets = run_offsets(hash_ranges)
            yield pa.record_batch(
                {
                    "block": np.full(len(offsets) - 1, block_id),
                    "range": hash_ranges[offsets[:-1]],
                    "shingles": pack(shingles, offsets),
                    "counts": pack(counts, offsets),
                }
            )


def _unpack_counts(parcels: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return (
        unpack(parcels["shingles"], np.uint64)[0],
        unpack(parcels["counts"], np.int64)[0],
    )


def _aggregate_counts(parcels: pa.Table) -> pa.Table:
    shingles, offsets = unpack(parcels["shingles"], np.uint64)
    order = np.argsort(shingles)
    runs = run_offsets(shingles[order])
    totals = np.empty(len(shingles), np.int64)
    counts = unpack(parcels["counts"], np.int64)[0]
    totals[order] = np.repeat(np.add.reduceat(counts[order], runs[:-1]), np.diff(runs))
    is_shared = totals > 1
    offsets = sizes_to_offsets(is_shared)[offsets]
    return (
        parcels.select(["block", "range"])
        .append_column("shingles", pack(shingles[is_shared], offsets))
        .append_column("counts", pack(totals[is_shared], offsets))
        .filter(np.diff(offsets) > 0)
    )


def _lookup_totals(
    shingles: np.ndarray, shared_shingles: np.ndarray, totals: np.ndarray
) -> np.ndarray:
    """Look up each shingle's document frequency, defaulting to 1."""
    indices = pc.index_in(shingles, pa.array(shared_shingles)).fill_null(-1).to_numpy()
    return np.append(totals, 1)[indices]
