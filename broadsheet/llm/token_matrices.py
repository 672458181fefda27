"""Sequence packing of documents into token id matrices that a trainer can read without parsing."""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from broadsheet.llm import documents
from broadsheet.llm.arrays import (
    to_list_array,
    row_indices_to_offsets,
    pack,
    concat_ranges,
    rebatch,
    unpack,
)
from broadsheet.llm.tokenizer import BATCH_BYTES, Tokenizer
from broadsheet.sources.files import write_json

SEQUENCE_SCHEMA = (
    "matrix_id bigint, row int, n_tokens int, input_ids binary, position_ids binary, "
    "cu_seqlens array<int>, doc_ids array<bigint>, doc_nos array<int>, doc_offsets array<bigint>"
)
LAYOUT_FILE = "_layout.json"


def pack_token_matrices(
    docs: DataFrame,
    tokenizer: Tokenizer,
    length: int = 2048,
    matrix_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Tokenise documents and pack them into rows of `length` tokens using best-fit decreasing.

    Each task builds one matrix per `matrix_bytes` of text. There is no shuffle, so the partitioning
    of `docs` determines which documents share a matrix. Every document ends with an end-of-text
    (EOT) token. Documents longer than `length` are split into full rows and a remainder, without
    truncation.

    Returns one row per matrix row, keyed by `matrix_id` and `row`:

    - `input_ids`, `position_ids`: `length` little-endian integers each (see `build_layout`).
      Positions restart at 0 with each segment. After `n_tokens`, ids are padded with EOT tokens
      and positions with 0.
    - `cu_seqlens`: cumulative segment lengths, starting at 0.
    - `doc_ids`, `doc_nos`, `doc_offsets`: each segment's document id, that document's index within
      the matrix, and the segment's token offset within the document.

    A null or empty text produces a single EOT token. Null ids and duplicate rows are preserved.
    Segments of equal length are placed in input order. Other columns are ignored, and empty input
    produces empty output.
    """
    if length < 1:
        raise ValueError("length must be positive.")
    pack_fn = partial(
        _pack_partition, tokenizer=tokenizer, length=length, matrix_bytes=matrix_bytes
    )
    return docs.select(documents.doc_id(), documents.text()).mapInArrow(
        pack_fn, SEQUENCE_SCHEMA
    )


def write_token_matrices(
    docs: DataFrame, tokenizer: Tokenizer, output_dir: str, length: int = 2048
) -> DataFrame:
    """Write packed sequences and their layout to a new directory, and read the sequences back.

    The output is Parquet, so Spark commits the files and task retries leave no partial output.
    """
    sequences = pack_token_matrices(docs, tokenizer, length)
    sequences.write.option("parquet.block.size", 16 << 20).parquet(
        output_dir, compression="zstd"
    )
    write_json(
        docs.sparkSession,
        f"{output_dir}/{LAYOUT_FILE}",
        build_layout(tokenizer, length),
    )
    return docs.sparkSession.read.schema(SEQUENCE_SCHEMA).parquet(output_dir)


def build_layout(tokenizer: Tokenizer, length: int) -> dict:
    """Return the metadata readers need: row length, EOT token id and both columns' NumPy dtypes."""
    return {
        "length": length,
        "end_of_text": tokenizer.end_of_text,
        "input_ids": tokenizer.dtype.str,
        "position_ids": "<u2" if length <= 1 << 16 else "<u4",
    }


def to_matrix(sequences: pa.Table, column: str, layout: dict) -> np.ndarray:
    """View `input_ids` or `position_ids` as a matrix, given the `layout` they were written in."""
    return unpack(sequences[column], layout[column])[0].reshape(-1, layout["length"])


class FreeSpaceTree:
    """Segment tree that indexes rows by free space for best-fit lookups."""

    def __init__(self, length: int):
        self._first_leaf = 1 << length.bit_length()
        self._most_room = [0] * (2 * self._first_leaf)
        self._rows: dict[int, list[int]] = {}

    def add(self, row: int, free_space: int) -> None:
        """Insert a row with the given free space."""
        self._rows.setdefault(free_space, []).append(row)
        self._set_leaf(free_space, free_space)

    def take(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fit `(row, free_space)` for a positive `size`; return None if none fits."""
        if self._most_room[1] < size:
            return None
        node = 1
        while node < self._first_leaf:
            node = 2 * node + (self._most_room[2 * node] < size)
        free_space = node - self._first_leaf
        row = self._rows[free_space].pop()
        if not self._rows[free_space]:
            self._set_leaf(free_space, 0)
        return row, free_space

    def _set_leaf(self, free_space: int, value: int) -> None:
        tree = self._most_room
        node = self._first_leaf + free_space
        while node and tree[node] != value:
            tree[node] = value
            value = max(value, tree[node ^ 1])
            node = node // 2


def best_fit_decreasing(
    sizes: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each segment a row and start column. Sizes must be between 1 and `length`."""
    rows, columns = np.empty((2, len(sizes)), np.int64)
    tree, n_rows = FreeSpaceTree(length), 0
    order = np.argsort(-sizes, kind="stable")
    for segment_index, size in zip(order.tolist(), sizes[order].tolist()):
        row, free_space = tree.take(size) or (n_rows, length)
        n_rows = max(n_rows, row + 1)
        rows[segment_index], columns[segment_index] = row, length - free_space
        tree.add(row, free_space - size)
    return rows, columns


def _pack_partition(
    batches: Iterable[pa.RecordBatch],
    tokenizer: Tokenizer,
    length: int,
    matrix_bytes: int,
) -> Iterator[pa.RecordBatch]:
    encode = tokenizer.encoder()
    layout = build_layout(tokenizer, length)
    first_id = TaskContext.get().partitionId() << 32
    for matrix_id, batch in enumerate(rebatch(batches, "text", matrix_bytes), first_id):
        yield _build_matrix_batch(
            matrix_id, batch["doc_id"], *encode(batch["text"]), layout
        )


def _build_matrix_batch(
    matrix_id: int,
    doc_ids: pa.Array,
    tokens: np.ndarray,
    offsets: np.ndarray,
    layout: dict,
) -> pa.RecordBatch:
    length = layout["length"]
    doc_sizes = np.diff(offsets) + 1
    n_segments = -(-doc_sizes // length)
    doc_indices = np.repeat(np.arange(len(doc_ids)), n_segments)
    doc_offsets = concat_ranges(np.zeros_like(n_segments), n_segments) * length
    sizes = np.minimum(doc_sizes[doc_indices] - doc_offsets, length)
    rows, columns = best_fit_decreasing(sizes, length)

    # The matrix is prefilled with EOT tokens, so a document's last segment needs no explicit EOT.
    n_rows = rows.max() + 1
    input_ids = np.full((n_rows, length), layout["end_of_text"], layout["input_ids"])
    position_ids = np.zeros((n_rows, length), layout["position_ids"])
    position_range = np.arange(length)
    for doc_index, start, size, row, column in np.c_[
        doc_indices, doc_offsets, sizes, rows, columns
    ].tolist():
        segment = tokens[offsets[doc_index] : offsets[doc_index + 1]][
            start : start + size
        ]
        input_ids[row, column : column + len(segment)] = segment
        position_ids[row, column : column + size] = position_range[:size]

    order = np.lexsort((columns, rows))
    segment_offsets = row_indices_to_offsets(rows[order], n_rows)
    row_boundaries = np.arange(n_rows + 1)
    ends = (columns + sizes)[order].astype(np.int32)
    return pa.record_batch(
        {
            "matrix_id": np.full(n_rows, matrix_id),
            "row": np.arange(n_rows, dtype=np.int32),
            "n_tokens": ends[segment_offsets[1:] - 1],
            "input_ids": pack(input_ids.ravel(), row_boundaries * length),
            "position_ids": pack(position_ids.ravel(), row_boundaries * length),
            "cu_seqlens": to_list_array(
                np.insert(ends, segment_offsets[:-1], 0),
                segment_offsets + row_boundaries,
            ),
            "doc_ids": to_list_array(doc_ids.take(doc_indices[order]), segment_offsets),
            "doc_nos": to_list_array(
                doc_indices[order].astype(np.int32), segment_offsets
            ),
            "doc_offsets": to_list_array(doc_offsets[order], segment_offsets),
        }
    )
