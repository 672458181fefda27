"""Helpers for ragged NumPy arrays and Arrow record batches, for use inside tasks.

A ragged array is a flat array of values with `offsets`: row i is values[offsets[i]:offsets[i + 1]].
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Fixed per-row overhead, so that a byte limit also caps the number of empty rows.
_ROW_BYTES = 64


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield row slices with a total size of at most `limit`; oversized rows get their own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def row_bytes(column: pa.Array) -> np.ndarray:
    """Estimate the size in bytes of each row in a non-null string or binary column."""
    return pc.binary_length(column).to_numpy() + _ROW_BYTES


def rebatch(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = 2 << 20
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches with up to `max_bytes` of `column` data to limit task memory."""
    pending = None
    for batch in filter(len, batches):
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        *full, pending = (
            rows[span] for span in slice_by_size(row_bytes(rows[column]), max_bytes)
        )
        yield from full
    if pending is not None:
        yield pending


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to offsets."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_indices_to_offsets(row_indices: np.ndarray, n_rows: int) -> np.ndarray:
    """Convert sorted per-value row indices to offsets."""
    return np.searchsorted(row_indices, np.arange(n_rows + 1))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges [start, start + size)."""
    offsets = sizes_to_offsets(sizes)
    indices = np.repeat(starts - offsets[:-1], sizes)
    indices += np.arange(offsets[-1])
    return indices


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all `columns`."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Encode a ragged array as a binary column to avoid per-element processing in Spark."""
    offset_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offset_buffer, data]
    )


def unpack(
    column: pa.Array | pa.ChunkedArray, dtype=np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a non-null binary or string column into values and offsets."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offset_buffer, data = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 mixing function."""
    mixed = values + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return mixed
