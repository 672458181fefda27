"""Removal of repeated passages by content-defined chunking with a gear rolling hash."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.llm import documents
from broadsheet.llm.arrays import (
    to_list_array,
    row_indices_to_offsets,
    sizes_to_offsets,
    offsets_to_row_indices,
    pack,
    concat_ranges,
    rebatch,
    run_offsets,
    splitmix64,
    unpack,
)
from broadsheet.operators.summaries import aggregate
from broadsheet.session import set_aside

_CLEANED_SCHEMA = (
    "doc_id bigint, text string, removed_spans array<struct<start: int, end: int>>, "
    "removed_bytes bigint, repeated_bytes bigint"
)
# Bit width of the gear hash. A byte is shifted out of the hash after this many further bytes.
_GEAR_BITS = 16
# After this many bytes without whitespace, insert a word boundary about every 8 bytes.
_MAX_WORD_BYTES = 24
_SPLIT_THRESHOLD = 1 << (_GEAR_BITS - 3)
# UTF-8 character length by lead byte; 0 for whitespace and continuation bytes.
_CHARACTER_BYTES = np.repeat([0, 1, 0, 2, 3, 4], [0x21, 0x5F, 0x40, 0x20, 0x10, 0x10])
# Odd base of the polynomial hash (modulo 2^64) over a chain's chunk digests.
_CHAIN_HASH_BASE = 0x9E3779B97F4A7C15
_MAX_ID = (1 << 63) - 1


@dataclass(frozen=True)
class ChunkingOptions:
    """Options for chunking, which splits after the minimum-hash word in each `max_words` window.

    Chunks average about half of `max_words` words. Unlike splitting on a bit pattern, using local
    minima bounds the chunk size (Schleimer, Wilkerson and Aiken, "Winnowing", 2003). Two
    occurrences of a passage are therefore chunked identically regardless of context, except for
    `max_words` words at either end.
    """

    max_words: int = 10

    def cuts(
        self, data: np.ndarray, text_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the chunk boundaries of concatenated texts as byte offsets and word offsets."""
        hash_states = np.insert(gear_hashes(data), 0, 0)
        word_offsets = _word_offsets(data, text_offsets, hash_states)
        # Hash each word independently by subtracting the contribution of the preceding bytes.
        boundary_states = hash_states[word_offsets].astype(np.int64)
        carryover = boundary_states[:-1] << np.minimum(
            np.diff(word_offsets), _GEAR_BITS
        )
        hashes = (boundary_states[1:] - carryover) % (1 << _GEAR_BITS)

        first_words = np.searchsorted(word_offsets, text_offsets)
        window_minima = hashes << 32 | np.arange(1, len(word_offsets))
        for _ in range(self.max_words - 1):
            window_minima = np.minimum(window_minima[:-1], window_minima[1:])
        window_starts = concat_ranges(
            first_words[:-1], (np.diff(first_words) - self.max_words + 1).clip(0)
        )
        is_boundary = np.zeros(len(word_offsets), bool)
        is_boundary[first_words] = is_boundary[
            window_minima[window_starts] & 0xFFFFFFFF
        ] = True
        return word_offsets[is_boundary], np.flatnonzero(is_boundary)


def gear_table() -> np.ndarray:
    """Return a deterministic pseudorandom number for each byte value."""
    return splitmix64(np.arange(256, dtype=np.uint64)).astype(np.uint16)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the rolling hash h = 2h + gear[byte] at each byte, doubling the window four times."""
    hashes = gear_table()[data]
    for window in (1, 2, 4, 8):
        hashes[window:] += hashes[:-window] << window
    return hashes


def _word_offsets(
    data: np.ndarray, text_offsets: np.ndarray, hash_states: np.ndarray
) -> np.ndarray:
    """Return the byte offsets of the words, each including its trailing whitespace."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_space = data <= 0x20
    is_boundary[1:-1] = is_space[:-1] & ~is_space[1:]
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    excess = np.diff(boundaries) - _MAX_WORD_BYTES
    candidates = concat_ranges(
        boundaries[:-1][excess > 0] + _MAX_WORD_BYTES, excess[excess > 0]
    )
    splits = candidates[
        hash_states[candidates] < _SPLIT_THRESHOLD * _CHARACTER_BYTES[data[candidates]]
    ]
    return np.insert(boundaries, np.searchsorted(boundaries, splits), splits)


def remove_repeated_passages(
    docs: DataFrame,
    passage_words: int = 51,
    chunking: ChunkingOptions = ChunkingOptions(),
) -> DataFrame:
    """Deduplicate passages of at least `passage_words` words, keeping the first occurrence.

    Each such passage contains a chain of consecutive whole chunks that is at most 2 * `max_words`
    words shorter. A chunk is a duplicate if it belongs to a chain whose digest sequence occurs in
    a document with a smaller id or earlier in the same document. No passage is missed, and text
    that is shorter than a chain (31 words by default) or only combines common phrases is never
    removed. A few words remain at each end of a passage, where the chunk boundaries differ.

    Returns one row per input row: `doc_id`, the remaining `text`, `removed_spans` as byte offsets
    into the original, `removed_bytes`, and `repeated_bytes`, which also counts the retained first
    occurrences. Null texts are treated as empty, and null ids sort last. Rows with the same id are
    not deduplicated against each other, so duplicate rows get the same result. Other columns are
    ignored, and empty input produces empty output.
    """
    chain_words = passage_words - 2 * chunking.max_words
    if chunking.max_words < 1 or chain_words < 1:
        raise ValueError(
            "max_words must be positive, and less than half of passage_words."
        )
    chains_of = partial(_ChunkChains, chunking=chunking, chain_words=chain_words)
    texts = docs.select(documents.doc_id(), documents.text()).withColumns(
        {"owner": F.coalesce("doc_id", F.lit(_MAX_ID)), "variant": F.hash("text")}
    )
    chains = set_aside(
        texts.drop("doc_id").mapInArrow(
            partial(_emit_distinct_chains, chains_of),
            "owner bigint, variant int, digest bigint",
        )
    )
    doc_id_bounds = aggregate(
        chains, ["digest"], "min(owner) AS first", "max(owner) AS last"
    )
    shared_digests = set_aside(doc_id_bounds.filter("first < last").drop("last"))
    digests_by_doc = (
        chains.join(shared_digests, "digest")
        .groupBy("owner", "variant")
        .agg(
            F.expr("collect_set(digest) FILTER (WHERE owner > first) AS taken"),
            F.expr("collect_set(digest) FILTER (WHERE owner = first) AS given"),
        )
    )
    texts_with_digests = texts.join(
        set_aside(digests_by_doc), ["owner", "variant"], "left"
    )
    return texts_with_digests.select("doc_id", "text", "taken", "given").mapInArrow(
        partial(_clean_batches, chains_of), _CLEANED_SCHEMA
    )


class _ChunkChains:
    """The shortest chain of at least `chain_words` words starting at each chunk in a text batch."""

    def __init__(self, texts: pa.Array, chunking: ChunkingOptions, chain_words: int):
        self.data, self.text_offsets = unpack(texts)
        self._cuts, word_cuts = chunking.cuts(self.data, self.text_offsets)
        chunk_offsets = np.searchsorted(self._cuts, self.text_offsets)
        self._chunk_owners = offsets_to_row_indices(chunk_offsets)

        text_ends = chunk_offsets[self._chunk_owners + 1]
        stops = np.searchsorted(word_cuts, word_cuts[:-1] + chain_words)
        starts = np.flatnonzero(stops <= text_ends)
        # Also add each text's last chain extended to its end, so exact duplicates are fully removed.
        last_starts = starts[run_offsets(text_ends[starts])[1:] - 1]
        last_starts = last_starts[stops[last_starts] < text_ends[last_starts]]
        self._starts = np.r_[starts, last_starts]
        self._stops = np.r_[stops[starts], text_ends[last_starts]]

        self.owners, self.digests = self._chunk_owners[self._starts], self._digests()
        self._keys, first_indices, self._key_of_chain = np.unique(
            self._key(self.owners, self.digests), return_index=True, return_inverse=True
        )
        self.is_first = np.zeros(len(self.digests), bool)
        self.is_first[first_indices] = True

    def _digests(self) -> np.ndarray:
        raw_bytes = self.data.tobytes()
        hash_fn = xxhash.xxh3_64_intdigest
        chunk_digests = [
            hash_fn(raw_bytes[start:end])
            for start, end in pairwise(self._cuts.tolist())
        ]
        powers, inverses = (
            np.cumprod(
                np.full(
                    len(chunk_digests),
                    pow(_CHAIN_HASH_BASE, exponent, 1 << 64),
                    np.uint64,
                )
            )
            for exponent in (1, -1)
        )
        prefix_sums = np.insert(
            np.cumsum(np.array(chunk_digests, np.uint64) * powers), 0, 0
        )
        return (prefix_sums[self._stops] - prefix_sums[self._starts]) * inverses[
            self._starts
        ]

    @staticmethod
    def _key(row_indices: np.ndarray, digests: np.ndarray) -> np.ndarray:
        return digests.view(np.uint64) ^ splitmix64(row_indices.astype(np.uint64))

    def listed_in(self, digests: pa.ListArray) -> np.ndarray:
        """Flag the chains in their text's digest list, which must hold only that text's digests."""
        row_indices = offsets_to_row_indices(
            sizes_to_offsets(digests.value_lengths().fill_null(0).to_numpy())
        )
        is_listed = np.zeros(len(self._keys), bool)
        is_listed[
            np.searchsorted(
                self._keys, self._key(row_indices, digests.flatten().to_numpy())
            )
        ] = True
        return is_listed[self._key_of_chain]

    def passages(self, chain_mask: np.ndarray) -> np.ndarray:
        """Merge the selected chains into byte spans; return their row indices, starts and ends."""
        start_counts, stop_counts = (
            np.bincount(endpoints[chain_mask], minlength=len(self._cuts))
            for endpoints in (self._starts, self._stops)
        )
        is_covered = np.cumsum(start_counts - stop_counts)[:-1] > 0
        runs = run_offsets(self._chunk_owners, is_covered)
        starts = runs[:-1][is_covered[runs[:-1]]]
        stops = runs[1:][is_covered[runs[:-1]]]
        return np.stack(
            [self._chunk_owners[starts], self._cuts[starts], self._cuts[stops]]
        )


def _emit_distinct_chains(
    chains_of: Callable[[pa.Array], _ChunkChains], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch(batches, "text"):
        chains = chains_of(batch["text"])
        doc_keys = batch.select(["owner", "variant"]).take(
            chains.owners[chains.is_first]
        )
        yield doc_keys.append_column(
            "digest", pa.array(chains.digests[chains.is_first].view("i8"))
        )


def _clean_batches(
    chains_of: Callable[[pa.Array], _ChunkChains], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch(batches, "text"):
        chains = chains_of(batch["text"])
        is_duplicate = chains.listed_in(batch["taken"]) | ~chains.is_first
        repeated_spans = chains.passages(
            is_duplicate | chains.listed_in(batch["given"])
        )
        row_indices, starts, ends = removed_spans = chains.passages(is_duplicate)
        removed_bytes = _bytes_per_text(removed_spans, len(batch))
        remaining_data = np.delete(chains.data, concat_ranges(starts, ends - starts))
        remaining_offsets = chains.text_offsets - sizes_to_offsets(removed_bytes)
        relative_spans = (removed_spans[1:] - chains.text_offsets[row_indices]).astype(
            np.int32
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": pack(remaining_data, remaining_offsets).view(pa.string()),
                "removed_spans": to_list_array(
                    pa.StructArray.from_arrays(list(relative_spans), ["start", "end"]),
                    row_indices_to_offsets(row_indices, len(batch)),
                ),
                "removed_bytes": removed_bytes,
                "repeated_bytes": _bytes_per_text(repeated_spans, len(batch)),
            }
        )


def _bytes_per_text(spans: np.ndarray, n_texts: int) -> np.ndarray:
    row_indices, starts, ends = spans
    return np.bincount(row_indices, ends - starts, n_texts).astype(np.int64)
