"""The words and word shingles of a batch of texts, for use inside tasks."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from broadsheet.llm.arrays import (
    row_indices_to_offsets,
    sizes_to_offsets,
    concat_ranges,
    splitmix64,
)


@dataclass(frozen=True)
class Parts:
    """The non-empty parts of texts in reading order, each as its text and its dictionary code."""

    dictionary: pa.Array
    codes: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, lists: pa.ListArray) -> "Parts":
        """Encode texts that are already split, so that each distinct part is examined once."""
        encoded = pc.dictionary_encode(lists.flatten())
        codes = encoded.indices.to_numpy()
        owners = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
        filled = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
        return cls(encoded.dictionary, codes[filled], owners[filled])


def split_words(texts: pa.Array) -> Parts:
    """Split non-null texts at white space."""
    return Parts.of(pc.utf8_split_whitespace(texts))


def count_codes_per_text(
    owners: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs of text and non-negative code, in order, and how often each occurs."""
    bits = int(codes.max(initial=0)).bit_length()
    pairs, counts = np.unique(owners << bits | codes, return_counts=True)
    return pairs >> bits, pairs & ((1 << bits) - 1), counts


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The 32-bit hashes of each text's lower-cased words, as values and offsets."""
    words = split_words(texts)
    lowered = (
        pc.utf8_lower(words.dictionary).cast(pa.binary()).to_numpy(zero_copy_only=False)
    )
    hashes = np.fromiter(map(xxhash.xxh32_intdigest, lowered), np.uint32, len(lowered))
    return hashes[words.codes], row_indices_to_offsets(words.owners, len(texts))


def shingle_hashes(
    words: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hashes of all runs of `width` words in each text, as values and offsets.

    A text of fewer words, or of none, is one shingle.
    """
    n_words = np.diff(offsets)
    slots = np.maximum(n_words, width)
    starts = sizes_to_offsets(slots)
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], n_words)] = splitmix64(words.astype(np.uint64))
    hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for place in range(width):
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes += padded[place : place + len(hashes)]
    n_shingles = slots - width + 1
    return splitmix64(hashes[concat_ranges(starts[:-1], n_shingles)]), sizes_to_offsets(
        n_shingles
    )
