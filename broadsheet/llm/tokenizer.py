"""Byte-level BPE encoding of text batches with a pretrained vocabulary."""

import base64
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

from broadsheet.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    pack,
    concat_ranges,
    row_bytes,
    slice_by_size,
    unpack,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# The pre-tokenisation regex that the rank files expect.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Encoding batch size. Larger batches benefit more from deduplicating repeated words.
BATCH_BYTES = 8 << 20
# BPE merging takes quadratic time, so longer segments without a space are split before encoding.
MAX_SEGMENT_BYTES = 1 << 14

# Cannot occur within a segment, because texts are split before the space it contains.
_SEPARATOR = "<| |>"
# UTF-8 lead bytes of non-ASCII whitespace.
_WHITESPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)

Encoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Tokenizer:
    """A BPE tokenizer. Its merge ranks are serialised with the tasks, so executors need no file."""

    ranks: dict[bytes, int]

    @classmethod
    def load(cls, path: str | None = None) -> "Tokenizer":
        """Load a `.tiktoken` rank file, by default from the `TOKENIZER_DIR` directory."""
        rank_file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        entries = map(bytes.split, rank_file.read_bytes().splitlines())
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    @property
    def end_of_text(self) -> int:
        """The end-of-text (EOT) token id, which is the first id after the vocabulary."""
        return max(self.ranks.values()) + 1

    @property
    def dtype(self) -> np.dtype:
        """A little-endian dtype wide enough for every token id."""
        return np.dtype("<u2" if self.end_of_text < 1 << 16 else "<u4")

    def encoder(self) -> Encoder:
        """Return a function that encodes non-null texts as token ids and offsets, without EOT."""
        special_tokens = {_SEPARATOR: self.end_of_text}
        encoding = tiktoken.Encoding(
            "corpus",
            pat_str=PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens=special_tokens,
        )
        return partial(_encode, encoding=encoding, dtype=self.dtype)

    def count(self, text: Column) -> Column:
        """Count the tokens in a non-null text, including its EOT token."""

        @F.arrow_udf("bigint")
        def token_count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encode = self.encoder()
            for texts in batches:
                counts = np.ones(len(texts), np.int64)
                for batch_slice in slice_by_size(row_bytes(texts), BATCH_BYTES):
                    counts[batch_slice] += np.diff(encode(texts[batch_slice])[1])
                yield pa.array(counts)

        return token_count(text)


def _encode(
    texts: pa.Array, encoding: tiktoken.Encoding, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Split texts at guaranteed `PATTERN` boundaries and encode each distinct segment once."""
    data, offsets = unpack(texts)
    boundaries = _segment_offsets(data, offsets)
    segments = pc.dictionary_encode(pack(data, boundaries))
    distinct_segments = to_list_array(
        segments.dictionary, np.array([0, len(segments.dictionary)])
    )
    joined = (
        pc.binary_join(distinct_segments, _SEPARATOR.encode())[0].as_py().decode()
        + _SEPARATOR
    )
    token_ids = encoding.encode_to_numpy(joined, allowed_special="all").astype(dtype)
    ends = np.flatnonzero(token_ids == encoding.max_token_value)
    sizes = np.diff(ends, prepend=-1) - 1
    codes = segments.indices.to_numpy()
    text_offsets = sizes_to_offsets(sizes[codes])[np.searchsorted(boundaries, offsets)]
    return token_ids[concat_ranges((ends - sizes)[codes], sizes[codes])], text_offsets


def _segment_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    is_non_whitespace = np.arange(256) > 0x20
    is_non_whitespace[list(_WHITESPACE_LEAD_BYTES)] = False
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == 0x20)
    is_boundary[spaces] = is_non_whitespace[data[spaces + 1]]
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    for segment_index in np.flatnonzero(np.diff(boundaries) > MAX_SEGMENT_BYTES):
        for offset in range(
            boundaries[segment_index], boundaries[segment_index + 1], MAX_SEGMENT_BYTES
        ):
            while data[offset] & 0xC0 == 0x80:
                offset -= 1
            is_boundary[offset] = True
    return np.flatnonzero(is_boundary)
