"""Improved consistent weighted sampling and exact weighted Jaccard, for use inside tasks.

The sampling is that of Ioffe, "Improved Consistent Sampling, Weighted Minhash and L1 Sketching"
(2010): two weighted sets draw the same sample with probability Σ min(weights) / Σ max(weights).
"""

import numpy as np

from broadsheet.llm.arrays import (
    sizes_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    splitmix64,
    slice_by_size,
)
from broadsheet.llm.shingle_weights import WeightedSets

# Texts are sampled this many shingles at a time, which keeps the arrays in the processor's cache.
_SHINGLES_PER_SLICE = 1 << 14
_UNIFORM_BITS = 21


def band_keys(sets: WeightedSets, bands: int, rows: int, seed: int) -> np.ndarray:
    """For each text and band, a hash of the band's number and its `rows` samples."""
    salts = splitmix64(
        splitmix64(np.array([seed], np.uint64)) + np.arange(bands * rows, dtype="u8")
    )
    keys = np.tile(np.arange(bands, dtype=np.uint64), (len(sets.offsets) - 1, 1))
    for texts in slice_by_size(np.diff(sets.offsets), _SHINGLES_PER_SLICE):
        offsets = sets.offsets[texts.start : texts.stop + 1]
        span = slice(offsets[0], offsets[-1])
        part = WeightedSets(
            sets.shingles[span], sets.weights[span], offsets - offsets[0]
        )
        for at, samples in enumerate(draw_samples(part, salts)):
            keys[texts, at // rows] = splitmix64(keys[texts, at // rows] ^ samples)
    return keys.view(np.int64)


def draw_samples(sets: WeightedSets, salts: np.ndarray) -> np.ndarray:
    """For each salt and text, a hash of the shingle it draws and of that shingle's weight step."""
    log_weights = np.log(sets.weights).astype(np.float32)
    starts = sets.offsets[:-1]
    owners = offsets_to_row_indices(sets.offsets)
    samples = np.empty((len(salts), len(starts)), np.uint64)
    for at, salt in enumerate(salts):
        bits = splitmix64(sets.shingles ^ salt)
        more_bits = splitmix64(bits)
        # The paper's r and c are Gamma(2, 1), and beta is uniform.
        r = -np.log(_uniform(bits, 0) * _uniform(bits, 1))
        c = -np.log(_uniform(more_bits, 0) * _uniform(more_bits, 1))
        beta = _uniform(bits, 2)
        steps = np.floor(log_weights / r + beta)
        log_a = np.log(c) - r * (steps - beta + 1)
        least = np.flatnonzero(log_a == np.minimum.reduceat(log_a, starts)[owners])
        drawn = least[np.searchsorted(least, starts)]
        samples[at] = bits[drawn] + steps[drawn].astype(np.int64).view(np.uint64)
    return samples


def _uniform(bits: np.ndarray, field: int) -> np.ndarray:
    """One of three independent numbers strictly between 0 and 1 in each 64-bit hash."""
    whole = (bits >> np.uint64(field * _UNIFORM_BITS)).astype(np.int32) & (
        1 << _UNIFORM_BITS
    ) - 1
    return (whole.astype(np.float32) + 0.5) / (1 << _UNIFORM_BITS)


class WeightedJaccard:
    """Exact weighted Jaccard similarities among a bounded number of texts."""

    def __init__(self, sets: WeightedSets):
        distinct, self._codes = np.unique(sets.shingles, return_inverse=True)
        self._weights = sets.weights
        self._offsets = sets.offsets
        self._totals = np.add.reduceat(sets.weights, sets.offsets[:-1])
        self._spread = np.zeros(len(distinct))

    def similarities(self, text: int, others: np.ndarray) -> np.ndarray:
        """The similarity of one text with each of at least one other."""
        own = slice(*self._offsets[text : text + 2])
        sizes = self._offsets[others + 1] - self._offsets[others]
        theirs = concat_ranges(self._offsets[others], sizes)
        self._spread[self._codes[own]] = self._weights[own]
        overlaps = np.minimum(self._spread[self._codes[theirs]], self._weights[theirs])
        self._spread[self._codes[own]] = 0
        common = np.add.reduceat(overlaps, sizes_to_offsets(sizes)[:-1])
        return common / (self._totals[text] + self._totals[others] - common)
