"""Exact top-k search by dot product in a block-max inverted index, for use inside tasks.

Uses the upper bounds from Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes"
(2011). All posting lists share block boundaries, so queries can be processed in batches.
"""

from typing import NamedTuple

import numpy as np

from broadsheet.llm.arrays import (
    sizes_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    slice_by_size,
)

# Approximate number of query terms per batch, which limits the postings processed at once.
_QUERY_TERMS = 1 << 13


class SparseVectors(NamedTuple):
    """Sparse vectors in a ragged array, each with positive weights and ascending term ids."""

    terms: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def take(self, rows: np.ndarray) -> "SparseVectors":
        """Return the vectors at the given row indices."""
        sizes = self.offsets[rows + 1] - self.offsets[rows]
        entries = concat_ranges(self.offsets[rows], sizes)
        return SparseVectors(
            self.terms[entries], self.weights[entries], sizes_to_offsets(sizes)
        )


class BlockMaxIndex:
    """Posting lists split into blocks of consecutive rows, with the maximum weight per block."""

    def __init__(self, vectors: SparseVectors, n_terms: int, block_size: int = 128):
        rows = offsets_to_row_indices(vectors.offsets)
        self._block_size = block_size
        self._n_blocks = (len(vectors.offsets) - 1) // block_size + 1
        block_keys = (
            vectors.terms.astype(np.int64) * self._n_blocks + rows // block_size
        )
        order = np.argsort(block_keys, kind="stable")
        self._slots = (rows % block_size)[order]
        self._weights = vectors.weights[order]
        self._starts = sizes_to_offsets(
            np.bincount(block_keys, minlength=n_terms * self._n_blocks)
        )
        self._block_max = np.zeros((n_terms, self._n_blocks))
        np.maximum.at(self._block_max.reshape(-1), block_keys, vectors.weights)

    def search(self, queries: SparseVectors, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the top `k` row indices and dot products for each query, highest score first.

        Ties are broken by the lower row index. If fewer than `k` rows share a term with the query,
        the result is padded with row -1 and score 0.
        """
        sizes = np.diff(queries.offsets)
        rows = np.full((len(sizes), k), -1)
        scores = np.zeros((len(sizes), k))
        nonempty = np.flatnonzero(sizes)
        for span in slice_by_size(sizes[nonempty], _QUERY_TERMS):
            rows[nonempty[span]], scores[nonempty[span]] = self._search(
                queries.take(nonempty[span]), k
            )
        return rows, scores

    def _search(self, queries: SparseVectors, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Score blocks by descending upper bound until none can reach the query's k-th score."""
        term_bounds = queries.weights[:, None] * self._block_max[queries.terms]
        # Bounds and scores are summed in different orders, so pad the bound for rounding error.
        bounds = np.add.reduceat(term_bounds, queries.offsets[:-1]) * (1 + 1e-12)
        rows = np.full((len(bounds), k), -1)
        scores = np.zeros((len(bounds), k))
        active = np.arange(len(bounds))
        for blocks in np.argsort(-bounds, axis=1).T:
            bound = bounds[active, blocks[active]]
            active = active[(bound > 0) & (bound >= scores[active, -1])]
            if not len(active):
                break
            new_rows = blocks[active, None] * self._block_size + np.arange(
                self._block_size
            )
            new_scores = self._score_blocks(queries.take(active), blocks[active])
            all_rows = np.hstack([rows[active], new_rows])
            all_scores = np.hstack([scores[active], new_scores])
            top_k = np.lexsort((all_rows, -all_scores))[:, :k]
            rows[active] = np.take_along_axis(all_rows, top_k, axis=1)
            scores[active] = np.take_along_axis(all_scores, top_k, axis=1)
        return rows, scores

    def _score_blocks(self, queries: SparseVectors, blocks: np.ndarray) -> np.ndarray:
        """Compute the dot product of each query with every row in its block."""
        query_indices = offsets_to_row_indices(queries.offsets)
        block_keys = (
            queries.terms.astype(np.int64) * self._n_blocks + blocks[query_indices]
        )
        sizes = self._starts[block_keys + 1] - self._starts[block_keys]
        postings = concat_ranges(self._starts[block_keys], sizes)
        slots = (
            np.repeat(query_indices * self._block_size, sizes) + self._slots[postings]
        )
        products = np.repeat(queries.weights, sizes) * self._weights[postings]
        return np.bincount(slots, products, len(blocks) * self._block_size).reshape(
            len(blocks), -1
        )
