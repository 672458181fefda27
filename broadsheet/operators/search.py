"""Exact top-k search over the full catalogue without scoring every user-article pair.

Each article's `promise` column gives an upper bound on its score for any user. Articles are
scanned in descending order of that bound, and a user's search stops once no remaining article can
enter their top k (the threshold algorithm of Fagin, Lotem and Naor, 2001).

The first block has a fixed size and is broadcast. It completes the search for most users and sets
a score threshold for the rest, who are shuffled only to the blocks that could exceed it. Those
blocks are searched in rounds of increasing size, each raising the threshold for the next.
"""

import math
from collections.abc import Iterator
from functools import cached_property
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.matrices import to_matrix
from broadsheet.functions.scores import RANK_SCALE
from broadsheet.operators.blocks import TILE_ROWS, compare_in_tiles
from broadsheet.operators.ordering import top_k_per_group, take_ordered, with_row_number
from broadsheet.operators.summaries import aggregate, union_tables
from broadsheet.session import materialise, get_compute_parallelism

_SCORE_BOUND_ORDER = ("-promise", "record_id")

# Scores within this margin may tie after rounding, so pruning must not separate them.
_TIE_MARGIN = 2 / RANK_SCALE
_NO_SCORE = "double('-Infinity')"

# Users and articles scored per NumPy call, sized to fit in the CPU cache.
_USER_BATCH_SIZE = 256
_ARTICLE_BATCH_SIZE = 128

# Maximum number of block bounds collected to determine each user's search depth.
_MAX_BOUNDARY_POINTS = 4096
# Factor by which the search depth grows each round.
_ROUND_GROWTH_FACTOR = 4


class PairScorer(Protocol):
    """Interface for scoring user-article pairs and relating scores to the `promise` bound."""

    def scores(
        self, users: np.ndarray, articles: np.ndarray, cutoffs: np.ndarray
    ) -> np.ndarray:
        """Return the user-by-article score matrix. Scores up to a user's cutoff may be -inf."""

    def promise_needed(self, users: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Return the minimum `promise` an article needs to be able to reach each user's score."""


class ArticleSearch:
    """Top-k search over articles with page, record_id, vector and promise columns.

    Any other article columns are passed through to the results.
    """

    def __init__(
        self, articles: DataFrame, scorer: PairScorer, block_size: int = TILE_ROWS
    ):
        self.articles = articles
        self.measure = scorer
        self.block_size = block_size
        self.spark = articles.sparkSession
        fields = (
            f"{name} {dtype}"
            for name, dtype in articles.dtypes
            if name not in ("vector", "promise")
        )
        self._schema = (
            f"user_id string, k int, rank int, score double, {', '.join(fields)}"
        )

        top_articles = take_ordered(
            articles, block_size + 1, _SCORE_BOUND_ORDER
        ).toArrow()
        self._has_more_blocks = top_articles.num_rows > block_size
        self._first_pages = top_articles.select(["page"]).slice(0, block_size)
        self._first_block = self.spark.sparkContext.broadcast(
            top_articles.slice(0, block_size)
        )

    def top(
        self,
        users: DataFrame,
        excluded: DataFrame | None = None,
        tolerance: float = 0.0,
    ) -> DataFrame:
        """Return the top `k` articles, ranked and scored, for `users` (user_id, k, embedding).

        `excluded` holds (user_id, page) pairs to skip. Each list's total score is at most
        `tolerance` below that of the exact top k; 0 gives exact results. Users with the same value
        in the optional `cohort` column are batched together so the scorer can reuse computation.
        """
        cohort_expr = (
            "cohort" if "cohort" in users.columns else "hash(user_id) AS cohort"
        )
        users = users.selectExpr("user_id", "k", "embedding", cohort_expr)
        if excluded is not None:
            excluded = excluded.select("user_id", "page")
        results = self._search_first_block(users, excluded, tolerance)
        if self._has_more_blocks:
            results = self._search_further_blocks(users, results, excluded, tolerance)
        return results.drop("k")

    def _search_first_block(
        self, users: DataFrame, excluded: DataFrame | None, tolerance: float
    ) -> DataFrame:
        if excluded is not None:
            pages = F.broadcast(
                self.spark.createDataFrame(self._first_pages, "page string")
            )
            users = _with_exclusions(
                users, excluded.join(pages, "page", "semi"), ["user_id"]
            )
        block, scorer = self._first_block, self.measure

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows and block.value.num_rows:
                    yield from _search_block(
                        pa.table(batch), block.value, scorer, tolerance
                    ).to_batches()

        initialised_users = users.selectExpr(
            "*", f"{_NO_SCORE} AS to_beat", f"{_NO_SCORE} AS negligible"
        )
        partitioned_users = initialised_users.repartition(
            get_compute_parallelism(self.spark), "cohort"
        ).sortWithinPartitions("cohort")
        return partitioned_users.mapInArrow(search_partition, self._schema)

    @cached_property
    def _blocks(self) -> tuple[DataFrame, int, int, np.ndarray]:
        """The bucketed articles, last block index, sampling stride and sampled block bounds."""
        numbered = with_row_number(self.articles, _SCORE_BOUND_ORDER, "place")
        last_block = (numbered.count() - 1) // self.block_size
        stride = math.ceil((last_block + 1) / _MAX_BOUNDARY_POINTS)
        block_bounds = numbered.filter(
            f"place % {self.block_size * stride} = 0"
        ).select("promise")
        blocks = numbered.selectExpr(
            "* EXCEPT (place)", f"place DIV {self.block_size} AS bucket"
        )
        return (
            blocks,
            last_block,
            stride,
            np.sort(np.asarray(block_bounds.toArrow()["promise"])),
        )

    def _search_further_blocks(
        self,
        users: DataFrame,
        results: DataFrame,
        excluded: DataFrame | None,
        tolerance: float,
    ) -> DataFrame:
        """Refine the first block's `results` in rounds until no user has blocks left to search."""
        # The limit must be a constant for each task to prune its users' rows before the shuffle.
        (max_k,) = users.selectExpr("coalesce(max(k), 0)").first()
        start_block, last_block = 1, self._blocks[1]
        while start_block <= last_block:
            results = materialise(results)
            end_block = start_block * _ROUND_GROWTH_FACTOR - 1
            user_depths = materialise(self._with_depth(users, results, tolerance))
            users = user_depths.filter(f"depth >= {start_block}")
            if users.isEmpty():
                break
            candidates = self._visit(users, start_block, end_block, excluded, tolerance)
            merged = union_tables(results, candidates).drop("rank")
            results = top_k_per_group(merged, "user_id", max_k).filter("rank <= k")
            start_block = end_block + 1
        return results

    def _with_depth(
        self, users: DataFrame, results: DataFrame, tolerance: float
    ) -> DataFrame:
        """Add each user's current score thresholds and `depth`, the last block to search."""
        _, last_block, stride, block_bounds = self._blocks
        scorer = self.measure

        @F.arrow_udf("bigint")
        def compute_search_depth(
            embedding: pa.Array, pruning_thresholds: pa.Array
        ) -> pa.Array:
            target_scores = np.asarray(pruning_thresholds) - _TIE_MARGIN
            required_bounds = scorer.promise_needed(to_matrix(embedding), target_scores)
            n_qualifying = len(block_bounds) - np.searchsorted(
                block_bounds, required_bounds
            )
            return pa.array(np.minimum(n_qualifying * stride - 1, last_block))

        # Same threshold that `_compute_pruning_thresholds` computes within a block.
        rank_desc_window = "OVER (PARTITION BY user_id ORDER BY rank DESC)"
        threshold_expr = (
            f"({tolerance}D + sum(score) {rank_desc_window}) / (k - rank + 1) AS level"
        )
        thresholds = aggregate(
            results.selectExpr("*", threshold_expr),
            ["user_id"],
            "if(any(rank = k), struct(min(score) AS score, min(level) AS level), NULL) AS last",
        )
        users_with_thresholds = users.join(thresholds, "user_id", "left").selectExpr(
            "user_id",
            "k",
            "embedding",
            "cohort",
            f"coalesce(last.score, {_NO_SCORE}) AS to_beat",
            f"coalesce(last.level, {_NO_SCORE}) AS negligible",
        )
        return users_with_thresholds.withColumn(
            "depth", compute_search_depth("embedding", "negligible")
        )

    def _visit(
        self,
        users: DataFrame,
        start_block: int,
        end_block: int,
        excluded: DataFrame | None,
        tolerance: float,
    ) -> DataFrame:
        """Return candidates from `start_block` through `end_block`, capped at each user's depth."""
        blocks = self._blocks[0]
        scorer = self.measure
        end_expr = f"least(depth, {end_block})"
        user_blocks = users.selectExpr(
            "*", f"explode(sequence({start_block}L, {end_expr})) AS bucket"
        )
        if excluded is not None:
            user_exclusions = excluded.join(users.select("user_id", "depth"), "user_id")
            block_exclusions = user_exclusions.join(blocks, "page").filter(
                f"bucket BETWEEN {start_block} AND {end_expr}"
            )
            user_blocks = _with_exclusions(
                user_blocks, block_exclusions, ["user_id", "bucket"]
            )
        return compare_in_tiles(
            user_blocks,
            blocks,
            ("cohort", "page"),
            lambda user_tile, block: _search_block(user_tile, block, scorer, tolerance),
            self._schema,
            self.block_size,
        )


def _with_exclusions(
    users: DataFrame, excluded: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Add each user's `excluded` pages for one block, so the array never exceeds the block size."""
    return users.join(
        aggregate(excluded, join_keys, "collect_set(page) AS excluded"),
        join_keys,
        "left",
    )


def _search_block(
    users: pa.Table, block: pa.Table, scorer: PairScorer, tolerance: float
) -> pa.Table:
    """Return each user's top-k articles within a single block."""
    users = users.sort_by("cohort")
    block = block.sort_by([("promise", "descending")])
    vectors = to_matrix(block["vector"])
    score_bounds = np.asarray(block["promise"])
    record_ids = np.asarray(block["record_id"])
    embeddings = to_matrix(users["embedding"])
    k = np.asarray(users["k"])
    thresholds = np.column_stack([users["to_beat"], users["negligible"]])
    excluded_users, excluded_articles = _get_excluded_indices(users, block)

    batch_results = []
    for offset in range(0, users.num_rows, _USER_BATCH_SIZE):
        batch = slice(offset, offset + _USER_BATCH_SIZE)
        allowed_mask = np.ones((len(k[batch]), block.num_rows), dtype=bool)
        exclusion_slice = slice(
            *np.searchsorted(excluded_users, [batch.start, batch.stop])
        )
        allowed_mask[
            excluded_users[exclusion_slice] - offset, excluded_articles[exclusion_slice]
        ] = False
        rows, columns, scores = _find_candidate_pairs(
            embeddings[batch],
            k[batch],
            thresholds[batch],
            allowed_mask,
            vectors,
            score_bounds,
            scorer,
            tolerance,
        )
        order = np.lexsort(
            (record_ids[columns], -np.floor(scores * RANK_SCALE + 0.5), rows)
        )
        rows, columns, scores = rows[order] + offset, columns[order], scores[order]
        ranks = np.arange(1, len(rows) + 1) - np.searchsorted(rows, rows)
        batch_results.append(
            [values[ranks <= k[rows]] for values in (rows, columns, scores, ranks)]
        )

    rows, columns, scores, ranks = map(np.concatenate, zip(*batch_results))
    articles = block.drop_columns(["vector", "promise"]).take(columns)
    ranking_fields = {"k": k[rows], "rank": ranks.astype(np.int32), "score": scores}
    article_fields = dict(zip(articles.column_names, articles.columns))
    return pa.table(
        {"user_id": users["user_id"].take(rows)} | ranking_fields | article_fields
    )


def _get_excluded_indices(
    users: pa.Table, block: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return the excluded pairs as row indices into `users` (ascending) and `block`."""
    if "excluded" not in users.column_names:
        return np.zeros(0, dtype=int), np.zeros(0, dtype=int)
    excluded_pages = users["excluded"].combine_chunks()
    article_indices = pc.index_in(
        excluded_pages.flatten(), value_set=block["page"].combine_chunks()
    )
    user_indices = pc.list_parent_indices(excluded_pages).filter(
        article_indices.is_valid()
    )
    return np.asarray(user_indices), np.asarray(article_indices.drop_null())


def _find_candidate_pairs(
    users: np.ndarray,
    k: np.ndarray,
    thresholds: np.ndarray,
    allowed_mask: np.ndarray,
    articles: np.ndarray,
    score_bounds: np.ndarray,
    scorer: PairScorer,
    tolerance: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Scan articles until the rest can be pruned, and return the candidate top-k pairs."""
    kth_scores, pruning_thresholds = thresholds.T.copy()
    candidates = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
    capped_k = np.minimum(k, len(articles) + 1)
    top_scores = np.full((len(users), capped_k.max()), -np.inf)
    for offset in range(0, len(articles), _ARTICLE_BATCH_SIZE):
        batch = slice(offset, offset + _ARTICLE_BATCH_SIZE)
        required_bounds = scorer.promise_needed(users, pruning_thresholds - _TIE_MARGIN)
        active = np.flatnonzero(score_bounds[offset] >= required_bounds)
        if not len(active):
            break
        cutoffs = kth_scores[active] - _TIE_MARGIN
        batch_scores = scorer.scores(users[active], articles[batch], cutoffs)
        # Most batches change the top k for only a few users, so re-sort only those rows.
        needs_update = (batch_scores > cutoffs[:, None]).any(axis=1)
        if not needs_update.any():
            continue
        active = active[needs_update]
        batch_scores = np.where(
            allowed_mask[active, batch], batch_scores[needs_update], -np.inf
        )
        rows, columns = np.nonzero(batch_scores > cutoffs[needs_update, None])
        candidates.append((active[rows], offset + columns, batch_scores[rows, columns]))
        top_scores[active] = np.sort(np.hstack([top_scores[active], batch_scores]))[
            :, batch_scores.shape[1] :
        ]
        kth_scores[active] = np.maximum(
            kth_scores[active], top_scores[active, -capped_k[active]]
        )
        new_thresholds = _compute_pruning_thresholds(
            top_scores[active], capped_k[active], tolerance
        )
        pruning_thresholds[active] = np.maximum(
            pruning_thresholds[active], new_thresholds
        )
    rows, columns, scores = map(np.concatenate, zip(*candidates))
    above_cutoff = scores > kth_scores[rows] - _TIE_MARGIN
    return rows[above_cutoff], columns[above_cutoff], scores[above_cutoff]


def _compute_pruning_thresholds(
    top_scores: np.ndarray, k: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return the highest score each user can prune while losing at most `tolerance` in total.

    Rows of `top_scores` are ascending, so the last `k` values are the top k. At best, pruned
    articles would replace the n lowest of those, so the threshold is the minimum over all n of
    their mean plus tolerance / n.
    """
    n_lowest = np.arange(1, top_scores.shape[1] + 1) - (
        top_scores.shape[1] - k[:, None]
    )
    cumulative_scores = np.cumsum(np.where(n_lowest > 0, top_scores, 0), axis=1)
    return np.where(
        n_lowest > 0, (cumulative_scores + tolerance) / n_lowest.clip(1), np.inf
    ).min(axis=1)
