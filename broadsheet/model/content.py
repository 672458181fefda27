"""Content-based scoring for cold-start articles, which have no reads yet.

A ridge regression predicts the content of each read article from the same user's other reads.
This captures term co-occurrence, so a user's profile generalises to terms they have not seen.
Fitting needs only one aggregation pass over the reads.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.matrices import to_list_array
from broadsheet.operators.blocks import sum_over_partitions
from broadsheet.operators.summaries import aggregate
from broadsheet.session import materialise
from broadsheet.settings import VOCABULARY_SIZE

RIDGE_PENALTY = 0.01

_USER_BATCH_SIZE = 1024


def _densify_read_vectors(
    histories: pa.ListArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert per-user lists of sparse vectors to dense rows, user indices and per-user sums."""
    articles = histories.flatten()
    terms = articles.flatten()
    user_indices = np.asarray(pc.list_parent_indices(histories))
    row_indices = np.asarray(pc.list_parent_indices(articles))
    slots = np.asarray(terms.field("slot"))
    weights = np.asarray(terms.field("weight"))
    vectors = np.zeros((len(articles), VOCABULARY_SIZE))
    vectors[row_indices, slots] = weights
    profiles = np.zeros((len(histories), VOCABULARY_SIZE))
    np.add.at(profiles, (user_indices[row_indices], slots), weights)
    return vectors, user_indices, profiles


def _l2_normalise(profiles: np.ndarray) -> np.ndarray:
    return profiles / np.maximum(np.linalg.norm(profiles, axis=1, keepdims=True), 1e-6)


def fit_user_profiles(reads: DataFrame, articles: DataFrame) -> DataFrame:
    """Fit each user's `taste`, one weight per vocabulary term, from the `terms` of `articles`."""
    n_terms = VOCABULARY_SIZE
    read_terms = reads.select("user_id", "page").join(
        articles.select("page", "terms"), "page"
    )
    users = materialise(
        aggregate(read_terms, ["user_id"], "collect_list(terms) AS read")
    )

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            for start in range(0, batch.num_rows, _USER_BATCH_SIZE):
                histories = batch["read"].slice(start, _USER_BATCH_SIZE)
                vectors, user_indices, profiles = _densify_read_vectors(histories)
                leave_one_out = _l2_normalise(profiles[user_indices] - vectors)
                design_matrix = np.column_stack(
                    [leave_one_out, np.ones(len(leave_one_out))]
                )
                yield design_matrix.T @ np.hstack([vectors, design_matrix])

    sums = sum_over_partitions(
        users.select("read"), compute_moments, (n_terms + 1, 2 * n_terms + 1)
    )
    means = sums / max(sums[-1, -1], 1)
    mean_profile = means[:-1, -1]
    covariances = means[:-1, :-1] - np.outer(mean_profile, means[-1, :-1])
    # Avoid `solve`: at this size its threaded LU deadlocks in OpenBLAS 0.3.30 once the process has
    # forked, as PySpark does to start the JVM.
    regularised = covariances[:, n_terms:] + RIDGE_PENALTY * np.eye(n_terms)
    weights = np.linalg.lstsq(regularised, covariances[:, :n_terms])[0]

    @F.arrow_udf("array<double>")
    def predict_profiles(histories: pa.Array) -> pa.Array:
        starts = range(0, len(histories), _USER_BATCH_SIZE)
        profiles = np.vstack(
            [
                _densify_read_vectors(histories.slice(start, _USER_BATCH_SIZE))[2]
                for start in starts
            ]
        )
        return to_list_array((_l2_normalise(profiles) - mean_profile) @ weights)

    return users.select("user_id", predict_profiles("read").alias("taste"))


def compute_affinities(
    pairs: DataFrame, user_profiles: DataFrame, articles: DataFrame
) -> DataFrame:
    """Compute `affinity` for pairs whose user has a profile and whose page is in `articles`."""
    return (
        pairs.join(materialise(articles.select("page", "terms")), "page")
        .join(user_profiles, "user_id")
        .selectExpr(
            "user_id",
            "page",
            "aggregate(terms, 0D, (total, t) -> total + t.weight * taste[t.slot]) AS affinity",
        )
    )
