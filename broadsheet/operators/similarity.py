"""Approximate nearest neighbour search over L2-normalised content vectors.

Spherical k-means groups the articles into about sqrt(n) clusters, and each article is compared only
with members of its nearest clusters (the inverted file index of Jégou, Douze and Schmid, 2011).
Only the centroids are broadcast, which takes 80 MB for ten billion articles.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.matrices import to_matrix
from broadsheet.operators.blocks import TILE_ROWS, compare_in_tiles, sum_over_partitions
from broadsheet.operators.ordering import top_k_per_group, take_ordered
from broadsheet.session import materialise, set_aside
from broadsheet.settings import DEFAULT_SEED

_KMEANS_ITERATIONS = 2
_ROW_BATCH_SIZE = 1024
_SIMILARITY_ORDER = ("similarity DESC", "neighbour")
# Each vector is replicated to many clusters, so use a sparse format to reduce shuffle size.
_SPARSE_VECTOR_EXPRS = (
    "filter(sequence(0, size(content) - 1), slot -> content[slot] != 0) AS slots",
    "filter(content, weight -> weight != 0) AS weights",
)


def find_similar_articles(
    articles: DataFrame,
    k: int,
    probe_factor: float = 1.5,
    seed: int = DEFAULT_SEED,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Find `k` neighbours, with exact cosine similarity, for each article with non-zero `content`.

    Each article probes `probe_factor` * sqrt(n_clusters) clusters. Higher values improve recall
    at a proportional cost in runtime.
    """
    vectors = materialise(articles.select("page", "content")).filter(
        "array_max(content) > 0"
    )
    # A neighbour list holds at most k copies of a vector, so extra duplicates can be dropped.
    fingerprinted = vectors.selectExpr("*", "md5(to_json(content)) AS fingerprint")
    candidates = materialise(
        top_k_per_group(fingerprinted, "fingerprint", k + 1, ["page"]).select(
            "page", "content"
        )
    )
    n_candidates = candidates.count()
    if n_candidates == 0:
        return vectors.selectExpr(
            "page", "1 AS rank", "page AS neighbour", "0D AS similarity"
        )

    n_clusters = math.isqrt(n_candidates)
    initial_centroids = take_ordered(
        candidates, n_clusters, [f"xxhash64({seed}L, page)"]
    ).toArrow()
    centroids, cluster_sizes = _refine_centroids(
        candidates, to_matrix(initial_centroids["content"])
    )
    n_probes = math.ceil(probe_factor * math.sqrt(n_clusters))

    @F.arrow_udf("int")
    def find_nearest_cluster(content: pa.Array) -> pa.Array:
        return pa.array(
            _assign_clusters(to_matrix(content), centroids.value), pa.int32()
        )

    @F.arrow_udf("array<int>")
    def select_probe_clusters(content: pa.Array) -> pa.Array:
        """Return the nearest clusters, adding more if they are too small to fill the top k."""
        probe_lists = []
        for batch in _split_into_batches(to_matrix(content)):
            order = np.argsort(-batch @ centroids.value.T, axis=1, kind="stable")
            n_insufficient = (np.cumsum(cluster_sizes[order], axis=1) <= 2 * k).sum(
                axis=1
            )
            probe_lists += [
                clusters[: max(n_probes, n + 1)].copy()
                for clusters, n in zip(order, n_insufficient)
            ]
        return pa.array(probe_lists, pa.list_(pa.int32()))

    queries = materialise(vectors.withColumn("cells", select_probe_clusters("content")))
    members = materialise(
        candidates.withColumn("bucket", find_nearest_cluster("content"))
    )
    width = centroids.value.shape[1]

    def search_clusters(query_df: DataFrame, clusters_expr: str) -> DataFrame:
        sparse_queries = query_df.selectExpr(
            "page", "to_beat", "cells", *_SPARSE_VECTOR_EXPRS
        )
        return compare_in_tiles(
            sparse_queries.selectExpr(
                "* EXCEPT (cells)", f"explode({clusters_expr}) AS bucket"
            ),
            members,
            ("page", "page"),
            lambda query_tile, member_tile: _find_top_k_neighbours(
                query_tile, member_tile, k, width
            ),
            "page string, neighbour string, similarity double",
            tile_rows,
        )

    # Search the nearest cluster first to set a similarity threshold for filtering the others.
    initial_matches = search_clusters(
        queries.selectExpr("*", "double(NULL) AS to_beat"), "slice(cells, 1, 1)"
    )
    initial_top_k = set_aside(
        top_k_per_group(initial_matches, "page", k, _SIMILARITY_ORDER)
    )
    thresholds = initial_top_k.filter(f"rank = {k}").selectExpr(
        "page", "similarity AS to_beat"
    )
    additional_matches = search_clusters(
        queries.join(thresholds, "page", "left"), "slice(cells, 2, size(cells))"
    )
    all_matches = initial_top_k.drop("rank").unionByName(additional_matches)
    ranked = top_k_per_group(all_matches, "page", k, _SIMILARITY_ORDER)
    return ranked.select("page", "rank", "neighbour", "similarity")


def _split_into_batches(matrix: np.ndarray) -> list[np.ndarray]:
    return np.split(matrix, range(_ROW_BATCH_SIZE, len(matrix), _ROW_BATCH_SIZE))


def _assign_clusters(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [(batch @ centroids.T).argmax(axis=1) for batch in _split_into_batches(vectors)]
    )


def _refine_centroids(
    candidates: DataFrame, centroids: np.ndarray
) -> tuple[Broadcast, np.ndarray]:
    """Run k-means over all candidates and return the broadcast centroids and cluster sizes."""
    for _ in range(_KMEANS_ITERATIONS + 1):
        broadcast_centroids = candidates.sparkSession.sparkContext.broadcast(centroids)
        totals = _compute_cluster_totals(candidates, broadcast_centroids)
        vector_sums = totals[:, :-1]
        cluster_sizes = totals[:, -1]
        norms = np.linalg.norm(vector_sums, axis=1, keepdims=True)
        centroids = np.divide(vector_sums, norms, out=centroids.copy(), where=norms > 0)
    return broadcast_centroids, cluster_sizes


def _compute_cluster_totals(candidates: DataFrame, centroids: Broadcast) -> np.ndarray:
    """Return each cluster's vector sum, with its member count in the last column."""
    n_clusters, width = centroids.value.shape

    def compute_batch_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            vectors = to_matrix(batch["content"])
            totals = np.zeros((n_clusters, width + 1))
            vectors_with_count = np.column_stack([vectors, np.ones(len(vectors))])
            np.add.at(
                totals, _assign_clusters(vectors, centroids.value), vectors_with_count
            )
            yield totals

    return sum_over_partitions(
        candidates.select("content"), compute_batch_totals, (n_clusters, width + 1)
    )


def _find_top_k_neighbours(
    queries: pa.Table, members: pa.Table, k: int, width: int
) -> pa.Table:
    """Return each query's top `k` `members` with similarity >= `to_beat`, excluding itself."""
    sparse_indices = queries["slots"].combine_chunks()
    vectors = np.zeros((queries.num_rows, width))
    nonzero_coords = np.asarray(sparse_indices.value_parent_indices()), np.asarray(
        sparse_indices.flatten()
    )
    vectors[nonzero_coords] = np.asarray(pc.list_flatten(queries["weights"]))
    k = min(k, members.num_rows)
    self_indices = pc.index_in(
        queries["page"], value_set=members["page"].combine_chunks()
    )
    self_indices = np.asarray(self_indices.fill_null(-1))
    member_vectors = to_matrix(members["content"])
    top_indices, top_similarities = [], []
    for batch, batch_self_indices in zip(
        _split_into_batches(vectors), _split_into_batches(self_indices)
    ):
        similarity_matrix = batch @ member_vectors.T
        similarity_matrix[
            batch_self_indices >= 0, batch_self_indices[batch_self_indices >= 0]
        ] = -np.inf
        top_indices.append(
            np.argpartition(similarity_matrix, -k, axis=1)[:, -k:].copy()
        )
        top_similarities.append(
            np.take_along_axis(similarity_matrix, top_indices[-1], axis=1)
        )
    member_indices = np.concatenate(top_indices).ravel()
    similarities = np.concatenate(top_similarities).ravel()
    thresholds = np.repeat(np.asarray(queries["to_beat"].fill_null(-np.inf)), k)
    match_indices = np.flatnonzero(
        np.isfinite(similarities) & (similarities >= thresholds)
    )
    matches = {
        "page": queries["page"].take(match_indices // k),
        "neighbour": members["page"].take(member_indices[match_indices]),
        "similarity": np.minimum(similarities[match_indices], 1.0),
    }
    return pa.table(matches)
