"""Near-duplicate detection by exact cosine similarity, with tiling and principal-axis pruning."""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.matrices import to_matrix
from broadsheet.llm.components import connected_components, local_connected_components
from broadsheet.operators.ordering import with_row_number
from broadsheet.operators.summaries import aggregate
from broadsheet.session import set_aside, get_compute_parallelism

# Slack for pruning bounds, well above the rounding error from rotating a unit vector.
_TOLERANCE = 1e-9
# Dot products are accumulated over the axes in this many steps, with pruning after each.
_STEPS = 4
# The rotation matrix is sent to every task, so cap its dimensions (8 MB). Any further dimensions
# are compared unrotated, which is still exact.
_MAX_AXES = 1024
# Maximum number of values per tile (16 MB), so high-dimensional vectors get smaller tiles.
_MAX_TILE_VALUES = 1 << 21
# Tiles are compared in strips of this many rows, sized to fit in the CPU cache.
_STRIP_ROWS = 512
_VALID_VECTOR_CONDITION = (
    "vec_id IS NOT NULL AND scope IS NOT NULL AND exists(vector, x -> x != 0)"
    " AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
)
_MATCH_SCHEMA = "place bigint, n_links bigint, node bigint, parent bigint"


def find_embedding_duplicates(
    vectors: DataFrame,
    threshold: float = 0.98,
    within: str | None = None,
    tile_size: int = 16_384,
) -> DataFrame:
    """Cluster rows (`vec_id`, `embedding`) whose cosine similarity is at least `threshold`.

    If `within` is set, only rows with the same non-null value in that column are compared. Vectors
    are deduplicated, sorted along the first principal axis and split into tiles of up to
    `tile_size` rows. Each tile is compared only with tiles that are close enough on that axis; see
    `find_candidate_strips` and `find_similar_pairs`. Comparisons emit match counts and a spanning
    forest instead of all pairs. There are no false negatives. Isotropic vectors allow little
    pruning, in which case the cost is quadratic in the size of the largest `within` group.

    Returns one row per input row: `vec_id`, `n_links` (the number of other matching rows),
    `component_id` (the smallest id in its connected component) and `kept` (whether that is its own
    id). Rows never match if the id is null or the vector is null, empty, all zeros or contains a
    null or non-finite value. Vectors of different lengths never match each other. Duplicate rows
    match each other, and rows with the same id share a component. Other columns are ignored. Empty
    input returns an empty DataFrame.
    """
    keyed = _with_vector_key(vectors, within)
    distinct_vectors = set_aside(
        keyed.filter("key IS NOT NULL")
        .groupBy("key")
        .agg(
            F.min("vec_id").alias("node"),
            F.count("*").alias("copies"),
            *(F.first(name).alias(name) for name in ("scope", "vector")),
        )
    )
    axes = _compute_principal_axes(distinct_vectors)
    projected = distinct_vectors.withColumn(
        "lead", _make_first_axis_projector(axes)("vector")
    )
    indexed = with_row_number(projected, ["scope", "lead", "key"], "place")
    tile_rows = f"least({tile_size}, greatest({_MAX_TILE_VALUES} DIV size(vector), 1))"
    indexed = indexed.selectExpr("*", f"place DIV {tile_rows} AS tile")
    matches = set_aside(_compare_tiles(indexed, axes, threshold))

    degrees = matches.groupBy("place").agg(F.sum("n_links").alias("n_links"))
    by_key = indexed.join(degrees, "place", "left").selectExpr(
        "key", "node AS parent", "coalesce(n_links, 0) + copies - 1 AS n_links"
    )
    # Invalid rows all have a null join key, which Spark handles like any other skewed key.
    members = set_aside(
        keyed.select("vec_id", "key").join(set_aside(by_key), "key", "left")
    )
    edges = members.selectExpr("vec_id AS node", "parent").union(
        matches.select("node", "parent")
    )
    components = connected_components(edges).withColumnRenamed("node", "vec_id")
    return members.join(components, "vec_id", "left").selectExpr(
        "vec_id",
        "coalesce(n_links, 0L) AS n_links",
        "coalesce(component, vec_id) AS component_id",
        "component IS NULL AS kept",
    )


def find_candidate_strips(
    left: np.ndarray, right: np.ndarray, axes: np.ndarray, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield candidate row indices for each pair of strips, after pruning on the leading axes.

    With the residual norm appended to the leading coordinates, one float32 dot product gives an
    upper bound on cosine similarity. Strips that are too far apart on the first axis are skipped.
    """
    a = _project_with_residual_norm(left, axes)
    b = _project_with_residual_norm(right, axes)
    tolerance = (a.shape[1] + 2) * np.finfo(np.float32).eps
    min_similarity = threshold - tolerance
    radius = _cosine_to_distance(threshold) + tolerance
    starts = np.arange(0, len(b), _STRIP_ROWS)
    lows = np.minimum.reduceat(b[:, 0], starts)
    highs = np.maximum.reduceat(b[:, 0], starts)
    for row in range(0, len(a), _STRIP_ROWS):
        strip = a[row : row + _STRIP_ROWS]
        in_range = (lows <= strip[:, 0].max() + radius) & (
            highs >= strip[:, 0].min() - radius
        )
        for column in starts[in_range]:
            is_candidate = strip @ b[column : column + _STRIP_ROWS].T >= min_similarity
            if is_candidate.any():
                yield row + np.flatnonzero(
                    is_candidate.any(1)
                ), column + np.flatnonzero(is_candidate.any(0))


def find_similar_pairs(
    left: np.ndarray, right: np.ndarray, axes: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the left and right row indices of pairs with cosine similarity >= `threshold`.

    Dot products are accumulated over the leading axes first. The remaining axes contribute at most
    the product of the two residual norms, so a row is pruned once none of its pairs can reach the
    threshold. The remaining candidates are verified against the unrotated vectors.
    """
    a = _project_onto_axes(left, axes)
    b = _project_onto_axes(right, axes)
    rows = np.arange(len(a))
    columns = np.arange(len(b))
    products = np.zeros((len(a), len(b)))
    step = math.ceil(a.shape[1] / _STEPS)
    for stop in range(step, a.shape[1] + step, step):
        products += a[rows, stop - step : stop] @ b[columns, stop - step : stop].T
        bounds = np.outer(_row_norms(a[rows, stop:]), _row_norms(b[columns, stop:]))
        bounds += products
        is_candidate = bounds >= threshold - _TOLERANCE
        row_mask = is_candidate.any(axis=1)
        column_mask = is_candidate.any(axis=0)
        rows = rows[row_mask]
        columns = columns[column_mask]
        if not len(rows):
            return rows, columns
        products = products[np.ix_(row_mask, column_mask)]
    a = _rescale_rows(left[rows])
    b = _rescale_rows(right[columns])
    similarities = a @ b.T / np.sqrt(np.outer((a * a).sum(axis=1), (b * b).sum(axis=1)))
    match_rows, match_columns = np.nonzero(similarities >= threshold)
    return rows[match_rows], columns[match_columns]


def _cosine_to_distance(threshold: float) -> float:
    """Return the maximum distance, along any axis, between unit vectors that meet `threshold`."""
    return math.sqrt(max(2 - 2 * threshold, 0) + _TOLERANCE)


def _project_with_residual_norm(matrix: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Project normalised rows onto the leading axes and append the residual norm."""
    projected = _project_onto_axes(matrix, axes)
    n_leading = math.ceil(matrix.shape[1] / _STEPS)
    return np.c_[projected[:, :n_leading], _row_norms(projected[:, n_leading:])].astype(
        np.float32
    )


def _row_norms(matrix: np.ndarray) -> np.ndarray:
    return np.linalg.norm(matrix, axis=1)


def _rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale rows by powers of two to avoid overflow when squaring, preserving cosine similarity."""
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalise(matrix: np.ndarray) -> np.ndarray:
    scaled = _rescale_rows(matrix)
    return scaled / _row_norms(scaled)[:, None]


def _project_onto_axes(matrix: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """L2-normalise rows and, if they have enough dimensions, rotate the first ones onto `axes`."""
    unit_vectors = _l2_normalise(matrix)
    if unit_vectors.shape[1] >= len(axes):
        unit_vectors[:, : len(axes)] = unit_vectors[:, : len(axes)] @ axes
    return unit_vectors


def _with_vector_key(vectors: DataFrame, within: str | None) -> DataFrame:
    """Add a vector hash `key` (null for invalid rows) and the comparison group `scope`."""
    is_float32 = vectors.select("embedding").dtypes[0][1] == "array<float>"
    typed_vectors = vectors.select(
        F.col("vec_id").cast("bigint"),
        F.col(within).cast("string") if within else F.lit(""),
        F.col("embedding").cast("array<float>" if is_float32 else "array<double>"),
    ).toDF("vec_id", "scope", "vector")
    return typed_vectors.selectExpr(
        "vec_id",
        "vector",
        "concat(size(vector), ':', scope) AS scope",
        f"if({_VALID_VECTOR_CONDITION}, array(xxhash64(scope, vector), xxhash64(vector, scope)), NULL) AS key",
    )


def _compute_principal_axes(distinct_vectors: DataFrame) -> np.ndarray:
    """Compute the principal axes of the normalised vectors with the most common length.

    The axes are returned as columns, ordered by descending eigenvalue.
    """
    (length,) = distinct_vectors.selectExpr("mode(size(vector), true)").first()
    if length is None:
        return np.empty((0, 0))
    n_axes = min(length, _MAX_AXES)

    def sum_second_moments(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((n_axes, n_axes))
        for batch in batches:
            unit_vectors = _l2_normalise(to_matrix(batch["vector"], length))[:, :n_axes]
            moments += unit_vectors.T @ unit_vectors
        flat_indices = np.flatnonzero(moments)
        yield pa.record_batch(
            {"cell": flat_indices, "moment": moments.flat[flat_indices]}
        )

    same_length = distinct_vectors.select("vector").filter(F.size("vector") == length)
    partial_sums = same_length.mapInArrow(
        sum_second_moments, "cell bigint, moment double"
    )
    flat_indices, sums = partial_sums.groupBy("cell").sum("moment").toArrow().columns
    moments = np.zeros((n_axes, n_axes))
    moments.flat[flat_indices.to_numpy()] = sums.to_numpy()
    return np.linalg.eigh(moments).eigenvectors[:, ::-1].copy()


def _make_first_axis_projector(axes: np.ndarray):
    """Build a UDF that projects each normalised vector onto the first principal axis."""

    @F.arrow_udf("double")
    def project_onto_first_axis(vectors: pa.Array) -> pa.Array:
        widths = pc.list_value_length(vectors).to_numpy()
        projections = np.empty(len(vectors))
        for width in np.unique(widths):
            matrix = to_matrix(vectors.filter(widths == width))
            projections[widths == width] = _project_onto_axes(matrix, axes[:, :1])[:, 0]
        return pa.array(projections)

    return project_onto_first_axis


def _candidate_tile_pairs(tiled_vectors: DataFrame, radius: float) -> DataFrame:
    """Pair each tile with itself and with later tiles that start within `radius` of its end."""
    tiles = aggregate(
        tiled_vectors, ["scope", "tile"], "min(lead) AS low", "max(lead) AS high"
    )
    endpoints = tiles.selectExpr(
        "scope",
        "tile",
        f"stack(2, low, false, high + {radius}D, true) AS (lead, is_limit)",
    )
    last_tile = "max(if(is_limit, NULL, tile)) OVER (PARTITION BY scope ORDER BY lead, is_limit)"
    tile_ranges = endpoints.selectExpr("*", f"{last_tile} AS last").filter("is_limit")
    return tile_ranges.repartition("scope", "tile").selectExpr(
        "scope", "tile AS left_tile", "explode(sequence(tile, last)) AS right_tile"
    )


def _compare_tiles(
    tiled_vectors: DataFrame, axes: np.ndarray, threshold: float
) -> DataFrame:
    pair_keys = ["scope", "left_tile", "right_tile"]
    pair_tiles = _candidate_tile_pairs(
        tiled_vectors, _cosine_to_distance(threshold)
    ).selectExpr(
        *pair_keys, "explode(array_distinct(array(left_tile, right_tile))) AS tile"
    )
    return (
        tiled_vectors.join(pair_tiles, ["scope", "tile"])
        .select(*pair_keys, "tile", "place", "node", "copies", "vector")
        .repartition(get_compute_parallelism(tiled_vectors.sparkSession), *pair_keys)
        .groupBy(*pair_keys)
        .applyInArrow(
            lambda rows: _compare_tile_pair(rows, axes, threshold), _MATCH_SCHEMA
        )
    )


def _compare_tile_pair(rows: pa.Table, axes: np.ndarray, threshold: float) -> pa.Table:
    """Return the match count and smallest connected id for each matched vector in a tile pair."""
    rows = rows.sort_by("node")
    matrix = to_matrix(rows["vector"])
    tiles, nodes, copies = (
        rows[name].to_numpy() for name in ("tile", "node", "copies")
    )
    ranks = rows["place"].to_numpy()
    axis_order = np.argsort(ranks)
    left, right = (
        axis_order[tiles[axis_order] == tile] for tile in (tiles.min(), tiles.max())
    )

    n_links = np.zeros(len(rows), np.int64)
    forests = [np.empty((2, 0), np.int64)]
    for left_idx, right_idx in find_candidate_strips(
        matrix[left], matrix[right], axes, threshold
    ):
        left_rows = left[left_idx]
        right_rows = right[right_idx]
        # Within a tile, count each pair only once, with the lower rank on the left.
        if ranks[left_rows[0]] >= ranks[right_rows[-1]]:
            continue
        left_matches, right_matches = find_similar_pairs(
            matrix[left_rows], matrix[right_rows], axes, threshold
        )
        is_ordered = ranks[left_rows[left_matches]] < ranks[right_rows[right_matches]]
        candidates, inverse = np.unique(
            np.r_[left_rows, right_rows], return_inverse=True
        )
        a = inverse[left_matches[is_ordered]]
        b = inverse[len(left_rows) + right_matches[is_ordered]]
        np.add.at(n_links, candidates[np.r_[a, b]], copies[candidates[np.r_[b, a]]])
        forests.append(
            np.stack(
                [
                    candidates,
                    candidates[local_connected_components(len(candidates), a, b)],
                ]
            )
        )
    matches = {
        "place": ranks,
        "n_links": n_links,
        "node": nodes,
        "parent": nodes[local_connected_components(len(rows), *np.hstack(forests))],
    }
    return pa.table(matches).filter(n_links > 0)
