"""Connected components of an edge list, computed by star contraction."""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.session import set_aside

LINKS_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return (`node`, `component`) rows for an edge list of non-null longs (`node`, `parent`).

    A component is identified by its smallest node, which is omitted from the output. Two steps
    alternate, as in Kiveris et al., "Connected Components in MapReduce and Beyond" (2014): each
    task contracts its partition, then each edge is redirected to its parent's smallest parent.
    Neither step adds edges or collects a component in one task, and the number of iterations is
    logarithmic in the component's diameter.
    """
    edges = set_aside(edges.select("node", "parent").filter("node != parent"))
    n_tasks = edges.count() // edges_per_task + 1
    contract = partial(_contract_links, limit=edges_per_task)
    partitioned = edges.coalesce(n_tasks)
    while True:
        edges = set_aside(
            partitioned.mapInArrow(contract, "node bigint, parent bigint")
        )
        if _is_star_forest(edges):
            return edges.withColumnRenamed("parent", "component")
        partitioned = (
            _link_to_grandparents(edges)
            .repartition(n_tasks, "node")
            .sortWithinPartitions("node")
        )


def local_connected_components(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest connected node for each node in range(n_nodes) of an in-memory graph."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        left, right = roots[left], roots[right]
        left, right = left[unmerged := left != right], right[unmerged]
    return roots


def _contract_links(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(np.stack([column.to_numpy() for column in batch.columns], axis=1))
        n_buffered += len(batch)
        if n_buffered >= limit:
            star_edges = _to_star_forest(np.concatenate(buffer))
            # Carry over the last node's edge so it merges with any of its edges in the next batch.
            carry_over = star_edges[:, 0] == buffer[-1][-1, 0]
            yield pa.record_batch(list(star_edges[~carry_over].T), ["node", "parent"])
            buffer, n_buffered = [star_edges[carry_over]], 0
    if buffer:
        yield pa.record_batch(
            list(_to_star_forest(np.concatenate(buffer)).T), ["node", "parent"]
        )


def _to_star_forest(edges: np.ndarray) -> np.ndarray:
    nodes, inverse = np.unique(edges, return_inverse=True)
    parents = nodes[local_connected_components(len(nodes), *inverse.reshape(-1, 2).T)]
    return np.stack([nodes, parents], axis=1)[nodes != parents]


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that no node has multiple parents, or both a parent and a child."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (node, is_child)"
    )
    nodes = endpoints.groupBy("node").agg(
        F.expr("bool_or(is_child) AND count(*) > 1 AS unsettled")
    )
    return nodes.filter("unsettled").count() == 0


def _link_to_grandparents(edges: DataFrame) -> DataFrame:
    grandparents = set_aside(
        edges.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
    )
    joined = edges.join(grandparents, "parent", "left")
    return joined.selectExpr("node", "coalesce(grandparent, parent) AS parent")
