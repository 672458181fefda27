"""Test connected components when the edge count far exceeds the per-task limit."""

import random

import pytest

from broadsheet.llm.components import connected_components
from tests.llm.corpora import find_connected_components


@pytest.mark.parametrize("links_per_task", [60, 10_000])
def test_finds_components_of_chain_star_and_random_graphs(scattered, links_per_task):
    scattered.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "16")
    rng = random.Random(1)
    chain = rng.sample(range(-40, 40), 80)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(100, 220)),
        (7000, 7000),
    ]
    edges += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)]
    rng.shuffle(edges)
    edges_df = scattered.createDataFrame(
        edges + edges[:9], "node bigint, parent bigint"
    )
    actual = sorted(
        map(tuple, connected_components(edges_df, links_per_task).collect())
    )
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert actual == sorted(
        (node, root) for node, root in expected.items() if node != root
    )
