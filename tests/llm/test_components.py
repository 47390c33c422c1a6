"""Tests for connected components, checked against a union-find reference implementation."""

from random import Random

from scorelake.llm.components import connected_components
from tests.support import collect_tuples


def expected_component_ids(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in nodes}


def test_handles_chains_stars_and_degenerate_edges_across_tasks(spark):
    rng = Random(3)
    chain = rng.sample(range(-50, 50), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((2**62, i) for i in range(100, 250)),
        (7, 7),
        (500, 500),
    ]
    edges += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(45)] * 2
    edges_df = spark.createDataFrame([*edges, (None, 3)], "x long, y long")
    expected = expected_component_ids({node for edge in edges for node in edge}, edges)
    actual = collect_tuples(connected_components(edges_df, links_per_task=100))
    assert sorted(actual) == sorted(
        item for item in expected.items() if item[0] != item[1]
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        connected_components(spark.createDataFrame([], "x long, y long")).count() == 0
    )
