"""Connected components of an edge list.

Alternating large-star and small-star steps (Kiveris et al., 2014) turn every component into a
star centred on its smallest node. Before each iteration, the edges are contracted locally within
each partition, which eliminates most iterations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelake.runtime import materialize

LINKS_PER_TASK = 1_000_000
_EDGE_SCHEMA = "node long, component long"


def connected_components(
    links_df: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Map each ``node`` to its ``component``, the smallest node id reachable from it.

    ``links_df`` is an edge list with two id columns. Isolated nodes and the smallest node of each
    component are omitted from the result.
    """
    pairs = links_df.toDF("a", "b").where(F.col("a") != F.col("b"))
    edges = pairs.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component")
    )
    edges = materialize(edges)
    n_partitions = edges.count() // links_per_task + 1
    while True:
        edges = materialize(
            edges.repartition(n_partitions).mapInArrow(_contract_edges, _EDGE_SCHEMA)
        )
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges))


def local_connected_components(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node reachable from each node, with nodes indexed from 0."""
    labels = np.arange(n_nodes)
    while len(src):
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(labels, next_labels := labels[labels]):
            labels = next_labels
        src, dst = labels[src], labels[dst]
        is_unmerged = src != dst
        src, dst = src[is_unmerged], dst[is_unmerged]
    return labels


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edges = [
        np.column_stack([col.to_numpy() for col in batch.columns]) for batch in batches
    ]
    if edges:
        nodes, indices = np.unique(np.concatenate(edges).ravel(), return_inverse=True)
        roots = nodes[
            local_connected_components(len(nodes), indices[::2], indices[1::2])
        ]
        yield pa.record_batch(
            {"node": nodes[nodes != roots], "component": roots[nodes != roots]}
        )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "component")).alias("end", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.min("end").alias("first_end"), F.count("*").alias("degree")
    )
    return nodes.where("first_end = 0 AND degree > 1").count() == 0


def _min_neighbours(edges: DataFrame, key_col: str) -> DataFrame:
    return edges.groupBy(F.col("node").alias(key_col)).agg(
        F.min("component").alias("smallest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect the larger neighbours of each node to its smallest neighbour."""
    min_neighbours = materialize(_min_neighbours(edges, "component"))
    joined = edges.join(min_neighbours, "component", "left")
    new_edges = joined.select(
        "node", F.coalesce("smallest", "component").alias("component")
    )
    return materialize(new_edges.distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = materialize(_min_neighbours(edges, "node"))
    neighbours = edges.join(min_neighbours, "node").where("component != smallest")
    return (
        neighbours.select("component", "smallest")
        .union(min_neighbours)
        .toDF("node", "component")
    )
