"""A fitted forest stored as compressed arrays, broadcast to executors and scored tree by tree."""

from __future__ import annotations

import io
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from threading import Lock

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml import Model
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake.ml.binning import N_BINS
from scorelake.runtime import (
    run_concurrently,
    tune_malloc_threshold,
    create_scratch_dir,
)
from scorelake.sources import storage

LEAF = -1
TREE_SCHEMA = "tree_no int, tree binary"
# Each tree is decompressed once per chunk, then traversed in steps that fit in the CPU cache.
ROWS_PER_CHUNK = 200_000
_ROWS_PER_STEP = 16_384
# Number of levels to traverse before filtering out rows that have reached a leaf.
_LEVELS_PER_PASS = 4
_BROADCAST_LOCK = Lock()


@dataclass(frozen=True)
class ForestModel:
    """Serialized ``trees``, with the bin ``edges`` and impurity-based importance of each input.

    A forest just trained by MLlib also holds its sub-forests in ``parts``, which are never sent
    to executors.
    """

    edges: Sequence[Sequence[float]]
    trees: Sequence[bytes]
    gain_shares: Sequence[float]
    parts: Sequence[Model] = ()

    name = "forest"

    def add_probabilities(
        self, rows: DataFrame, inputs: Sequence[str], output: str
    ) -> DataFrame:
        """Add an ``output`` column of class probabilities for the standardised ``inputs``."""
        edges = self.edges
        broadcast_trees = self._shared_trees

        @F.arrow_udf("array<double>")
        def predict_probabilities(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tune_malloc_threshold()
            for chunk in _iter_chunks(batches):
                values = np.concatenate([batch.flatten() for batch in chunk])
                columns = values.reshape(-1, len(edges)).T
                bins = [
                    np.searchsorted(cuts, x, side="right")
                    for cuts, x in zip(edges, columns)
                ]
                probs = _predict_mean_probabilities(
                    broadcast_trees.value, np.column_stack(bins).astype(np.uint8)
                )
                offsets = np.arange(len(probs) + 1, dtype=np.int32) * probs.shape[1]
                yield pa.ListArray.from_arrays(offsets, probs.ravel())

        return rows.withColumn(output, predict_probabilities(F.array(*inputs)))

    def importances(self) -> list[float]:
        """Return each input's fraction of the total impurity decrease."""
        return list(self.gain_shares)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the trees from the executors, reusing the broadcast used for prediction."""
        broadcast_trees = self._shared_trees

        @F.arrow_udf("binary")
        def lookup_trees(indices: pa.Array) -> pa.Array:
            return pa.array(
                [broadcast_trees.value[index] for index in indices.to_pylist()],
                pa.binary(),
            )

        index_df = spark.range(len(self.trees)).select(
            F.col("id").cast("int").alias("tree_no")
        )
        trees_df = index_df.withColumn("tree", lookup_trees("tree_no"))
        trees_df.write.parquet(f"{folder}/trees", mode="overwrite")
        metadata = {"edges": self.edges, "gain_shares": self.gain_shares}
        storage.write_json(spark, f"{folder}/parts.json", metadata, indent=None)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> ForestModel:
        metadata = _read_model_metadata(spark, folder)
        rows = spark.read.schema(TREE_SCHEMA).parquet(f"{folder}/trees").collect()
        return cls(
            metadata["edges"],
            [row.tree for row in sorted(rows)],
            metadata["gain_shares"],
        )

    @staticmethod
    def is_saved_in(spark: SparkSession, folder: str) -> bool:
        """Return whether the forest in ``folder`` is saved in this format rather than MLlib's."""
        return "gain_shares" in _read_model_metadata(spark, folder)

    @property
    def _shared_trees(self) -> Broadcast:
        """The broadcast trees, created only once even when jobs save and predict concurrently."""
        with _BROADCAST_LOCK:
            return self._broadcast

    @cached_property
    def _broadcast(self) -> Broadcast:
        return SparkSession.active().sparkContext.broadcast(self.trees)


def serialize_tree(
    feature: np.ndarray, cut: np.ndarray, leaf_weights: np.ndarray
) -> bytes:
    """Serialize and compress a tree from level-order nodes and weights by leaf and class.

    A row goes right if its bin for ``feature`` exceeds ``cut``. Leaves have the feature `LEAF`.
    """
    totals = leaf_weights.sum(axis=1, keepdims=True)
    buffer = io.BytesIO()
    np.savez_compressed(
        buffer,
        feature=feature.astype(np.int16),
        cut=np.where(feature == LEAF, N_BINS, cut).astype(np.uint8),
        shares=np.ascontiguousarray(leaf_weights / np.where(totals > 0, totals, 1)),
    )
    return buffer.getvalue()


def serialize_sub_forests(
    spark: SparkSession, groves: Sequence[Model], n_classes: int
) -> list[bytes]:
    """Serialize the trees of MLlib forests trained on bins, using their saved node tables."""
    scratch_dir = create_scratch_dir(spark, "groves")

    def serialize_group(rows: pa.Table) -> pa.Table:
        tree = _serialize_nodes(rows.sort_by("id"), n_classes)
        return pa.table({"tree_no": rows["treeID"][:1], "tree": [tree]})

    def serialize_sub_forest(index: int) -> list[bytes]:
        groves[index].save(f"{scratch_dir}/{index}")
        nodes_df = spark.read.parquet(f"{scratch_dir}/{index}/data").select(
            "treeID", "nodeData.*"
        )
        cut = F.floor(F.get("split.leftCategoriesOrThreshold", 0))
        split_cols = {"feature": F.col("split.featureIndex"), "cut": F.zeroifnull(cut)}
        by_tree = nodes_df.withColumns(split_cols).drop("split").groupBy("treeID")
        return [
            row.tree
            for row in sorted(
                by_tree.applyInArrow(serialize_group, TREE_SCHEMA).collect()
            )
        ]

    return [
        tree
        for trees in run_concurrently(spark, serialize_sub_forest, range(len(groves)))
        for tree in trees
    ]


def _serialize_nodes(nodes: pa.Table, n_classes: int) -> bytes:
    children = np.column_stack([nodes["leftChild"], nodes["rightChild"]])
    is_split = children[:, 0] >= 0
    levels = [np.zeros(1, dtype=np.int64)]
    while len(parents := levels[-1][is_split[levels[-1]]]):
        levels.append(children[parents].ravel())
    order = np.concatenate(levels)
    weights = (
        nodes["impurityStats"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(nodes), -1)
    )
    # Pad to n_classes: MLlib only counts classes up to the highest one present in its sample.
    weights = np.pad(
        weights[order[~is_split[order]]], ((0, 0), (0, n_classes - weights.shape[1]))
    )
    feature = np.where(is_split, nodes["feature"].to_numpy(), LEAF)
    return serialize_tree(feature[order], nodes["cut"].to_numpy()[order], weights)


def _iter_chunks(batches: Iterator[pa.Array]) -> Iterator[list[pa.Array]]:
    chunk, n_rows = [], 0
    for batch in batches:
        chunk.append(batch)
        n_rows += len(batch)
        if n_rows >= ROWS_PER_CHUNK:
            yield chunk
            chunk, n_rows = [], 0
    if n_rows:
        yield chunk


def _predict_mean_probabilities(trees: Sequence[bytes], bins: np.ndarray) -> np.ndarray:
    """Return each row's class probabilities averaged over trees. Duplicate rows are scored once."""
    distinct, inverse = np.unique(
        bins.view(f"V{bins.shape[1]}").ravel(), return_inverse=True
    )
    cells = distinct.view(np.uint8).reshape(len(distinct), -1)
    votes = _predict_tree_probabilities(trees[0], cells)
    for tree in trees[1:]:
        votes += _predict_tree_probabilities(tree, cells)
    return (votes / votes.sum(axis=1, keepdims=True))[inverse]


def _predict_tree_probabilities(tree: bytes, cells: np.ndarray) -> np.ndarray:
    with np.load(io.BytesIO(tree)) as arrays:
        feature, cut, leaf_probs = arrays["feature"], arrays["cut"], arrays["shares"]
    is_split = feature != LEAF
    # A leaf is its own left child and never routes right, so rows that reach it stay there.
    left = np.where(is_split, 2 * is_split.cumsum() - 1, np.arange(len(feature)))
    feature = feature.clip(0).astype(np.int64)
    leaf_nodes = np.empty(len(cells), dtype=np.int64)
    for start in range(0, len(cells), _ROWS_PER_STEP):
        rows = np.arange(start, min(start + _ROWS_PER_STEP, len(cells)))
        node = np.zeros_like(rows)
        while len(rows):
            offsets = rows * cells.shape[1]
            for _ in range(_LEVELS_PER_PASS):
                node = left.take(node) + (
                    cells.take(offsets + feature.take(node)) > cut.take(node)
                )
            leaf_nodes[rows], active = node, np.flatnonzero(is_split.take(node))
            rows, node = rows.take(active), node.take(active)
    return leaf_probs.take(((~is_split).cumsum() - 1).take(leaf_nodes), axis=0)


def _read_model_metadata(spark: SparkSession, folder: str) -> dict:
    return storage.read_json(spark, f"{folder}/parts.json", "saved forest model")
