"""Random forest (Breiman, 2001) training, with trees distributed across tasks.

Spark aggregates the bounded training sample into cells (distinct combinations of feature bins and
class, each with a row count) and shuffles a copy to every task. Each tree is then grown by MLlib's
rules: a Poisson bootstrap of the rows, sqrt(n_features) candidate features per node, and the split
with the largest decrease in Gini impurity. Only the compressed trees are collected to the driver.
A tree depends only on the seed, its index and the cells, regardless of which task grows it.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from scorelake.ml.binning import N_BINS
from scorelake.ml.forest_model import LEAF, TREE_SCHEMA, ForestModel, serialize_tree
from scorelake.ml.labels import LabelEncoder
from scorelake.ml.training_set import CLASS_CODE_COL, TrainingSet
from scorelake.operators.classes import compute_class_weights
from scorelake.runtime import tune_malloc_threshold

MAX_TREES_PER_TASK = 25
# Smaller impurity decreases are treated as floating-point rounding error.
MIN_SPLIT_GAIN = 1e-9


def grow_forest(
    training: TrainingSet,
    n_trees: int,
    depth: int,
    min_leaf: int,
    balanced: bool,
    seed: int,
) -> ForestModel:
    """Train ``n_trees`` on `TrainingSet.tree_rows`, replicated to every task as cells."""
    if n_trees < 1 or min_leaf < 1 or depth < 0:
        raise ValueError("trees and min_leaf must be positive, and depth not negative")
    sample_df = training.tree_rows()
    binning = training.binning()
    labels = LabelEncoder.of(training.sizes).labels
    class_weights = compute_class_weights(training.sizes)
    weights = np.array([class_weights[label] if balanced else 1.0 for label in labels])[
        :, None
    ]
    n_tasks = _balanced_task_count(
        n_trees, sample_df.sparkSession.sparkContext.defaultParallelism
    )

    def grow_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tune_malloc_threshold()
        blocks = pa.Table.from_batches(batches)
        cells = np.concatenate(
            [pickle.loads(block.as_py()) for block in blocks["cells"]]
        )
        cells = cells[np.lexsort(cells.T[::-1])]
        for tree_index in range(blocks["task"][0].as_py(), n_trees, n_tasks):
            rng = np.random.default_rng([seed % 2**64, tree_index])
            tree, gains = grow_tree(
                _bootstrap(cells, rng), weights, depth, min_leaf, rng
            )
            tree_record = {
                "tree_no": pa.array([tree_index], pa.int32()),
                "tree": [tree],
            }
            yield pa.record_batch(
                {**tree_record, "gains": [gains / (gains.sum() or 1)]}
            )

    packed_df = (
        sample_df.groupBy(*binning.columns, CLASS_CODE_COL)
        .count()
        .mapInArrow(_pack_cells, "cells binary")
    )
    replicated_df = packed_df.withColumn(
        "task", F.explode(F.sequence(F.lit(0), F.lit(n_tasks - 1)))
    )
    partitioned_df = replicated_df.repartitionById(n_tasks, "task")
    trees = sorted(
        partitioned_df.mapInArrow(
            grow_trees, f"{TREE_SCHEMA}, gains array<double>"
        ).collect()
    )
    gains = np.sum([row.gains for row in trees], axis=0)
    importances = (gains / (gains.sum() or 1)).tolist()
    return ForestModel(binning.edges, [row.tree for row in trees], importances)


def grow_tree(
    cells: np.ndarray,
    weights: np.ndarray,
    depth: int,
    min_leaf: int,
    rng: np.random.Generator,
) -> tuple[bytes, np.ndarray]:
    """Grow one tree and return it serialized, along with the impurity decrease per feature.

    Each row of ``cells`` holds feature bins, a class code and a row count. ``weights`` is a column
    vector of class weights.
    """
    bins, classes = np.ascontiguousarray(cells[:, :-2], np.uint8), cells[:, -2].astype(
        np.int64
    )
    counts, n_features = cells[:, -1].astype(float), bins.shape[1]
    offsets, node = np.arange(len(bins)) * n_features, np.zeros(
        len(bins), dtype=np.int64
    )
    totals = np.bincount(classes, counts, len(weights))[:, None]
    levels, gains = [], np.zeros(n_features)
    while n_nodes := totals.shape[1]:
        feature = np.full(n_nodes, LEAF)
        cut = np.zeros(n_nodes, dtype=np.uint8)
        left = np.zeros_like(totals)
        best_gain = np.full(n_nodes, MIN_SPLIT_GAIN)
        splittable = np.flatnonzero(
            (np.count_nonzero(totals, axis=0) > 1) & (len(levels) < depth)
        )
        # Two sentinel entries after the level's nodes catch cells whose parent was not split.
        rank = np.full(n_nodes + 2, -1)
        rank[splittable] = np.arange(len(splittable))
        active = np.flatnonzero((rank >= 0).take(node))
        node, offsets, classes, counts = (
            x.take(active) for x in (node, offsets, classes, counts)
        )

        node_offset = (rank * N_BINS).take(node)
        n_candidates = math.ceil(math.sqrt(n_features)) if len(splittable) else 0
        for candidate in rng.random((n_features, n_nodes)).argsort(axis=0)[
            :n_candidates
        ]:
            slots = node_offset + bins.take(offsets + candidate.take(node))
            gain, split_bin, left_counts = _find_best_splits(
                slots, classes, counts, totals[:, splittable], weights, min_leaf
            )
            is_better = gain > best_gain[splittable]
            improved = splittable[is_better]
            feature[improved], cut[improved] = candidate[improved], split_bin[is_better]
            best_gain[improved], left[:, improved] = (
                gain[is_better],
                left_counts[:, is_better],
            )

        is_split = feature != LEAF
        levels.append((feature, cut, (totals[:, ~is_split] * weights).T))
        gains += np.bincount(feature[is_split], best_gain[is_split], n_features)
        first_child = np.where(is_split, 2 * is_split.cumsum() - 2, 2 * is_split.sum())
        goes_right = bins.take(offsets + feature.clip(0).take(node)) > cut.take(node)
        node = first_child.take(node) + goes_right
        totals = np.stack([left, totals - left], axis=-1)[:, is_split].reshape(
            len(weights), -1
        )
    return serialize_tree(*map(np.concatenate, zip(*levels))), gains


def _balanced_task_count(n_trees: int, n_cores: int) -> int:
    """Return a multiple of ``n_cores``, capped at ``n_trees``, so no core idles in the last wave."""
    return min(n_trees, n_cores * math.ceil(n_trees / (n_cores * MAX_TREES_PER_TASK)))


def _pack_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cells = np.column_stack(batch.columns)
        downcast_cells = cells.astype(np.min_scalar_type(int(cells.max(initial=0))))
        yield pa.record_batch({"cells": [pickle.dumps(downcast_cells)]})


def _bootstrap(cells: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Poisson-bootstrap the rows. One draw per cell suffices, as a sum of Poissons is Poisson."""
    counts = rng.poisson(cells[:, -1])
    return (
        np.column_stack([cells[counts > 0, :-1], counts[counts > 0]])
        if counts.any()
        else cells
    )


def _find_best_splits(
    slots: np.ndarray,
    classes: np.ndarray,
    counts: np.ndarray,
    totals: np.ndarray,
    weights: np.ndarray,
    min_leaf: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each node's best gain, the lowest cut achieving it, and the left child's class counts.

    A cell's slot is its flattened (node, bin) index. Deep nodes use few bins, so only non-empty
    slots are evaluated.
    """
    n_classes, n_nodes = totals.shape
    is_used = np.zeros(n_nodes * N_BINS, dtype=bool)
    is_used[slots] = True
    used = np.flatnonzero(is_used)
    dense_index = np.empty(len(is_used), dtype=np.int32)
    dense_index[used], node = np.arange(len(used)), used // N_BINS
    histogram = np.bincount(
        classes * len(used) + dense_index.take(slots), counts, n_classes * len(used)
    )
    right = totals.cumsum(axis=1).take(node, axis=1) - histogram.reshape(
        n_classes, -1
    ).cumsum(axis=1)
    left = totals.take(node, axis=1) - right
    purity = _weighted_gini_purity(left * weights) + _weighted_gini_purity(
        right * weights
    )
    purity[np.minimum(left.sum(axis=0), right.sum(axis=0)) < min_leaf] = 0
    node_starts = np.searchsorted(node, np.arange(n_nodes))
    max_indices = np.flatnonzero(
        purity == np.maximum.reduceat(purity, node_starts).take(node)
    )
    best = max_indices[np.searchsorted(max_indices, node_starts)]
    return (
        purity[best] - _weighted_gini_purity(totals * weights),
        used[best] % N_BINS,
        left[:, best],
    )


def _weighted_gini_purity(sums: np.ndarray) -> np.ndarray:
    """Return each node's total weight multiplied by (1 - Gini impurity)."""
    return (sums**2).sum(axis=0) / np.maximum(sums.sum(axis=0), np.finfo(float).tiny)
