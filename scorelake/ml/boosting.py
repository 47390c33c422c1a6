"""Multiclass gradient-boosted trees, trained with one pass per iteration and tree level.

MLlib only supports binary boosting. This module fits softmax Newton boosting (Friedman, 2001; Chen
and Guestrin, 2016) from gradient histograms that executors aggregate over their partitions of the
cells (distinct combinations of feature bins and class, each with a row count). Every split is
chosen using gradients that account for all earlier trees.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake.functions.draws import draw
from scorelake.ml.binning import N_BINS, ROW_COUNT
from scorelake.ml.training_set import CLASS_CODE_COL, TrainingSet
from scorelake.runtime import freeze_loaded_objects, tune_malloc_threshold, task_count
from scorelake.sources import storage

L2_REGULARIZATION = 1.0
MIN_CHILD_HESSIAN = 1.0
MIN_SPLIT_GAIN = 1e-6
# Task startup costs about as much as a pass over this many cells.
LEAST_CELLS_PER_TASK = 400_000
MAX_CELLS_PER_TASK = 1_000_000
# Tasks process cells in blocks small enough for their arrays to fit in the CPU cache.
CELLS_PER_BLOCK = 16_384
# Cells with up to this many rows are sampled row by row; larger ones use a normal approximation.
MAX_INDIVIDUAL_DRAWS = 32
# Iterations between adding finished trees to the cached margins and truncating the lineage.
CHECKPOINT_INTERVAL = 5
# Maximum number of partition histograms merged by a single reduce task.
DIRECT_REDUCE_PARTITIONS = 64

# A node's split and its left and right sums. A level's splits are serialized by class and node.
_SPLIT_DTYPE = np.dtype([("feature", "<u2"), ("cut", "u1"), ("sides", "<c16", 2)])


class TreeEnsemble(NamedTuple):
    """Complete binary trees in heap order, stored as arrays indexed by iteration, class and node.

    A cell goes right if its bin for ``feature`` exceeds ``cut``. Unsplit nodes send all cells left.
    """

    feature: np.ndarray
    cut: np.ndarray
    leaf_value: np.ndarray


@dataclass(frozen=True)
class BoostedTreesEstimator:
    """Estimator for gradient-boosted trees.

    Each iteration samples ``row_share`` of the rows, and each tree ``feature_share`` of the
    features. ``overlap`` pipelines iterations to reduce the number of passes by a factor of
    ``depth``, at the cost of exactness: each pass starts new trees and adds a level to all
    unfinished ones, so upper splits are chosen using stale gradients.
    """

    iterations: int = 200
    rate: float = 0.05
    depth: int = 6
    row_share: float = 1.0
    feature_share: float = 1.0
    overlap: bool = False

    name = "boosted"

    def fit(self, training: TrainingSet, seed: int) -> BoostedModel:
        cells = training.cells()
        spark = cells.rows.sparkSession
        cell_cols = [*cells.binning.columns, CLASS_CODE_COL]
        n_tasks = task_count(
            spark, cells.n_cells, LEAST_CELLS_PER_TASK, MAX_CELLS_PER_TASK
        )
        keyed_df = cells.rows.select(
            draw("cell", seed, *cell_cols).alias("key"), *cell_cols, ROW_COUNT
        )
        partitioned_df = keyed_df.repartition(n_tasks, "key").sortWithinPartitions(
            "key"
        )
        packed_df = partitioned_df.mapInArrow(
            partial(_pack_blocks, training.n_classes), "block binary"
        )
        # Use an RDD because a DataFrame cannot cache blocks of NumPy arrays between passes.
        blocks = packed_df.rdd.map(lambda row: pickle.loads(row.block))
        trees = self._grow(blocks, training.n_classes, len(training.inputs), seed)
        return BoostedModel(cells.binning.edges, trees)

    def _grow(
        self, blocks: RDD, n_classes: int, n_features: int, seed: int
    ) -> TreeEnsemble:
        """Train the trees by alternating histogram aggregation on executors and split selection."""
        shape = (self.iterations, n_classes)
        trees = TreeEnsemble(
            feature=np.zeros((*shape, 2**self.depth - 1), dtype=np.uint16),
            cut=np.zeros((*shape, 2**self.depth - 1), dtype=np.uint8),
            leaf_value=np.zeros((*shape, 2**self.depth)),
        )
        feature_order = (
            np.random.default_rng(seed).random((*shape, n_features)).argsort()
        )
        usable = feature_order < max(1, int(self.feature_share * n_features))
        if blocks.getNumPartitions() == 1 and not self.overlap:
            self._grow_by_stretch(blocks, trees, usable)
        else:
            self._grow_by_pass(blocks, trees, usable)
        return trees

    def _grow_by_stretch(
        self, blocks: RDD, trees: TreeEnsemble, usable: np.ndarray
    ) -> None:
        """Run one job per checkpoint interval, as a single partition needs no histogram merge."""
        update_margins, train_partition = map(
            _PrepickledFunction, (_update_margins, _train_single_partition)
        )
        blocks = _cache_and_checkpoint(blocks)
        for start in range(0, self.iterations, CHECKPOINT_INTERVAL):
            interval = range(self.iterations)[start : start + CHECKPOINT_INTERVAL]
            stale_blocks = blocks
            if start:
                finished = _slice_iterations(trees, start - CHECKPOINT_INTERVAL, start)
                blocks = _cache_and_checkpoint(
                    blocks.map(partial(update_margins, finished))
                )
            empty_trees = _slice_iterations(trees, start, interval.stop)
            feature_mask = usable[start : interval.stop]
            train = partial(
                train_partition,
                empty_trees,
                interval,
                feature_mask,
                self.depth,
                self.rate,
                self.row_share,
            )
            for i, splits in enumerate(blocks.mapPartitions(train).collect()):
                self._split(trees, start + i // self.depth, i % self.depth, splits)
            if start:
                stale_blocks.unpersist()
        blocks.unpersist()

    def _grow_by_pass(
        self, blocks: RDD, trees: TreeEnsemble, usable: np.ndarray
    ) -> None:
        """Run one job per pass, merging the histograms from all partitions."""
        update_margins, compute_gradients, sum_histograms, choose_splits = map(
            _PrepickledFunction,
            (
                _update_margins,
                _compute_gradients,
                _sum_partition_histograms,
                _choose_splits,
            ),
        )

        blocks = _cache_and_checkpoint(blocks)
        n_checkpointed = 0
        gradient_blocks = blocks.context.emptyRDD()
        growing = range(0)
        for levels in self._passes():
            stale_rdds = []
            if list(levels) != list(growing):
                growing = range(min(levels), max(levels) + 1)
                if growing.start - n_checkpointed == CHECKPOINT_INTERVAL:
                    stale_rdds.append(blocks)
                    finished = _slice_iterations(trees, n_checkpointed, growing.start)
                    blocks = _cache_and_checkpoint(
                        blocks.map(partial(update_margins, finished))
                    )
                    n_checkpointed = growing.start
                stale_rdds.append(gradient_blocks)
                finished = _slice_iterations(trees, n_checkpointed, growing.start)
                gradient_blocks = blocks.map(
                    partial(compute_gradients, finished, growing, self.row_share)
                )
                gradient_blocks.persist(StorageLevel.MEMORY_AND_DISK)
            histogram_fn = partial(
                sum_histograms,
                _slice_iterations(trees, growing.start, growing.stop),
                levels,
            )
            histogram_rdd = gradient_blocks.mapPartitionsWithIndex(histogram_fn)
            split_fn = partial(
                choose_splits, levels, usable[growing.start : growing.stop]
            )
            best_splits = _reduce_and_choose_splits(histogram_rdd, split_fn)
            for rdd in stale_rdds:
                rdd.unpersist()
            for (iteration, level), splits in zip(levels.items(), best_splits):
                self._split(trees, iteration, level, splits)
        gradient_blocks.unpersist()
        blocks.unpersist()

    def _passes(self) -> Iterator[dict[int, int]]:
        """Yield, for each pass, a mapping from unfinished iteration to the tree level to split."""
        stride = 1 if self.overlap else self.depth
        for step in range(stride * (self.iterations - 1) + self.depth):
            first, last = max(0, (step - self.depth) // stride + 1), step // stride
            yield {
                i: step - stride * i
                for i in range(first, min(last + 1, self.iterations))
            }

    def _split(
        self, trees: TreeEnsemble, iteration: int, level: int, splits: bytes
    ) -> None:
        _apply_splits(
            _slice_iterations(trees, iteration, iteration + 1), level, splits, self.rate
        )


@dataclass(frozen=True)
class BoostedModel:
    """Fitted trees and the bin ``edges`` of each input. Model size is independent of data size."""

    edges: Sequence[Sequence[float]]
    trees: TreeEnsemble

    name = "boosted"

    def add_probabilities(
        self, rows: DataFrame, inputs: Sequence[str], output: str
    ) -> DataFrame:
        """Add an ``output`` column of class probabilities for the standardised ``inputs``."""
        edges, trees = self.edges, tuple(self.trees)

        @F.arrow_udf("array<double>")
        def predict_probabilities(*values: pa.Array) -> pa.Array:
            bins = [
                np.searchsorted(cuts, x, side="right") for cuts, x in zip(edges, values)
            ]
            probs = _softmax(
                _predict_margins(trees, _make_router(np.array(bins, dtype=np.uint8)))
            ).T
            offsets = np.arange(len(probs) + 1, dtype=np.int32) * probs.shape[1]
            return pa.ListArray.from_arrays(offsets, probs.ravel())

        return rows.withColumn(output, predict_probabilities(*inputs))

    def save(self, spark: SparkSession, folder: str) -> None:
        arrays = {name: array.tolist() for name, array in self.trees._asdict().items()}
        storage.write_json(
            spark, f"{folder}/trees.json", {"edges": self.edges, **arrays}, None
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> BoostedModel:
        saved = storage.read_json(spark, f"{folder}/trees.json", "saved boosted trees")
        return cls(
            saved["edges"],
            TreeEnsemble(*(np.array(saved[name]) for name in TreeEnsemble._fields)),
        )


# Tasks receive plain tuples of arrays, which serialize without class definitions. A block holds
# cell keys, bins (feature, cell), classes, row counts and margins (class, cell). A gradient block
# holds bins, classes, sampled row counts (growing iteration, cell) and probabilities (class, cell).
_TreeArrays = tuple[np.ndarray, np.ndarray, np.ndarray]
_Block = tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]
_GradientBlock = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
_Router = Callable[[np.ndarray, np.ndarray, int], np.ndarray]


class _PrepickledFunction:
    """Wrapper that pickles a function once, so that it is not serialized again for every job."""

    def __init__(self, function: Callable):
        self._function = function
        self._pickled = cloudpickle.dumps(function)

    def __call__(self, *args):
        return self._function(*args)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)


def _slice_iterations(trees: TreeEnsemble, start: int, stop: int) -> _TreeArrays:
    return tuple(array[start:stop] for array in trees)


def _apply_splits(growing: _TreeArrays, level: int, splits: bytes, rate: float) -> None:
    """Write one level's splits to an iteration's trees, and set leaf values at the last level."""
    (feature,), (cut,), (leaf_value,) = growing
    nodes = _level_nodes(level)
    node_splits = np.frombuffer(splits, _SPLIT_DTYPE).reshape(len(feature), -1)
    feature[:, nodes], cut[:, nodes] = node_splits["feature"], node_splits["cut"]
    if nodes.stop == feature.shape[1]:
        sums = node_splits["sides"].reshape(leaf_value.shape)
        newton_step = -sums.real / (sums.imag + L2_REGULARIZATION)
        leaf_value[:] = rate * newton_step


def _cache_and_checkpoint(blocks: RDD) -> RDD:
    """Cache blocks for speed and checkpoint them for recovery after executor loss."""
    blocks.persist(StorageLevel.MEMORY_AND_DISK).checkpoint()
    return blocks


def _pack_blocks(
    n_classes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    cells = pa.Table.from_batches(batches) if (batches := list(batches)) else []
    for start in range(0, len(cells), CELLS_PER_BLOCK):
        keys, *bins, classes, counts = map(
            np.asarray, cells.slice(start, CELLS_PER_BLOCK).columns
        )
        margins = np.zeros((n_classes, len(keys)))
        block = (
            keys,
            np.array(bins, dtype=np.uint8),
            _downcast(classes),
            _downcast(counts),
            margins,
        )
        yield pa.record_batch({"block": [pickle.dumps(block)]})


def _downcast(integers: np.ndarray) -> np.ndarray:
    return integers.astype(np.min_scalar_type(int(integers.max())))


def _update_margins(finished: _TreeArrays, block: _Block) -> _Block:
    keys, bins, classes, counts, margins = block
    return (
        keys,
        bins,
        classes,
        counts,
        margins + _predict_margins(finished, _make_router(bins)),
    )


def drawn_counts(
    keys: np.ndarray, counts: np.ndarray, share: float, iteration: int
) -> np.ndarray:
    """Return each cell's sampled row count for an iteration, seeded only by the cell's key."""

    def uniform(cells: np.ndarray, draw_index: np.ndarray | int) -> np.ndarray:
        # The output function of the SplitMix64 generator.
        state = (keys[cells] + (iteration * MAX_INDIVIDUAL_DRAWS + draw_index)).view(
            np.uint64
        )
        for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            state = (state ^ (state >> np.uint64(shift))) * np.uint64(multiplier)
        return (state >> np.uint64(11)) / 2**53

    n_draws = np.where(counts <= MAX_INDIVIDUAL_DRAWS, counts, 0)
    cells = np.repeat(np.arange(len(keys)), n_draws)
    large_cells = np.flatnonzero(n_draws == 0)
    row_offsets = np.arange(len(cells)) - (n_draws.cumsum() - n_draws)[cells]
    sampled_counts = np.bincount(
        cells[uniform(cells, row_offsets) < share], minlength=len(keys)
    )
    normal = np.sqrt(-2 * np.log1p(-uniform(large_cells, 0))) * np.cos(
        2 * np.pi * uniform(large_cells, 1)
    )
    mean = counts[large_cells] * share
    sampled_counts[large_cells] = np.rint(
        mean + normal * np.sqrt(mean * (1 - share))
    ).clip(0, counts[large_cells])
    return sampled_counts


def _compute_gradients(
    finished: _TreeArrays, growing: range, row_share: float, block: _Block
) -> _GradientBlock:
    """Precompute the sampled counts and probabilities shared by all levels of the growing trees."""
    keys, bins, classes, counts, margins = _update_margins(finished, block)
    sampled_counts = [
        (
            drawn_counts(keys, counts.astype(np.int64), row_share, iteration)
            if row_share < 1
            else counts
        )
        for iteration in growing
    ]
    return bins, classes, _downcast(np.array(sampled_counts)), _softmax(margins)


def _train_single_partition(
    trees: _TreeArrays,
    stretch: range,
    usable: np.ndarray,
    depth: int,
    rate: float,
    row_share: float,
    blocks: Iterator[_Block],
) -> Iterator[bytes]:
    """Yield each pass's splits for the iterations in ``stretch``. Blocks must cover all cells."""
    tune_malloc_threshold()
    trees, blocks = tuple(map(np.copy, trees)), list(blocks)
    for i, iteration in enumerate(stretch):
        finished, growing = _slice_iterations(trees, 0, i), _slice_iterations(
            trees, i, i + 1
        )
        gradient_blocks = [
            _compute_gradients(finished, stretch[i : i + 1], row_share, block)
            for block in blocks
        ]
        for level in range(depth):
            histograms = sum(
                _build_histograms(growing, {iteration: level}, block)
                for block in gradient_blocks
            )
            splits = _find_best_splits(histograms, usable[i])
            _apply_splits(growing, level, splits, rate)
            yield splits


def _sum_partition_histograms(
    growing: _TreeArrays,
    levels: dict[int, int],
    partition: int,
    blocks: Iterator[_GradientBlock],
) -> list[tuple[int, np.ndarray]]:
    tune_malloc_threshold()
    freeze_loaded_objects()
    return [
        (partition, sum(_build_histograms(growing, levels, block) for block in blocks))
    ]


def _build_histograms(
    growing: _TreeArrays, levels: dict[int, int], block: _GradientBlock
) -> np.ndarray:
    """Sum gradients (real part) and hessians (imaginary part) by class, node, feature and bin.

    Each growing iteration is at a different level, so their nodes share one array, which contains
    only those levels.
    """
    bins, classes, sampled_counts, probs = block
    route = _make_router(bins)
    n_nodes = _level_slots(max(levels.values()), levels).stop
    grad_hess = np.empty(len(classes), dtype=complex)
    histograms = np.zeros((len(probs), len(bins), n_nodes * N_BINS), dtype=complex)
    for level, counts, feature, cut, _ in zip(
        levels.values(), sampled_counts.astype(float), *growing
    ):
        for code, position in enumerate(route(feature, cut, level)):
            grad_hess.real = (probs[code] - (classes == code)) * counts
            # Twice the softmax hessian's diagonal bounds the full matrix, so steps don't overshoot.
            grad_hess.imag = 2 * probs[code] * (1 - probs[code]) * counts
            node_offset = (
                position.astype(np.int64) + _level_slots(level, levels).start
            ) * N_BINS
            for feature_histogram, feature_bins in zip(histograms[code], bins):
                np.add.at(feature_histogram, node_offset + feature_bins, grad_hess)
    return histograms.reshape(len(probs), len(bins), n_nodes, N_BINS).transpose(
        0, 2, 1, 3
    )


def _reduce_and_choose_splits(
    histogram_rdd: RDD, split_fn: Callable[[np.ndarray], list[bytes]]
) -> list[bytes]:
    """Tree-reduce the histograms keyed by partition and apply ``split_fn``, all on executors."""
    n_partitions = histogram_rdd.getNumPartitions()
    fan_in = DIRECT_REDUCE_PARTITIONS

    def sum_in_key_order(
        partition: int, pairs: Iterator[tuple[int, np.ndarray]]
    ) -> list[tuple]:
        return [(partition, sum(histogram for _, histogram in sorted(pairs)))]

    while n_partitions > 1:
        n_partitions = math.ceil(n_partitions / fan_in)
        histogram_rdd = histogram_rdd.partitionBy(
            n_partitions, int
        ).mapPartitionsWithIndex(sum_in_key_order)
    return histogram_rdd.map(lambda pair: split_fn(pair[1])).collect()[0]


def _choose_splits(
    levels: dict[int, int], usable: np.ndarray, histograms: np.ndarray
) -> list[bytes]:
    return [
        _find_best_splits(histograms[:, _level_slots(level, levels)], feature_mask)
        for level, feature_mask in zip(levels.values(), usable)
    ]


def _find_best_splits(histograms: np.ndarray, usable: np.ndarray) -> bytes:
    """Return the best feature, cut and left and right sums for each class and node of a level."""
    left = histograms.cumsum(axis=-1)
    total = left[..., -1:]
    right = total - left
    gain = _structure_score(left) + _structure_score(right) - _structure_score(total)
    meets_min_hessian = np.minimum(left.imag, right.imag) >= MIN_CHILD_HESSIAN
    gain = np.where(meets_min_hessian & usable[:, None, :, None], gain, 0)
    # A cut after the last bin is a no-op split, selected when no other reaches the minimum gain.
    gain[..., 0, -1] = MIN_SPLIT_GAIN
    feature, cut = np.divmod(gain.reshape(*gain.shape[:2], -1).argmax(axis=-1), N_BINS)
    best_index = (*np.indices(feature.shape), feature, cut)
    splits = np.empty(feature.shape, dtype=_SPLIT_DTYPE)
    splits["feature"], splits["cut"] = feature, cut
    splits["sides"] = np.stack([left[best_index], right[best_index]], axis=-1)
    return splits.tobytes()


def _make_router(bins: np.ndarray) -> _Router:
    """Return a function that routes cells through one iteration's trees down to a given level.

    The function returns node positions within that level, indexed by class and cell. Node
    membership is stored as bitmaps, so a split costs one operation per eight cells.
    """
    n_cells = bins.shape[1]

    @cache
    def get_split_mask(feature: int, cut: int) -> np.ndarray:
        return np.packbits(bins[feature] > cut)

    def route(feature: np.ndarray, cut: np.ndarray, level: int) -> np.ndarray:
        position = np.zeros((len(feature), n_cells), dtype=np.uint16)
        node_masks = np.full(
            (len(feature), 1, math.ceil(n_cells / 8)), 0xFF, dtype=np.uint8
        )
        for nodes in map(_level_nodes, range(level)):
            split_masks = map(
                get_split_mask,
                feature[:, nodes].ravel().tolist(),
                cut[:, nodes].ravel().tolist(),
            )
            right = node_masks & np.concatenate(list(split_masks)).reshape(
                node_masks.shape
            )
            went_right = np.unpackbits(
                np.bitwise_or.reduce(right, axis=1), axis=1, count=n_cells
            )
            position = 2 * position + went_right
            node_masks = node_masks.repeat(2, axis=1)
            node_masks[:, 0::2] ^= right
            node_masks[:, 1::2] = right
        return position

    return route


def _predict_margins(trees: _TreeArrays, route: _Router) -> np.ndarray | float:
    """Return the sum of the predicted leaf values for each class and cell."""
    _, n_classes, n_leaves = trees[2].shape
    leaf_offset = np.arange(n_classes)[:, None] * n_leaves
    depth = n_leaves.bit_length() - 1
    return sum(
        leaf_value.take(leaf_offset + route(feature, cut, depth))
        for feature, cut, leaf_value in zip(*trees)
    )


def _level_nodes(level: int) -> slice:
    return slice(2**level - 1, 2 ** (level + 1) - 1)


def _level_slots(level: int, levels: dict[int, int]) -> slice:
    """Return the slice for one level's nodes in the histograms of a pass over ``levels``."""
    first = 2**level - 2 ** min(levels.values())
    return slice(first, first + 2**level)


def _structure_score(sums: np.ndarray) -> np.ndarray:
    return sums.real**2 / (sums.imag + L2_REGULARIZATION)


def _softmax(margins: np.ndarray) -> np.ndarray:
    exp_margins = np.exp(margins - margins.max(axis=0))
    return exp_margins / exp_margins.sum(axis=0)
