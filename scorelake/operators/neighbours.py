"""Distributed nearest neighbour search within each class, without an all-pairs comparison.

1. Samples with identical features are deduplicated into one point, so they add no search cost.
2. A k-d tree built on a random sample partitions each class into cells of roughly equal size.
3. Each point finds a nearby point in its home cell, giving an upper bound on the nearest distance.
4. The point is queried in its home cell and routed to any other cell within that bound (rare).
5. Only points that were routed to other cells or have ties are shuffled again to pick a neighbour.

Sampling only determines the cell boundaries and does not affect the results.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorelake.domain import SEED
from scorelake.functions.draws import seeded_uniform
from scorelake.operators.columns import column
from scorelake.operators.joins import lookup_join
from scorelake.operators.kdtree import KdTree
from scorelake.operators.ranking import get_top_n_per_group
from scorelake.runtime import materialize, task_count

TIE_TOLERANCE = 1e-9

LEAST_TASK_POINTS = 2_000
MOST_TASK_POINTS = 1_600_000
# Cells are hash partitioned, which only balances the load if each task gets several of them.
CELLS_PER_TASK = 8
# These two cap the size of the sample and broadcast trees. Above 13 billion points, cells grow.
MAX_CELLS = 65_536
SAMPLE_PER_CELL = 32

_BLOCK_POINTS = 128
_QUERIES_PER_STEP = 4_096

# Each label's tree as plain arrays, since a broadcast cannot ship the KdTree class definition.
_TreesByClass = Mapping[str, tuple[np.ndarray, ...]]


def find_nearest(
    rows: DataFrame, key: str, label: str, features: Sequence[str], slack: float = 1.0
) -> DataFrame:
    """Return each row's key, label and features with its nearest neighbour of the same label.

    The neighbour is returned as ``neighbour_id``, ``distance`` (Euclidean) and the array
    ``neighbour_features``, all null if the row is the only one in its class. Ties are broken by
    lowest key. ``key`` must be a unique bigint, and the input columns must not contain nulls.

    With ``slack`` above 1 the search is approximate: cells and blocks that could only improve the
    distance by less than that factor are pruned, so every distance is at most ``slack`` times
    the true minimum.
    """
    coord_cols = [f"x{i}" for i in range(len(features))]
    point_cols = ["label", *coord_cols]
    samples_df = rows.select(key, label, *map(column, features)).toDF("id", *point_cols)
    # Unlike a groupBy on double columns, a second window reuses the first window's shuffle.
    points_df = materialize(
        get_top_n_per_group(samples_df, point_cols, [F.col("id")], 2)
        .withColumn(
            "twin", F.lead("id").over(Window.partitionBy(*point_cols).orderBy("id"))
        )
        .where(F.col("rank") == 1)
        .withColumns(
            {name: F.col(name) + 0.0 for name in coord_cols}
        )  # Normalize -0.0 to 0.0
        .select(*point_cols, F.coalesce("id", "twin").alias("id"), "twin")
    )
    nearest_df = _find_nearest_other_point(points_df, coord_cols, slack)

    # Among duplicates, the first sample is matched to the second ("twin"), the rest to the first.
    duplicated_points_df = (
        nearest_df.where(F.col("twin").isNotNull())
        .drop("twin")
        .withColumnRenamed("id", "twin")
    )
    duplicates_df = lookup_join(samples_df, duplicated_points_df, point_cols).where(
        F.col("id") != F.col("twin")
    )
    is_duplicate_nearest = F.col("twin") <= F.coalesce("other_id", "twin")
    other_features = F.when(
        F.col("other_id").isNotNull(),
        F.array(*(f"other_{name}" for name in coord_cols)),
    )
    return nearest_df.unionByName(duplicates_df).select(
        *(
            F.col(old).alias(new)
            for old, new in zip(["id", *point_cols], [key, label, *features])
        ),
        F.least("twin", "other_id").alias("neighbour_id"),
        "distance",
        F.when(is_duplicate_nearest, F.array(*coord_cols))
        .otherwise(other_features)
        .alias("neighbour_features"),
    )


def find_k_nearest(
    rows: DataFrame, key: str, label: str, features: Sequence[str], k: int
) -> DataFrame:
    """Return each row's key, label and features with its ``k`` nearest same-label neighbours.

    ``neighbours`` is an array of (``distance``, ``id``, ``features``) structs, sorted by distance
    and then by key. In a class with ``k`` rows or fewer, each row gets all the other rows.
    """
    if not 1 <= k < SAMPLE_PER_CELL:
        raise ValueError(f"k must lie between 1 and {SAMPLE_PER_CELL - 1}")
    coord_cols = [f"x{i}" for i in range(len(features))]
    point_cols = ["label", *coord_cols]
    samples_df = rows.select(key, label, *map(column, features)).toDF("id", *point_cols)
    # Search only the first k + 1 samples per point; later duplicates reuse the last one's result.
    first_samples_df = get_top_n_per_group(
        samples_df, point_cols, [F.col("id")], k + 1, "copy_no"
    )
    points_df = materialize(
        first_samples_df.withColumn("twin", F.lit(None).cast("bigint"))
    )
    order_by = [F.asc_nulls_last("distance"), F.col("other_id")]
    other_features = F.array(*(f"other_{name}" for name in coord_cols)).alias(
        "features"
    )
    neighbour = F.struct("distance", F.col("other_id").alias("id"), other_features)
    neighbours = F.collect_list(F.when(F.col("other_id").isNotNull(), neighbour))
    nearest_df = materialize(
        get_top_n_per_group(
            _find_candidates(points_df, coord_cols, 1.0, k), ["id"], order_by, k
        )
        .groupBy("id", *point_cols, "copy_no")
        .agg(F.sort_array(neighbours).alias("neighbours"))
    )
    last_searched_df = nearest_df.where(F.col("copy_no") > k).withColumnRenamed(
        "id", "last_id"
    )
    duplicates_df = (
        samples_df.join(last_searched_df, point_cols)
        .where("id > last_id")
        .drop("last_id")
    )
    result_df = nearest_df.unionByName(duplicates_df).drop("copy_no")
    return result_df.toDF(key, label, *features, "neighbours")


def _find_candidates(
    points_df: DataFrame, coord_cols: list[str], slack: float, k: int
) -> DataFrame:
    """Pair each point with the candidates for its ``k`` nearest neighbours.

    ``is_settled`` flags a row that is known to be the only one for its point.
    """
    spark = points_df.sparkSession
    n_points = points_df.count()
    n_tasks = min(
        task_count(spark, n_points, LEAST_TASK_POINTS, MOST_TASK_POINTS), MAX_CELLS
    )
    n_cells = min(CELLS_PER_TASK * n_tasks, MAX_CELLS) if n_tasks > 1 else 1
    trees = spark.sparkContext.broadcast(
        _build_kd_trees(points_df, coord_cols, n_points, n_cells)
    )

    @F.arrow_udf("bigint")
    def assign_home_cell(labels: pa.Array, *coordinates: pa.Array) -> pa.Array:
        return pa.array(
            _assign_home_cells(trees.value, labels, np.column_stack(coordinates))
        )

    def route_queries(cell: pa.Table) -> pa.Table:
        return _route_to_nearby_cells(
            cell, _get_class_tree(trees.value, cell["label"][0]), coord_cols, slack, k
        )

    def search(cell: pa.Table) -> pa.Table:
        return _search_cell(
            cell, _get_class_tree(trees.value, cell["label"][0]), coord_cols, slack, k
        )

    point_schema = ", ".join(
        f"{name} {data_type}" for name, data_type in points_df.dtypes
    )
    other_schema = ", ".join(
        ["other_id bigint", *(f"other_{name} double" for name in coord_cols)]
    )
    pair_schema = f"{point_schema}, distance double, {other_schema}, is_settled boolean"
    assigned_df = points_df.withColumn("cell", assign_home_cell("label", *coord_cols))
    local_points_df = assigned_df.repartition(n_tasks, "label", "cell")
    remote_queries_df = (
        local_points_df.groupBy("label", "cell")
        .applyInArrow(route_queries, f"{point_schema}, cell bigint, bound double")
        .repartition(n_tasks, "label", "cell")
    )
    # Both sides are co-partitioned, so the union reuses the local points' shuffle and adds none.
    return (
        local_points_df.unionByName(remote_queries_df, allowMissingColumns=True)
        .groupBy("label", "cell")
        .applyInArrow(search, pair_schema)
    )


def _find_nearest_other_point(
    points_df: DataFrame, coord_cols: list[str], slack: float
) -> DataFrame:
    """Add the minimum ``distance`` and the lowest-id other point at that distance, if any.

    The result is materialized, so reusing it does not rerun the search.
    """
    candidates_df = materialize(_find_candidates(points_df, coord_cols, slack, 1))
    order_by = [F.asc_nulls_last("other_id")]
    # Use the same ordering as the ranking below so that both windows share one sort.
    point_window = Window.partitionBy(*points_df.columns).orderBy(*order_by)
    unbounded_window = point_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    closest_df = (
        candidates_df.where(~F.col("is_settled"))
        .withColumn("least", F.min("distance").over(unbounded_window))
        .where(
            F.col("least").isNull()
            | (F.col("distance") <= F.col("least") + TIE_TOLERANCE)
        )
        .withColumn("distance", F.col("least"))
    )
    resolved_df = materialize(
        get_top_n_per_group(closest_df, points_df.columns, order_by, 1).drop(
            "least", "rank"
        )
    )
    return candidates_df.where("is_settled").unionByName(resolved_df).drop("is_settled")


def _build_kd_trees(
    points_df: DataFrame, coord_cols: list[str], n_points: int, n_cells: int
) -> _TreesByClass:
    """Build a k-d tree per class. A class absent from the sample gets no tree and is one cell."""
    if n_cells == 1:
        return {}
    sample_fraction = SAMPLE_PER_CELL * n_cells / n_points
    sample = points_df.where(
        seeded_uniform("cell borders", SEED, "id") < sample_fraction
    ).toArrow()
    coordinates = _extract_coordinates(sample, coord_cols)
    return {
        label: tuple(KdTree.grow(coordinates[indices], SAMPLE_PER_CELL))
        for label, indices in _iter_group_indices(sample["label"].to_numpy())
    }


def _get_class_tree(trees: _TreesByClass, label: pa.Scalar) -> KdTree | None:
    arrays = trees.get(label.as_py())
    return KdTree(*arrays) if arrays else None


def _assign_home_cells(
    trees: _TreesByClass, labels: pa.Array, points: np.ndarray
) -> np.ndarray:
    cell_ids = np.zeros(len(points), dtype=np.int64)
    encoded_labels = labels.dictionary_encode()
    for code, indices in _iter_group_indices(encoded_labels.indices.to_numpy()):
        if tree := _get_class_tree(trees, encoded_labels.dictionary[code]):
            cell_ids[indices] = tree.cell_of(points[indices])
    return cell_ids


def _route_to_nearby_cells(
    cell: pa.Table, tree: KdTree | None, coord_cols: list[str], slack: float, k: int
) -> pa.Table:
    """Replicate each local point, with its ``bound``, to every other cell within that bound."""
    local_points = _with_distance_bound(
        cell,
        KdTree.grow(_extract_coordinates(cell, coord_cols), _BLOCK_POINTS),
        coord_cols,
        k,
    )
    routed_idx, target_cells = _find_cells_within_bound(
        local_points, tree, coord_cols, slack
    )
    return _with_arrow_columns(local_points.take(routed_idx), cell=target_cells)


def _with_distance_bound(
    local_points: pa.Table, block_tree: KdTree, coord_cols: list[str], k: int
) -> pa.Table:
    """Add an upper ``bound`` on each point's k-th neighbour distance, computed within its block."""
    coords = _extract_coordinates(local_points, coord_cols)
    bound = np.empty(len(coords))
    for _, indices in _iter_group_indices(block_tree.cell_of(coords)):
        distances = _pairwise_distances(coords[indices], coords[indices])
        np.fill_diagonal(distances, np.inf)
        bound[indices] = (
            np.partition(distances, k - 1)[:, k - 1] if len(indices) > k else np.inf
        )
    bound[local_points["twin"].is_valid().to_numpy()] = 0
    return _with_arrow_columns(local_points, bound=bound)


def _find_cells_within_bound(
    local_points: pa.Table, tree: KdTree | None, coord_cols: list[str], slack: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of point indices and the other cells within each point's bound."""
    home_cell = local_points["cell"][0].as_py()
    coords = _extract_coordinates(local_points, coord_cols)
    radii = local_points["bound"].to_numpy() / slack + TIE_TOLERANCE
    overlaps = (
        list(tree.cells_within(coords, radii))
        if tree
        else [(home_cell, np.arange(len(coords)))]
    )
    point_idx = np.concatenate([indices for _, indices in overlaps])
    target_cells = np.concatenate(
        [np.full(len(indices), cell_id) for cell_id, indices in overlaps]
    )
    return point_idx[target_cells != home_cell], target_cells[target_cells != home_cell]


def _search_cell(
    cell: pa.Table, tree: KdTree | None, coord_cols: list[str], slack: float, k: int
) -> pa.Table:
    """Pair a cell's local points and remote queries with their candidate neighbours in the cell.

    Only remote queries (points routed from other cells) arrive with a ``bound``. A local point
    gets an unmatched row if it has a duplicate (at distance 0) or has no candidates in this cell,
    so that it always appears in the result.
    """
    local_points = cell.filter(cell["bound"].is_null()).sort_by("id")
    block_tree = KdTree.grow(
        _extract_coordinates(local_points, coord_cols), _BLOCK_POINTS
    )
    local_points = _with_distance_bound(local_points, block_tree, coord_cols, k)
    remote_queries = cell.filter(cell["bound"].is_valid())
    queries = pa.concat_tables(
        [local_points, remote_queries], promote_options="default"
    )
    pairs = zip(
        *_iter_candidate_pairs(queries, local_points, block_tree, coord_cols, slack, k),
        strict=True,
    )
    query_idx, candidate_idx, distances = map(np.concatenate, pairs)
    if k == 1:
        min_distances = np.full(len(queries), np.inf)
        np.minimum.at(min_distances, query_idx, distances)
        is_nearest = distances <= min_distances[query_idx] + TIE_TOLERANCE
        query_idx = query_idx[is_nearest]
        candidate_idx = candidate_idx[is_nearest]
        distances = distances[is_nearest]

    n_candidates = np.bincount(query_idx, minlength=len(queries))
    is_local = np.arange(len(queries)) < len(local_points)
    has_duplicate = queries["twin"].is_valid().to_numpy()
    is_unmatched = is_local & (has_duplicate | (n_candidates == 0))
    is_settled = is_local & (n_candidates + is_unmatched == 1)
    routed_idx, _ = _find_cells_within_bound(local_points, tree, coord_cols, slack)
    is_settled[routed_idx] = False

    flagged_queries = _with_arrow_columns(
        queries.drop_columns(["cell", "bound"]), is_settled=is_settled
    )
    candidates = local_points.take(candidate_idx)
    matched = _with_arrow_columns(
        flagged_queries.take(query_idx),
        distance=distances,
        **{f"other_{name}": candidates[name] for name in ("id", *coord_cols)},
    )
    duplicate_distances = pa.array(
        np.zeros(is_unmatched.sum()), mask=~has_duplicate[is_unmatched]
    )
    unmatched = _with_arrow_columns(
        flagged_queries.filter(is_unmatched), distance=duplicate_distances
    )
    return pa.concat_tables([matched, unmatched], promote_options="default")


def _iter_candidate_pairs(
    cell: pa.Table,
    local_points: pa.Table,
    tree: KdTree,
    coord_cols: list[str],
    slack: float,
    k: int,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of (query indices, local point indices, distances), block by block."""
    query_coords = _extract_coordinates(cell, coord_cols)
    local_coords = _extract_coordinates(local_points, coord_cols)
    query_ids = cell["id"].to_numpy()
    local_ids = local_points["id"].to_numpy()
    bound = cell["bound"].to_numpy()
    indices_by_block = dict(_iter_group_indices(tree.cell_of(local_coords)))
    for block_id, query_idx in tree.cells_within(
        query_coords, bound / slack + TIE_TOLERANCE
    ):
        block_idx = indices_by_block[block_id]
        for batch_idx in np.array_split(
            query_idx, math.ceil(len(query_idx) / _QUERIES_PER_STEP)
        ):
            distances = _pairwise_distances(
                query_coords[batch_idx], local_coords[block_idx]
            )
            distances[query_ids[batch_idx, None] == local_ids[block_idx]] = np.inf
            within_bound = np.isfinite(distances) & (
                distances <= bound[batch_idx, None] + TIE_TOLERANCE
            )
            batch_pos, block_pos = np.nonzero(
                within_bound & _top_k_candidate_mask(distances, k)
            )
            yield batch_idx[batch_pos], block_idx[block_pos], distances[
                batch_pos, block_pos
            ]


def _top_k_candidate_mask(distances: np.ndarray, k: int) -> np.ndarray:
    """Flag the points of a block, sorted by key, that could be among each query's ``k`` nearest."""
    if k > 1:
        return distances.argsort(kind="stable").argsort() < k
    # For k = 1, keep ties within tolerance, but only if strictly closer than all preceding points.
    running_min = np.minimum.accumulate(distances, axis=1)
    is_candidate = distances <= running_min[:, -1:] + TIE_TOLERANCE
    is_candidate[:, 1:] &= distances[:, 1:] < running_min[:, :-1]
    return is_candidate


def _pairwise_distances(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    return np.sqrt(
        sum(np.subtract.outer(q, p) ** 2 for q, p in zip(queries.T, points.T))
    )


def _extract_coordinates(table: pa.Table, coord_cols: list[str]) -> np.ndarray:
    return np.column_stack([table[name].to_numpy() for name in coord_cols])


def _iter_group_indices(keys: np.ndarray) -> Iterator[tuple[object, np.ndarray]]:
    """Iterate over each distinct key and its row indices, in ascending order."""
    sort_idx = np.argsort(keys, kind="stable")
    unique_keys, group_starts = np.unique(keys[sort_idx], return_index=True)
    return zip(unique_keys.tolist(), np.split(sort_idx, group_starts[1:]))


def _with_arrow_columns(table: pa.Table, **columns: object) -> pa.Table:
    return pa.table({**dict(zip(table.column_names, table.columns)), **columns})
