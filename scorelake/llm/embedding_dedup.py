"""Near-duplicate detection for embeddings using Euclidean p-stable LSH (Datar et al., 2004).

For unit vectors, high cosine similarity means small Euclidean distance. Each hash table quantises
a few Gaussian projections of the normalised vectors, so similar vectors tend to collide in at least
one table. Exact cosine similarity is then computed within each bucket. A pair is counted only in
the first table where it collides, and each bucket emits link counts and a spanning forest instead
of all matching pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorelake.llm import arrays
from scorelake.llm.components import connected_components, local_connected_components
from scorelake.llm.frames import enrich_rows, materialize
from scorelake.operators.columns import column
from scorelake.runtime import shuffle_width

# Quantisation bucket width, as a multiple of the maximum distance between matching vectors.
BUCKET_WIDTH_IN_RADII = 4
# Projections are added until the expected number of false positives per bucket is at most this.
FALSE_CANDIDATES_PER_BUCKET = 256
MIN_PROJECTIONS = 4
SLICE_ROWS = 512
_POINT_KEY = ("vec_id", "digest")
_MATCH_SCHEMA = "vec_id long, digest long, n_links long, root long"


@dataclass(frozen=True)
class LshTables:
    """``n_tables`` LSH tables, each using ``n_projections`` projections quantised by ``width``."""

    n_tables: int
    n_projections: int
    width: float
    seed: int = 0

    @classmethod
    def tuned(
        cls, n_vectors: int, threshold: float, recall: float, seed: int = 0
    ) -> LshTables:
        """Choose parameters that achieve ``recall`` for pairs exactly at ``threshold``.

        This holds for any dataset size. Recall is higher for more similar pairs.
        """
        if not (0 < threshold < 1 and 0 < recall < 1):
            raise ValueError("threshold and recall must lie between 0 and 1")
        width = BUCKET_WIDTH_IN_RADII * math.sqrt(2 - 2 * threshold)
        false_positive_prob = _collision_probability(width / math.sqrt(2))
        required_projections = math.log(
            FALSE_CANDIDATES_PER_BUCKET / max(n_vectors, 1), false_positive_prob
        )
        n_projections = max(MIN_PROJECTIONS, math.ceil(required_projections))
        miss_prob = 1 - _collision_probability(BUCKET_WIDTH_IN_RADII) ** n_projections
        return cls(
            math.ceil(math.log(1 - recall, miss_prob)), n_projections, width, seed
        )

    def functions(self, dimension: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the projection matrix and offsets, in units of the bucket width."""
        rng = np.random.default_rng([self.seed, dimension])
        n_hashes = self.n_tables * self.n_projections
        return rng.standard_normal((dimension, n_hashes)) / self.width, rng.random(
            n_hashes
        )

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the bucket id of each unit vector in each table."""
        projections, offsets = self.functions(unit_vectors.shape[1])
        bins = np.floor(unit_vectors @ projections + offsets).astype(np.int64)
        salts = (unit_vectors.shape[1] << 40) + (np.arange(len(offsets)) << 20)
        hashed = arrays.mix64((bins + salts).view(np.uint64)).view(np.int64)
        return hashed.reshape(len(unit_vectors), self.n_tables, self.n_projections).sum(
            axis=2
        )


def find_near_duplicate_vectors(
    df: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.995,
    vector_col: str = "embedding",
    id_col: str = "vec_id",
    seed: int = 0,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    ``kept`` is true for the smallest id in each component. Two rows match if their cosine
    similarity, in double precision, is at least ``threshold``. Exact duplicates are always found;
    other matches are found with probability at least ``recall``.

    Vectors that are null, empty or all zeros, or that contain null or non-finite values, never
    match, and neither do vectors of different dimensions. Rows with a null id never match and are
    kept. Rows with the same id are counted separately but belong to one component. Empty input
    produces empty output, and other columns are ignored.
    """
    vectors = df.select(column(id_col).cast("long"), column(vector_col)).toDF(
        "vec_id", "vector"
    )
    is_valid = F.col("vec_id").isNotNull() & _is_finite_nonzero(F.col("vector"))
    vectors = vectors.withColumn("vector", F.when(is_valid, F.col("vector")))
    points = (
        vectors.where(F.col("vector").isNotNull())
        .groupBy("vector")
        .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("n_copies"))
    )
    points = materialize(points.withColumn("digest", F.xxhash64("vector")), "points")
    tables = LshTables.tuned(points.count(), threshold, recall, seed)

    def find_matches(tile: pa.Table) -> pa.Table:
        return _find_tile_links(tile, tables, threshold)

    tiles = _group_into_tiles(points, tables, slice_rows)
    matches = materialize(
        tiles.applyInArrow(find_matches, _MATCH_SCHEMA), "vector-links"
    )

    def point_columns(point: Column) -> dict[str, Column]:
        return {"point": point.dropFields("vector")}

    members = enrich_rows(
        vectors, points, {"vector": F.col("vector")}, point_columns
    ).drop("vector")
    members = materialize(members, "members")
    edges = matches.select("vec_id", "root").union(
        members.select("vec_id", "point.vec_id")
    )

    def degree_columns(match: Column) -> dict[str, Column]:
        return {
            "n_links": F.zeroifnull(match["n"])
            + F.zeroifnull(F.col("point.n_copies") - 1)
        }

    def component_columns(match: Column) -> dict[str, Column]:
        return {
            "component_id": F.coalesce(match["component"], "vec_id"),
            "kept": match.isNull(),
        }

    degrees = materialize(
        matches.groupBy(*_POINT_KEY).agg(F.sum("n_links").alias("n")), "degrees"
    )
    result = enrich_rows(
        members,
        degrees,
        {name: F.col("point")[name] for name in _POINT_KEY},
        degree_columns,
    )
    components = connected_components(edges)
    return enrich_rows(
        result.drop("point"), components, {"node": F.col("vec_id")}, component_columns
    )


def _collision_probability(width_to_distance_ratio: float) -> float:
    """Return the probability that two vectors collide under a single projection."""
    ratio = width_to_distance_ratio
    correction = math.sqrt(2 / math.pi) / ratio * (1 - math.exp(-(ratio**2) / 2))
    return math.erf(ratio / math.sqrt(2)) - correction


def _is_finite_nonzero(vector: Column) -> Column:
    # Spark sorts NaN above infinity, so checking the maximum catches both.
    max_abs = F.greatest(F.array_max(vector), -F.array_min(vector))
    return (
        (max_abs > 0)
        & (max_abs < math.inf)
        & F.forall(vector, lambda value: value.isNotNull())
    )


def _normalize_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """L2-normalise equal-length vectors into matrix rows, scaling first to avoid overflow."""
    matrix = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _group_into_tiles(points: DataFrame, tables: LshTables, slice_rows: int):
    """Group points by LSH bucket. Skewed buckets are sliced, with one tile per pair of slices."""

    @F.arrow_udf("array<long>")
    def hash_vectors(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            dimensions = vectors.value_lengths().to_numpy()
            buckets = np.empty((len(vectors), tables.n_tables), np.int64)
            for dimension in np.unique(dimensions):
                mask = dimensions == dimension
                buckets[mask] = tables.buckets(_normalize_vectors(vectors.filter(mask)))
            bucket_lists = pa.FixedSizeListArray.from_arrays(
                buckets.ravel(), tables.n_tables
            )
            yield bucket_lists.cast(pa.list_(pa.int64()))

    hashed = points.select(
        "*", F.posexplode(hash_vectors("vector")).alias("table", "bucket")
    )
    slice_counts = hashed.groupBy("bucket").agg(
        F.ceil(F.count("*") / slice_rows).alias("n_slices")
    )
    skewed_buckets = materialize(slice_counts.where("n_slices > 1"), "crowded-buckets")
    n_slices = F.coalesce("n_slices", F.lit(1))
    tiled = (
        hashed.join(skewed_buckets, "bucket", "left")
        .withColumn("slice", F.pmod("digest", n_slices))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_slices - 1)))
        .withColumns(
            {"low": F.least("slice", "partner"), "high": F.greatest("slice", "partner")}
        )
        .drop("n_slices", "partner")
    )
    tile_key = ("table", "bucket", "low", "high")
    return tiled.repartition(shuffle_width(points.sparkSession), *tile_key).groupBy(
        *tile_key
    )


def _find_tile_links(tile: pa.Table, tables: LshTables, threshold: float) -> pa.Table:
    """Return the matched row count and local component root of each point with new matches."""
    unit_vectors = _normalize_vectors(tile["vector"])
    slices = tile["slice"].to_numpy()
    table_idx, low, high = (tile[name][0].as_py() for name in ("table", "low", "high"))
    low_indices = np.flatnonzero(slices == low)
    high_indices = np.flatnonzero(slices == high)
    left, right = np.nonzero(
        unit_vectors[low_indices] @ unit_vectors[high_indices].T >= threshold
    )
    left = low_indices[left]
    right = high_indices[right]
    if low == high:
        left, right = left[left < right], right[left < right]
    if len(left) and table_idx:
        for buckets in tables.buckets(unit_vectors).T[:table_idx]:
            is_new = buckets[left] != buckets[right]
            left, right = left[is_new], right[is_new]
    n_links = np.zeros(len(unit_vectors), np.int64)
    n_copies = tile["n_copies"].to_numpy()
    np.add.at(n_links, left, n_copies[right])
    np.add.at(n_links, right, n_copies[left])
    matched = np.flatnonzero(n_links)
    ids = tile["vec_id"].to_numpy()
    return pa.table(
        {
            "vec_id": ids[matched],
            "digest": tile["digest"].to_numpy()[matched],
            "n_links": n_links[matched],
            "root": ids[
                local_connected_components(len(unit_vectors), left, right)[matched]
            ],
        }
    )
