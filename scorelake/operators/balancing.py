"""Oversampling of minority classes to the size of the majority class.

Both operators return the original rows with a null ``draw_no``, plus the added rows numbered
within their class. The input must have a unique bigint key and no missing values.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial, reduce
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake.domain import SEED
from scorelake.functions.draws import draw, seeded_uniform
from scorelake.operators.classes import ClassSizes, get_class_sizes, lookup_by_class
from scorelake.operators.columns import column
from scorelake.operators.neighbours import find_k_nearest, find_nearest
from scorelake.operators.ranking import with_random_positions
from scorelake.runtime import task_count

log = logging.getLogger(__name__)

# The smallest classes, up to this many rows in total, are sampled with a broadcast join.
BROADCAST_ROWS = 100_000


def oversample_randomly(
    rows: DataFrame, key: str, label: str, features: Sequence[str], seed: int = SEED
) -> DataFrame:
    """Add copies of rows sampled uniformly, with replacement, from each minority class."""
    original_df = rows.select(key, label, *map(column, features))
    minority_sizes, target = _find_minority_classes(original_df, label)
    minority_df = original_df.where(F.col(label).isin(*minority_sizes))
    sampled_df = _sample_with_replacement(
        minority_df, key, label, minority_sizes, target, seed
    )
    return original_df.unionByName(sampled_df, allowMissingColumns=True)


def smote(
    rows: DataFrame,
    key: str,
    label: str,
    features: Sequence[str],
    seed: int = SEED,
    k: int = 1,
) -> DataFrame:
    """Oversample the minority classes with SMOTE (Chawla et al., 2002).

    Each synthetic row is interpolated between a sampled row and one of its ``k`` nearest
    neighbours. It has the sampled row's key, the ``neighbour_id``, the ``distance`` between the
    two, and the interpolation factor ``gap``. The only row of a class is its own neighbour.
    """
    original_df = rows.select(key, label, *map(column, features))
    minority_sizes, target = _find_minority_classes(original_df, label)
    minority_df = original_df.where(F.col(label).isin(*minority_sizes))
    find_neighbours = find_nearest if k == 1 else partial(find_k_nearest, k=k)
    sampled_df = _sample_with_replacement(
        find_neighbours(minority_df, key, label, features),
        key,
        label,
        minority_sizes,
        target,
        seed,
    )
    if k > 1:
        n_neighbours = F.greatest(F.size("neighbours"), F.lit(1))
        neighbour_index = F.pmod(
            draw("neighbour", seed, label, "draw_no"), n_neighbours
        ).cast("int")
        neighbour = F.get("neighbours", neighbour_index)
        field_mapping = {
            "neighbour_id": "id",
            "neighbour_features": "features",
            "distance": "distance",
        }
        sampled_df = sampled_df.withColumns(
            {name: neighbour[field] for name, field in field_mapping.items()}
        )

    gap = seeded_uniform("gap", seed, label, "draw_no")
    interpolated_cols = {
        name: column(name)
        + gap * F.nvl(F.col("neighbour_features")[i] - column(name), F.lit(0))
        for i, name in enumerate(features)
    }
    lineage_cols = {
        "neighbour_id": F.coalesce("neighbour_id", key),
        "distance": F.zeroifnull("distance"),
    }
    synthetic_df = sampled_df.withColumns(
        {**interpolated_cols, **lineage_cols, "gap": gap}
    )
    synthetic_df = synthetic_df.drop("neighbour_features", "neighbours")
    return original_df.unionByName(synthetic_df, allowMissingColumns=True)


def _find_minority_classes(rows: DataFrame, label: str) -> tuple[ClassSizes, int]:
    """Return the minority class sizes and the target size, which is that of the largest class."""
    sizes = get_class_sizes(rows, label)
    target = max(sizes.values(), default=0)
    log.info(
        "class counts before balancing %s, after %s",
        sizes,
        dict.fromkeys(sizes, target),
    )
    return {name: size for name, size in sizes.items() if size < target}, target


def _sample_with_replacement(
    rows: DataFrame, key: str, label: str, sizes: ClassSizes, target: int, seed: int
) -> DataFrame:
    """Sample, with replacement, the additional rows each class needs to reach ``target``.

    Each row of a rare class is sampled many times, which would skew a shuffle join. Rare classes
    are also small, so they are broadcast; the remaining classes use a shuffle join.
    """
    indexed_df = with_random_positions(rows, key, [label], "source order", seed)
    classes_by_size = sorted(sizes, key=sizes.get)
    n_rare = sum(
        n_rows <= BROADCAST_ROWS
        for n_rows in accumulate(map(sizes.get, classes_by_size))
    )

    sampled_dfs = [rows.limit(0).withColumn("draw_no", F.lit(None).cast("bigint"))]
    for classes, is_rare in (
        (classes_by_size[:n_rare], True),
        (classes_by_size[n_rare:], False),
    ):
        if classes:
            source_df = indexed_df.where(F.col(label).isin(classes))
            positions_df = _generate_sample_positions(
                rows.sparkSession, label, {c: sizes[c] for c in classes}, target, seed
            )
            joined_df = positions_df.join(
                F.broadcast(source_df) if is_rare else source_df, [label, "position"]
            )
            sampled_dfs.append(joined_df.drop("position"))
    return reduce(lambda left, right: left.unionByName(right), sampled_dfs)


def _generate_sample_positions(
    spark: SparkSession, label: str, sizes: ClassSizes, target: int, seed: int
) -> DataFrame:
    """Generate a random source row ``position`` for each additional row that a class needs."""
    max_deficit = target - min(sizes.values())
    n_partitions = task_count(
        spark, max_deficit * len(sizes), least=20_000, most=2_000_000
    )
    class_size = lookup_by_class(label, sizes, "bigint")
    return (
        spark.range(max_deficit, numPartitions=n_partitions)
        .select(
            F.col("id").alias("draw_no"), F.explode(F.lit(list(sizes))).alias(label)
        )
        .where(F.col("draw_no") < target - class_size)
        .withColumn(
            "position", F.pmod(draw("source", seed, label, "draw_no"), class_size)
        )
    )
