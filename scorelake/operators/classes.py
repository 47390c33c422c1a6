"""Class sizes and class weights for a label column."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorelake.runtime import collect_at_most

MAX_CLASSES = 10_000

ClassSizes = Mapping[str, int]


def get_class_sizes(rows: DataFrame, label: str) -> ClassSizes:
    """Return the row count per non-null label, sorted by label in ascending code-point order."""
    counts_df = rows.where(F.col(label).isNotNull()).groupBy(label).count()
    return dict(sorted(collect_at_most(counts_df, MAX_CLASSES, f"classes in {label}")))


def compute_class_weights(class_sizes: ClassSizes) -> dict[str, float]:
    """Compute balanced class weights: equal total weight per class and a mean row weight of 1."""
    n_rows = sum(class_sizes.values())
    return {
        label: n_rows / (len(class_sizes) * size) for label, size in class_sizes.items()
    }


def lookup_by_class(label: str, values: Mapping[str, float], data_type: str) -> Column:
    """Look up each row's class in ``values``, returning null if it is not found."""
    lookup = F.map_from_arrays(
        F.lit(list(values)).cast("array<string>"),
        F.lit(list(values.values())).cast(f"array<{data_type}>"),
    )
    return lookup[F.col(label)]
