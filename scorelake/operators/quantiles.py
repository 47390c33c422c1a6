"""Exact order statistics and quantiles without a global sort or collecting a group in one task.

Spark's ``percentile`` holds all distinct values of a group in one task. This module instead
brackets each target rank in a *span*: a range from ``low`` to ``high`` that contains ``size``
values and is preceded by ``below`` smaller ones. Each pass builds an equal-width histogram of
every span and keeps the buckets that contain a target rank as the new spans. Only counts are
shuffled, and duplicate values fall into a single bucket.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorelake.operators.columns import (
    frequency_weight,
    unpivot_columns,
    collect_table_statistics,
)
from scorelake.operators.joins import lookup_join, size_in_bytes
from scorelake.runtime import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

CELLS_PER_SPAN = 4_096
# Spans with at most this many rows are resolved by sorting.
SORTABLE_ROWS = 50_000
# Once unresolved spans hold less than this fraction of the scanned rows, those rows are
# materialized so that later passes read only that subset.
MAX_REMAINING_FRACTION = 0.1


def find_values_at_ranks(
    rows: DataFrame,
    columns: Sequence[str],
    ranks: Mapping[str, Column],
    by: Sequence[str] = (),
    frequency: str | None = None,
) -> DataFrame:
    """Return the values at the given zero-based ranks among each column's sorted non-null values.

    Each rank is an expression over the ``by`` columns and ``n_values``. The result has one row per
    group and ``column_name`` with non-null values, containing ``n_values`` and one column per rank
    (null if the rank is out of range). Rows are weighted by the ``frequency`` column, if given.
    """
    keys = [*by, "column_name"]
    weighted_df = rows.withColumn("_times", frequency_weight(frequency))
    values_df = unpivot_columns(weighted_df, columns, [*by, "_times"]).where(
        F.col("value").isNotNull()
    )
    has_target_rank = reduce(operator.or_, map(_contains_rank, ranks.values()))
    spans = (
        values_df.groupBy(*keys)
        .agg(*_span_aggregates())
        .withColumns({"n_values": F.col("size"), "below": F.lit(0).cast("bigint")})
    )
    rank_aggs = (
        F.max(F.when(_contains_rank(rank), F.col("low"))).alias(name)
        for name, rank in ranks.items()
    )
    return (
        _refine_spans(values_df, spans, keys, has_target_rank)
        .groupBy(*keys, "n_values")
        .agg(*rank_aggs)
    )


def compute_exact_quantiles(
    rows: DataFrame,
    columns: Sequence[str],
    quantiles: Mapping[str, float],
    by: Sequence[str] = (),
    frequency: str | None = None,
) -> DataFrame:
    """Compute linearly interpolated quantiles, with one output column per key of ``quantiles``.

    The result has one row per group and ``column_name`` with non-null values, and includes their
    count as ``n_values``.
    """
    positions = {
        name: (F.col("n_values") - 1) * float(p) for name, p in quantiles.items()
    }
    ranks = {}
    for name, position in positions.items():
        ranks[f"{name}_floor"] = F.floor(position)
        ranks[f"{name}_ceil"] = F.ceil(position)

    def interpolate(name: str) -> Column:
        lower = F.col(f"{name}_floor")
        upper = F.col(f"{name}_ceil")
        return (
            lower + (upper - lower) * (positions[name] - F.floor(positions[name]))
        ).alias(name)

    order_stats_df = find_values_at_ranks(rows, columns, ranks, by, frequency)
    return order_stats_df.select(
        *by, "column_name", "n_values", *map(interpolate, quantiles)
    )


def _span_aggregates() -> list[Column]:
    return [
        F.count("*").alias("n_rows"),
        F.sum("_times").alias("size"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    ]


def _contains_rank(rank: Column) -> Column:
    return (rank >= F.col("below")) & (rank < F.col("below") + F.col("size"))


def _refine_spans(
    values_df: DataFrame, spans: DataFrame, keys: list[str], has_target_rank: Column
) -> DataFrame:
    """Iteratively narrow the spans until each contains a single distinct value."""
    is_unresolved = F.col("low") < F.col("high")
    unresolved_row_count = F.when(is_unresolved, F.col("n_rows")).otherwise(0)
    n_scanned = None
    while True:
        spans = materialize(spans)
        span_stats = collect_table_statistics(
            spans,
            {
                "n_rows": F.sum("n_rows"),
                "n_open": F.sum(unresolved_row_count),
                "widest": F.max(unresolved_row_count),
                "bytes": size_in_bytes(spans),
            },
        )
        if not span_stats["n_open"]:
            return spans
        span_values_df = lookup_join(
            values_df,
            spans.where(is_unresolved),
            keys,
            null_safe=True,
            lookup_bytes=span_stats["bytes"],
        ).where(F.col("value").between(F.col("low"), F.col("high")))
        if span_stats["widest"] <= SORTABLE_ROWS:
            return _resolve_spans_by_sort(
                span_values_df, spans.where(~is_unresolved), keys
            )
        n_scanned = n_scanned or span_stats["n_rows"]
        if span_stats["n_open"] < MAX_REMAINING_FRACTION * n_scanned:
            span_values_df = materialize(span_values_df)
            values_df = span_values_df.select(values_df.columns)
            n_scanned = span_stats["n_open"]
        spans = (
            _subdivide_spans(span_values_df, keys)
            .where(has_target_rank)
            .unionByName(spans.where(~is_unresolved))
        )


def _resolve_spans_by_sort(
    span_values_df: DataFrame, resolved_df: DataFrame, keys: list[str]
) -> DataFrame:
    """Split the remaining small spans into single-row spans and union with the resolved ones."""
    single_row_spans_df = span_values_df.withColumns(
        {"size": F.col("_times"), "low": F.col("value")}
    )
    return _with_rank_offsets(
        single_row_spans_df.select(resolved_df.columns)
        .union(resolved_df)
        .repartition(*keys),
        keys,
    )


def _subdivide_spans(span_values_df: DataFrame, keys: list[str]) -> DataFrame:
    """Bucket each span's values into narrower spans."""
    value = F.col("value")
    low = F.col("low")
    high = F.col("high")
    # Each endpoint gets its own bucket, so that even a span with infinite bounds shrinks.
    bucket = (
        F.when(F.col("n_rows") <= SORTABLE_ROWS, value)
        .when(value == low, -1)
        .when(value == high, -2)
        .otherwise(F.width_bucket(value / 2, low / 2, high / 2, F.lit(CELLS_PER_SPAN)))
    )
    buckets_df = span_values_df.groupBy(
        *keys, "n_values", "below", bucket.alias("cell")
    ).agg(*_span_aggregates())
    return _with_rank_offsets(buckets_df.drop("cell"), keys)


def _with_rank_offsets(subspans_df: DataFrame, keys: list[str]) -> DataFrame:
    """Add the cumulative size of the preceding subspans in the same span to ``below``."""
    span_window = Window.partitionBy(*keys, "below").orderBy("low")
    cumulative_size = F.sum("size").over(
        span_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return subspans_df.withColumn(
        "below", F.col("below") + cumulative_size - F.col("size")
    )
