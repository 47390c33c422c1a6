"""Summary statistics for histograms, density curves, box plots and pair plots.

Operators that take a ``frequency`` column use it as a row weight. Pre-aggregating a
low-cardinality column into value counts avoids any further scans of the source table.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorelake.functions.numbers import band_names, band_number, double
from scorelake.operators.columns import (
    column,
    collect_column_statistics,
    get_columns_except,
    frequency_weight,
    unpivot_columns,
    unpivot_column_pairs,
)
from scorelake.operators.joins import lookup_join
from scorelake.operators.quantiles import QUARTILES, compute_exact_quantiles

# Prevents rounding errors from excluding a value that lies exactly on a bin edge or IQR fence.
EDGE_TOLERANCE = 1e-9
# An outlier lies more than this many interquartile ranges outside the quartiles.
IQR_MULTIPLIER = 1.5


def compute_histogram(
    df: DataFrame, col_name: str, n_bins: int = 30, frequency: str | None = None
) -> DataFrame:
    """Count values in equal-width bins between a column's min and max, including empty bins.

    Returns no rows if the column has no values. A constant column gets a range of width 1
    centred on its value.
    """
    low, high = _collect_min_max(df, [col_name])[col_name]
    if low is not None and low == high:
        low, high = low - 0.5, high + 0.5
    bin_width = (double(high) - double(low)) / n_bins
    grouped = df.groupBy(
        _bin_index(column(col_name), low, high, n_bins).alias("bin_no")
    )
    counts_df = grouped.agg(F.sum(frequency_weight(frequency)).alias("count"))
    bins_df = df.sparkSession.range(0 if low is None else n_bins, numPartitions=1)
    bin_low = double(low) + F.col("bin_no") * bin_width
    return (
        bins_df.select(F.col("id").cast("int").alias("bin_no"))
        .join(F.broadcast(counts_df), "bin_no", "left")
        .select(
            "bin_no",
            bin_low.alias("bin_low"),
            (bin_low + bin_width).alias("bin_high"),
            F.coalesce("count", F.lit(0)).alias("n_samples"),
        )
    )


def estimate_kernel_density(
    df: DataFrame, col_name: str, n_points: int = 200, frequency: str | None = None
) -> DataFrame:
    """Estimate the Gaussian kernel ``density`` on an evenly spaced grid (``at``) from min to max.

    The bandwidth follows Scott's rule, and duplicate values share one weighted kernel. Returns
    no rows if there are fewer than two distinct values.
    """
    value, count = F.col("value"), F.col("count")
    grouped = df.where(column(col_name).isNotNull()).groupBy(
        column(col_name).alias("value")
    )
    counts_df = grouped.agg(F.sum(frequency_weight(frequency)).alias("count"))
    mean = counts_df.agg(F.sum(value * count) / F.sum(count)).scalar()
    n_values, low, high, sum_of_squares = (
        counts_df.withColumn("offset", value - mean)
        .agg(
            F.sum(count),
            F.min(value),
            F.max(value),
            F.sum(count * F.col("offset") ** 2),
        )
        .first()
    )
    if not n_values or low == high:
        return df.sparkSession.createDataFrame(
            [], "point_no int, at double, density double"
        )

    bandwidth = math.sqrt(sum_of_squares / (n_values - 1)) * n_values**-0.2
    grid_point = low + F.col("point_no") * ((high - low) / (n_points - 1))
    z = (grid_point - value) / bandwidth
    norm = n_values * bandwidth * math.sqrt(2 * math.pi)
    return (
        counts_df.withColumn(
            "point_no", F.explode(F.sequence(F.lit(0), F.lit(n_points - 1)))
        )
        .groupBy("point_no")
        .agg(
            grid_point.alias("at"),
            (F.sum(count * F.exp(-z * z / 2)) / norm).alias("density"),
        )
    )


def flag_iqr_outliers(
    df: DataFrame,
    col_name: str,
    group_cols: Sequence[str] = (),
    frequency: str | None = None,
) -> DataFrame:
    """Add group quartiles and ``is_outlier``; rename the column to ``value`` and drop its nulls."""
    quartiles_df = compute_exact_quantiles(
        df, [col_name], QUARTILES, group_cols, frequency
    )
    values_df = unpivot_columns(
        df, [col_name], get_columns_except(df, [col_name])
    ).dropna(subset=["value"])
    margin = IQR_MULTIPLIER * (F.col("q3") - F.col("q1")) + EDGE_TOLERANCE
    is_inlier = F.col("value").between(F.col("q1") - margin, F.col("q3") + margin)
    joined_df = lookup_join(
        values_df, quartiles_df, [*group_cols, "column_name"], null_safe=True
    )
    return joined_df.withColumn("is_outlier", ~is_inlier).drop("column_name")


def compute_box_plot_statistics(
    df: DataFrame,
    col_name: str,
    group_cols: Sequence[str] = (),
    frequency: str | None = None,
) -> DataFrame:
    """Compute counts, exact quartiles and whiskers per group; always one row if ungrouped."""

    def count_where(condition: Column) -> Column:
        return F.coalesce(
            F.sum(F.when(condition, frequency_weight(frequency))), F.lit(0)
        )

    inlier_value = F.when(~F.col("is_outlier"), F.col("value"))
    return (
        flag_iqr_outliers(df, col_name, group_cols, frequency)
        .groupBy(*group_cols)
        .agg(
            count_where(F.lit(True)).alias("n_values"),
            *(F.min(quartile).alias(quartile) for quartile in QUARTILES),
            F.min(inlier_value).alias("whisker_low"),
            F.max(inlier_value).alias("whisker_high"),
            count_where(F.col("is_outlier")).alias("n_outliers"),
        )
    )


def compute_binned_means(
    df: DataFrame, bin_col: str, edges: Sequence[float], value_col: str
) -> DataFrame:
    """``n_samples`` and ``mean`` of one column in the right-closed bands of another, empty too."""
    means_df = df.groupBy(band_number(column(bin_col), edges).alias("band_no")).agg(
        F.count("*").alias("n_samples"), F.avg(column(value_col)).alias("mean")
    )
    bins_df = (
        df.sparkSession.range(1, numPartitions=1)
        .select(F.posexplode(F.lit(band_names(edges))).alias("no", "band"))
        .select((F.col("no") + 1).alias("band_no"), "band")
    )
    return bins_df.join(F.broadcast(means_df), "band_no", "left").fillna(
        0, ["n_samples"]
    )


def compute_pairwise_histograms(
    df: DataFrame,
    columns: Sequence[str],
    group_cols: Sequence[str] = (),
    n_bins: int = 30,
) -> DataFrame:
    """Compute an equal-width 2D histogram per column pair and group, omitting empty bins."""
    min_max = _collect_min_max(df, columns)
    binned_df = df.withColumns(
        {c: _bin_index(column(c), *min_max[c], n_bins) for c in columns}
    )
    return (
        unpivot_column_pairs(binned_df, list(combinations(columns, 2)), group_cols)
        .dropna()
        .groupBy("column_a", "column_b", *group_cols, "a", "b")
        .count()
        .toDF("column_x", "column_y", *group_cols, "bin_x", "bin_y", "n_samples")
    )


def _collect_min_max(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, list[float | None]]:
    return collect_column_statistics(
        df, columns, lambda value: F.array(F.min(value), F.max(value))
    )


def _bin_index(
    value: Column, low: float | None, high: float | None, n_bins: int
) -> Column:
    """Return a value's 0-based equal-width bin index. The maximum falls in the last bin."""
    if low == high:
        return F.when(value.isNotNull(), 0)
    index = F.floor(n_bins * (value - low) / (high - low) + EDGE_TOLERANCE)
    return F.when(value.isNotNull(), F.least(index, F.lit(n_bins - 1))).cast("int")
