"""Null imputation using per-column statistics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelake.functions.numbers import count_non_null
from scorelake.operators.columns import (
    column,
    collect_column_statistics,
    frequency_weight,
    unpivot_columns,
)
from scorelake.operators.quantiles import compute_exact_quantiles

FillValues = Mapping[str, float | None]


def compute_column_means(
    df: DataFrame, columns: Sequence[str], frequency: str | None = None
) -> FillValues:
    """Return the mean of each column, or None for a column with no non-null values.

    Means are clamped to [min, max] so that rounding cannot add variance to a constant column.
    """
    value, weight = F.col("value"), F.col("_times")
    long_df = unpivot_columns(
        df.withColumn("_times", frequency_weight(frequency)), columns, ["_times"]
    )
    mean = F.least(
        F.greatest(F.sum(value * weight) / F.sum(weight), F.min(value)), F.max(value)
    )
    means = long_df.where(value.isNotNull()).groupBy("column_name").agg(mean).collect()
    return dict.fromkeys(columns) | dict(means)


def compute_exact_medians(df: DataFrame, columns: Sequence[str]) -> FillValues:
    """Return the exact median of each column, averaging the middle two values for even counts."""
    medians = compute_exact_quantiles(df, columns, {"median": 0.5}).collect()
    return dict.fromkeys(columns) | {
        row["column_name"]: row["median"] for row in medians
    }


def compute_approx_medians(
    df: DataFrame, columns: Sequence[str], relative_error: float = 0.001
) -> FillValues:
    """Estimate medians in a single pass, with a rank error of at most ``relative_error``."""
    accuracy = round(1 / relative_error)
    return collect_column_statistics(
        df, columns, lambda value: F.percentile_approx(value, 0.5, accuracy)
    )


def fill_nulls(
    df: DataFrame, fill_values: FillValues, count_as: str | None = None
) -> DataFrame:
    """Replace nulls with each column's fill value.

    If ``count_as`` is set, add a column of that name with the number of values imputed per row.
    """
    valid_fills = {
        name: value for name, value in fill_values.items() if value is not None
    }
    fill_exprs = {
        name: F.coalesce(column(name), F.lit(value))
        for name, value in valid_fills.items()
    }
    if count_as:
        fill_exprs[count_as] = len(valid_fills) - count_non_null(list(valid_fills))
    return df.withColumns(fill_exprs)
