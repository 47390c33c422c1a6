"""Scoring and rescaling based on column maxima."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorelake.functions.numbers import double, round_half_even, total
from scorelake.operators.columns import column, collect_column_statistics


def weighted_score(
    weights: Mapping[str, float], maxima: Mapping[str, float | None], digits: int = 2
) -> Column:
    """Return the weighted sum of the max-normalized inputs, rounded half to even.

    The result is null if any input is missing or any maximum is zero.
    """
    ratios = {
        name: F.try_divide(column(name), double(maxima[name])) for name in weights
    }
    return round_half_even(
        total(ratios[name] * weight for name, weight in weights.items()), digits
    )


def with_weighted_score(
    df: DataFrame, weights: Mapping[str, float], output_col: str, digits: int = 2
) -> DataFrame:
    """Add a `weighted_score` column, normalizing by the column maxima of ``df``."""
    maxima = collect_column_statistics(df, list(weights), F.max)
    return df.withColumn(output_col, weighted_score(weights, maxima, digits))


def rescale_fractions(df: DataFrame, col_name: str, factor: float = 100.0) -> DataFrame:
    """Multiply a column by ``factor`` if none of its values exceeds 1."""
    max_value = collect_column_statistics(df, [col_name], F.max)[col_name]
    if max_value is None or max_value > 1:
        return df
    return df.withColumn(col_name, column(col_name) * factor)
