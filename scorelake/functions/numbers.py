"""Numeric parsing, rounding, averaging and binning."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from scorelake.functions.text import quoted

DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"


def double(value: float | None) -> Column:
    """Return a literal typed as double, even when the value is null."""
    return F.lit(value).cast("double")


def total(terms: Iterable[Column]) -> Column:
    """Sum the expressions from left to right."""
    return reduce(operator.add, terms)


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, since Spark orders NaN above every number."""
    return F.nanvl(value, double(None))


def parse_decimal(text: Column) -> Column:
    """Parse text as a double, returning null unless it is exactly a decimal number.

    A plain cast is too lenient: it also accepts padding, ``NaN``, ``Infinity`` and ``1d``.
    """
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def parse_integer(text: Column, data_type: str = "int") -> Column:
    """Parse text as ``data_type``, returning null unless it is exactly an in-range integer."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))


def parse_number(text: Column, data_type: str) -> Column:
    """Strictly parse text as ``double``, ``int`` or ``bigint``."""
    return (
        parse_decimal(text) if data_type == "double" else parse_integer(text, data_type)
    )


def round_half_even(value: Column, digits: int) -> Column:
    """Apply banker's rounding in floating point, avoiding conversion to BigDecimal."""
    scale = float(10**digits)
    return F.rint(value * scale) / scale


def count_non_null(columns: Sequence[str]) -> Column:
    """Count the non-null values among the given columns in each row."""
    return F.expr(
        " + ".join(f"int({quoted(name)} IS NOT NULL)" for name in columns) or "0"
    )


def row_mean(columns: Sequence[str]) -> Column:
    """Return the row-wise mean of the given columns, ignoring nulls; null if all are null."""
    sum_sql = " + ".join(f"coalesce({quoted(name)}, 0D)" for name in columns) or "0D"
    return F.try_divide(F.expr(sum_sql), count_non_null(columns))


def array_mean(values: Column) -> Column:
    """Return the mean of an array of doubles; null if it is null, empty or contains a null."""
    return F.try_divide(
        F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x), F.size(values)
    )


def label_by_threshold(
    value: Column, thresholds: Mapping[str, float], default: str
) -> Column:
    """Return the label of the highest threshold exceeded, else ``default`` (also for null)."""
    sorted_labels = sorted(thresholds, key=thresholds.get, reverse=True)
    cases = (F.when(value > thresholds[label], label) for label in sorted_labels)
    return F.coalesce(*cases, F.lit(default))


def band_number(value: Column, edges: Sequence[float]) -> Column:
    """Return the 1-based index of the ``(low, high]`` bin for ``value``; null if out of range."""
    bins = enumerate(pairwise(edges), start=1)
    return F.coalesce(
        *(F.when((value > low) & (value <= high), index) for index, (low, high) in bins)
    )


def band_names(edges: Sequence[float]) -> list[str]:
    """Return labels for the `band_number` bins in interval notation."""
    return [f"({low}, {high}]" for low, high in pairwise(edges)]
