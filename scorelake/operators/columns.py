"""Choosing, renaming and reshaping columns. Nothing here runs a job but `table_statistics`."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType

from scorelake.functions.text import quoted


def column(name: str) -> Column:
    """The column of exactly this name, whatever characters the name holds."""
    return F.col(quoted(name))


def frequency_weight(frequency: str | None) -> Column:
    """How often a row counts: as its ``frequency`` column says, or once if there is none."""
    return column(frequency) if frequency else F.lit(1).cast("bigint")


def get_columns_containing(rows: DataFrame, fragment: str) -> list[str]:
    """The names that contain ``fragment``, in table order."""
    return [name for name in rows.columns if fragment in name]


def get_columns_except(rows: DataFrame, excluded: Collection[str]) -> list[str]:
    """All other names, in table order."""
    return [name for name in rows.columns if name not in excluded]


def get_columns_of_type(rows: DataFrame, *types: type[DataType]) -> list[str]:
    """The names of the columns that have one of the types, in table order."""
    return [field.name for field in rows.schema if isinstance(field.dataType, types)]


def get_measurement_columns(rows: DataFrame) -> list[str]:
    """The floating-point columns; integers are taken for ids and codes."""
    return get_columns_of_type(rows, DoubleType, FloatType)


def nans_to_nulls(rows: DataFrame) -> DataFrame:
    """Make null the only mark of a missing measurement, as all other operators expect."""
    measurements = set(get_measurement_columns(rows))

    def cleaned(name: str) -> str:
        value = quoted(name)
        return (
            f"if(isnan({value}), NULL, {value}) AS {value}"
            if name in measurements
            else value
        )

    return rows.selectExpr(*map(cleaned, rows.columns)) if measurements else rows


def with_columns_no_pushdown(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add costly columns so that later filters read them instead of computing them again.

    Catalyst moves a filter below a projection by copying the expressions into it, but leaves it
    above a generator.
    """
    values = F.struct(*(value.alias(name) for name, value in columns.items()))
    return rows.select("*", F.inline(F.array(values)))


def union_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """The rows of several tables with the same columns, each preceded by its ``table_name``."""
    tagged = (
        rows.select(F.lit(name).alias("table_name"), "*")
        for name, rows in tables.items()
    )
    return reduce(lambda left, right: left.unionByName(right), tagged)


def unpivot_columns(
    rows: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """One row of ``column_name`` and ``value`` per row and column, beside the ``keep`` columns."""
    return rows.unpivot(
        list(map(quoted, keep)), list(map(quoted, columns)), "column_name", "value"
    )


def unpivot_column_pairs(
    rows: DataFrame, pairs: Sequence[tuple[str, str]], keep: Sequence[str] = ()
) -> DataFrame:
    """One row of ``column_a``, ``column_b``, ``a`` and ``b`` per row and pair of columns."""

    def pair(first: str, second: str) -> Column:
        return F.struct(
            F.lit(first).alias("column_a"),
            F.lit(second).alias("column_b"),
            column(first).alias("a"),
            column(second).alias("b"),
        )

    return rows.select(*keep, F.inline(F.array(*(pair(*names) for names in pairs))))


def collect_table_statistics(
    rows: DataFrame, aggregates: Mapping[str, Column]
) -> dict[str, Any]:
    """Table-wide aggregates from one pass, by name.

    Jobs put them back into their plans as literals, which takes neither a join nor a window
    over the whole table.
    """
    if not aggregates:
        return {}
    return dict(zip(aggregates, rows.agg(*aggregates.values()).first(), strict=True))


def collect_column_statistics(
    rows: DataFrame, columns: Sequence[str], aggregate: Callable[[Column], Column]
) -> dict[str, Any]:
    """The same aggregate of several columns from one pass, by column name."""
    return collect_table_statistics(
        rows, {name: aggregate(column(name)) for name in columns}
    )
