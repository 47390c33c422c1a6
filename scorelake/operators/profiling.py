"""Column-level data profiling.

Columns are unpivoted and grouped by name, so that a single pass covers all of them and the
generated code stays small regardless of table width.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from scorelake.functions.numbers import double
from scorelake.functions.text import quoted
from scorelake.operators.columns import (
    column,
    get_columns_of_type,
    unpivot_columns,
    unpivot_column_pairs,
)
from scorelake.operators.quantiles import QUARTILES, compute_exact_quantiles
from scorelake.operators.ranking import with_running_totals

TAIL_QUANTILES = {"p05": 0.05, "median": 0.5, "p95": 0.95}

# These give a 0.8% standard error for distinct counts and at most 0.1% rank error for quantiles.
SKETCH_BITS = 14
QUANTILE_ACCURACY = 1_000


def value_counts(df: DataFrame, col_name: str) -> DataFrame:
    """Return ``n_rows``, ``share`` and ``frequency_rank`` for each non-null value.

    Ties in frequency are ranked by ascending value.
    """
    counts_df = (
        df.where(column(col_name).isNotNull())
        .groupBy(col_name)
        .agg(F.count("*").alias("n_rows"))
    )
    order_by = [F.desc("n_rows"), column(col_name)]
    ranked_df = with_running_totals(
        counts_df, [], order_by, {"rank": F.lit(1), "rows": F.col("n_rows")}
    )
    return ranked_df.select(
        col_name,
        "n_rows",
        (F.col("n_rows") / F.col("rows_total")).alias("share"),
        F.col("rank").cast("int").alias("frequency_rank"),
    )


def count_missing_values(df: DataFrame) -> DataFrame:
    """Return each column's position, type category, and non-null and null counts."""
    non_null_counts_sql = ", ".join(f"count({quoted(name)})" for name in df.columns)
    type_categories = [_classify_data_type(field.dataType) for field in df.schema]
    counts_df = df.selectExpr(
        "count(*) AS n_rows", f"array({non_null_counts_sql}) AS present"
    )
    return counts_df.select(
        "n_rows", F.posexplode("present").alias("no", "n_present")
    ).select(
        F.lit(df.columns)[F.col("no")].alias("column_name"),
        (F.col("no") + 1).alias("column_no"),
        F.lit(type_categories)[F.col("no")].alias("kind"),
        "n_present",
        (F.col("n_rows") - F.col("n_present")).alias("n_missing"),
    )


def describe_columns(
    df: DataFrame, columns: Sequence[str], quantiles: Mapping[str, float] = QUARTILES
) -> DataFrame:
    """Return the count, mean, sample stddev, min, max and exact quantiles per numeric column."""
    stats_df = (
        unpivot_columns(df, columns)
        .groupBy("column_name")
        .agg(
            F.count("value").alias("n_values"),
            F.avg("value").alias("mean_value"),
            F.stddev_samp("value").alias("std_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )
    quantiles_df = compute_exact_quantiles(df, columns, quantiles).drop("n_values")
    return _join_column_summaries(
        columns, stats_df, quantiles_df, zero=["n_values"]
    ).select(
        "column_name",
        "n_values",
        "mean_value",
        "std_value",
        "min_value",
        *quantiles,
        "max_value",
    )


def profile_columns(
    df: DataFrame,
    columns: Sequence[str],
    quantiles: Mapping[str, float] = TAIL_QUANTILES,
) -> DataFrame:
    """Return each column's exact counts and mode, plus min, mean, max and quantiles if numeric."""
    frequencies_df = (
        _unpivot_mixed_types(df, columns)
        .groupBy("column_name", "text", "number")
        .count()
    )
    non_null_count = F.when(
        F.col("text").isNotNull() | F.col("number").isNotNull(), F.col("count")
    )
    frequency_sort_key = F.struct((-F.col("count")).alias("order"), "text", "number")
    mode = F.min(F.when(non_null_count.isNotNull(), frequency_sort_key))
    stats_df = frequencies_df.groupBy("column_name").agg(
        F.sum(non_null_count).alias("n_values"),
        F.sum(F.when(non_null_count.isNull(), F.col("count"))).alias("n_missing"),
        F.count(non_null_count).alias("n_distinct"),
        mode["text"].alias("top_text"),
        mode["number"].alias("top_number"),
        F.max(non_null_count).alias("top_count"),
        F.min("number").alias("min_value"),
        (F.sum(F.col("number") * F.col("count")) / F.sum(non_null_count)).alias(
            "mean_value"
        ),
        F.max("number").alias("max_value"),
    )
    summary_dfs = [stats_df]
    if numeric_cols := [
        name for name in get_columns_of_type(df, NumericType) if name in columns
    ]:
        summary_dfs.append(
            compute_exact_quantiles(df, numeric_cols, quantiles).drop("n_values")
        )
    else:
        summary_dfs = [stats_df.withColumns(dict.fromkeys(quantiles, double(None)))]
    return _join_column_summaries(
        columns, *summary_dfs, zero=["n_values", "n_missing", "n_distinct", "top_count"]
    )


def profile_columns_approx(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return exact counts and approximate distinct counts and quartiles; shuffles only sketches."""
    is_not_null = F.col("text").isNotNull() | F.col("number").isNotNull()
    hll_sketch = F.hll_sketch_agg(
        F.when(is_not_null, F.xxhash64("text", "number")), SKETCH_BITS
    )
    quartiles = F.percentile_approx(
        "number", list(QUARTILES.values()), QUANTILE_ACCURACY
    )
    estimates_df = (
        _unpivot_mixed_types(df, columns)
        .groupBy("column_name")
        .agg(
            F.count_if(is_not_null).alias("n_values"),
            F.count_if(~is_not_null).alias("n_missing"),
            F.hll_sketch_estimate(hll_sketch).alias("n_distinct"),
            *(quartiles[i].alias(name) for i, name in enumerate(QUARTILES)),
        )
    )
    return _join_column_summaries(
        columns, estimates_df, zero=["n_values", "n_missing", "n_distinct"]
    )


def compute_pearson_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson's r for every ordered pair of columns, over rows where both are non-null.

    r is null if either column is constant on those rows. Each pair is computed once and mirrored.
    """
    both_not_null = F.col("a").isNotNull() & F.col("b").isNotNull()
    a = F.when(both_not_null, F.col("a"))
    b = F.when(both_not_null, F.col("b"))
    # Rounding can give a constant column a tiny variance, so compare min and max instead.
    has_variance = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
    r = F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))
    upper_triangle_df = (
        unpivot_column_pairs(
            df, list(combinations_with_replacement(sorted(columns), 2))
        )
        .groupBy(F.array("column_a", "column_b").alias("pair"))
        .agg(
            F.count(a).alias("n_pairs"),
            F.when(has_variance, F.when(F.abs(r) > 1, F.signum(r)).otherwise(r)).alias(
                "pearson_r"
            ),
        )
    )
    all_pairs_df = (
        _create_column_names_df(df, columns)
        .select(
            F.col("column_name").alias("column_a"),
            _explode_names(columns).alias("column_b"),
        )
        .withColumn("pair", F.sort_array(F.array("column_a", "column_b")))
    )
    return (
        all_pairs_df.join(upper_triangle_df, "pair", "left")
        .drop("pair")
        .fillna(0, ["n_pairs"])
    )


def _classify_data_type(data_type: DataType) -> str:
    if isinstance(data_type, StringType):
        return "text"
    is_temporal = isinstance(data_type, (TimestampType, TimestampNTZType, DateType))
    return "time" if is_temporal else "number"


def _unpivot_mixed_types(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot to ``column_name`` and either ``number`` or ``text``, depending on column type."""
    numeric_cols = get_columns_of_type(df, NumericType)

    def to_struct(name: str) -> Column:
        value, null = column(name), F.lit(None)
        text, number = (null, value) if name in numeric_cols else (value, null)
        return F.struct(
            F.lit(name).alias("column_name"),
            text.cast("string").alias("text"),
            number.cast("double").alias("number"),
        )

    return df.select(F.inline(F.array(*map(to_struct, columns))))


def _explode_names(names: Sequence[str]) -> Column:
    return F.explode(F.lit(list(names)))


def _create_column_names_df(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.sparkSession.range(1, numPartitions=1).select(
        _explode_names(columns).alias("column_name")
    )


def _join_column_summaries(
    columns: Sequence[str], *summary_dfs: DataFrame, zero: list[str]
) -> DataFrame:
    """Join per-column summaries, keeping a row even for columns with no values.

    Nulls in the ``zero`` columns are filled with 0.
    """
    result_df = _create_column_names_df(summary_dfs[0], columns)
    for summary_df in summary_dfs:
        result_df = result_df.join(F.broadcast(summary_df), "column_name", "left")
    return result_df.fillna(0, zero)
