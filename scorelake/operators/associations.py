"""Association measures beyond Pearson's: Spearman rank correlation and the correlation ratio."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelake.operators.columns import unpivot_columns
from scorelake.operators.joins import lookup_join
from scorelake.operators.profiling import compute_pearson_correlations
from scorelake.operators.ranking import with_running_totals


def compute_average_ranks(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Return the unique key and each column's 1-based rank. Ties get their average rank."""
    values_df = unpivot_columns(df, columns, [key]).dropna()
    counts_df = values_df.groupBy("column_name", "value").count()
    cumulative_df = with_running_totals(
        counts_df, ["column_name"], [F.col("value")], {"last": F.col("count")}
    )
    rank = (F.col("last") - (F.col("count") - 1) / 2).alias("rank")
    join_keys = ["column_name", "value"]
    ranked_df = lookup_join(
        values_df, cumulative_df.select(*join_keys, rank), join_keys
    )
    pivot_exprs = (
        F.max(F.when(F.col("column_name") == c, F.col("rank"))).alias(c)
        for c in columns
    )
    return ranked_df.groupBy(key).agg(*pivot_exprs)


def compute_spearman_correlations(
    df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Compute Spearman's rho for every ordered pair of columns, using complete rows only."""
    ranks_df = compute_average_ranks(df.dropna(subset=list(columns)), key, columns)
    return compute_pearson_correlations(ranks_df, columns).withColumnRenamed(
        "pearson_r", "spearman_rho"
    )


def compute_correlation_ratios(
    df: DataFrame, label: str, columns: Sequence[str]
) -> DataFrame:
    """Compute ``eta`` (0 to 1) per column: the square root of between-class over total variance."""
    values_df = unpivot_columns(df, columns, [label]).dropna()
    sum_of_squares = F.var_pop("value") * F.count("*")
    per_class_df = values_df.groupBy("column_name", label).agg(
        sum_of_squares.alias("scatter")
    )
    within_class_df = per_class_df.groupBy("column_name").agg(
        F.sum("scatter").alias("within")
    )
    has_variance = F.min("value") < F.max("value")
    total_df = values_df.groupBy("column_name").agg(
        F.when(has_variance, sum_of_squares).alias("overall")
    )
    eta = F.sqrt(F.abs(1 - F.try_divide("within", "overall")))
    return total_df.join(within_class_df, "column_name").select(
        "column_name", eta.alias("eta")
    )
