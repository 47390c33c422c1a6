"""Ranking metrics for a single class: precision-recall curves and threshold sweeps.

Every operator expects a DataFrame with the ``group_cols``, a non-null ``score`` and a boolean
``is_positive``. Rows with tied scores always fall on the same side of a threshold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorelake.functions.numbers import double
from scorelake.operators.joins import lookup_join
from scorelake.operators.metrics import ratio_or_zero
from scorelake.operators.ranking import with_running_totals
from scorelake.runtime import materialize

SCORE_BINS = 4_096


def compute_precision_recall_curve(
    df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute precision and recall at each distinct score, plus the no-rows-flagged endpoint."""
    steps_df = _with_cumulative_counts(
        _aggregate_curve_steps(df, [*group_cols, "score"]), group_cols
    )
    recall = F.coalesce(F.try_divide("n_caught", "n_caught_total"), F.lit(1.0))
    points_df = steps_df.select(
        *group_cols,
        "n_flagged",
        F.col("score").alias("threshold"),
        (F.col("n_caught") / F.col("n_flagged")).alias("precision_score"),
        recall.alias("recall_score"),
    )
    first_steps_df = steps_df.where(F.col("n_flagged") == F.col("n_rows"))
    return points_df.union(
        first_steps_df.select(
            *group_cols, F.lit(0), double(None), F.lit(1.0), F.lit(0.0)
        )
    )


def average_precision(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Sum the precision at each threshold weighted by the gain in recall; 0 with no positives."""
    steps_df = _with_cumulative_counts(
        _aggregate_curve_steps(df, [*group_cols, "score"]), group_cols
    )
    avg_precision = _mean_over_positives(F.col("n_caught") / F.col("n_flagged"))
    return steps_df.groupBy(*group_cols).agg(
        *_sizes(), avg_precision.alias("average_precision")
    )


def estimate_average_precision(
    df: DataFrame,
    group_cols: Sequence[str],
    tolerance: float = 0.01,
    n_bins: int = SCORE_BINS,
) -> DataFrame:
    """Estimate average precision to within ``tolerance``, with guaranteed lower and upper bounds.

    Scores from 0 to 1 are binned, and the bounds assume the worst-case and best-case ordering
    within each bin. This takes one pass and is usually accurate enough. Otherwise, the bins with
    the highest uncertainty are re-aggregated by exact score.
    """
    clipped_score = F.greatest(F.least("score", F.lit(1.0)), F.lit(0.0))
    binned_df = df.withColumn("bin", F.floor(clipped_score * n_bins))
    bin_keys = [*group_cols, "bin"]

    group_window = Window.partitionBy(*group_cols)
    cumulative_window = group_window.orderBy(F.desc("bin"))
    min_precision, max_precision = _precision_bounds()
    uncertainty = F.try_divide(
        (max_precision - min_precision) * F.col("n_positive"),
        F.sum("n_positive").over(group_window),
    )
    bins_df = materialize(
        _aggregate_curve_steps(binned_df, bin_keys)
        .withColumn("n_flagged", F.sum("n_rows").over(cumulative_window))
        .withColumn("n_caught", F.sum("n_positive").over(cumulative_window))
        .withColumn("doubt", F.coalesce(uncertainty, F.lit(0.0)))
        .withColumn(
            "is_loose",
            F.sum("doubt").over(group_window.orderBy("doubt", "bin")) > tolerance,
        )
    )
    steps_df = bins_df
    uncertain_bins_df = bins_df.where("is_loose")
    if not uncertain_bins_df.isEmpty():
        exact_df = _aggregate_curve_steps(
            lookup_join(binned_df, uncertain_bins_df.select(*bin_keys), bin_keys),
            [*group_cols, "score"],
        ).drop("score")
        steps_df = _with_cumulative_counts(
            exact_df.unionByName(
                bins_df.where("NOT is_loose").select(*exact_df.columns)
            ),
            group_cols,
        )

    lower = _mean_over_positives(min_precision)
    upper = _mean_over_positives(max_precision)
    return steps_df.groupBy(*group_cols).agg(
        *_sizes(),
        ((lower + upper) / 2).alias("estimate"),
        lower.alias("lower_bound"),
        upper.alias("upper_bound"),
    )


def sweep_thresholds(
    df: DataFrame, group_cols: Sequence[str], threshold_pcts: Sequence[int]
) -> DataFrame:
    """Compute confusion matrices, flagging scores at or above each ``threshold_pct`` percent."""
    thresholds_met = (
        F.when(F.col("score") >= pct / 100, pct)
        for pct in sorted(threshold_pcts, reverse=True)
    )
    counts_df = df.groupBy(
        *group_cols, "is_positive", F.coalesce(*thresholds_met).alias("level")
    ).count()
    is_flagged = F.coalesce(F.col("level") >= F.col("threshold_pct"), F.lit(False))
    is_positive = F.col("is_positive")
    outcomes = {
        "n_caught": is_flagged & is_positive,
        "n_false_alarms": is_flagged & ~is_positive,
        "n_missed": ~is_flagged & is_positive,
        "n_cleared": ~is_flagged & ~is_positive,
    }
    return (
        counts_df.withColumn("threshold_pct", F.explode(F.lit(list(threshold_pcts))))
        .groupBy(*group_cols, "threshold_pct")
        .agg(
            *(
                F.sum(F.col("count") * condition.cast("int")).alias(name)
                for name, condition in outcomes.items()
            )
        )
    )


def _aggregate_curve_steps(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate one curve step per key, with its row count, positive count and score range."""
    return df.groupBy(*keys).agg(
        F.count("*").alias("n_rows"),
        F.count_if("is_positive").alias("n_positive"),
        F.min("score").alias("low"),
        F.max("score").alias("high"),
    )


def _with_cumulative_counts(
    steps_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Add running totals of predicted positives and true positives, in descending score order."""
    count_cols = {"n_flagged": F.col("n_rows"), "n_caught": F.col("n_positive")}
    return with_running_totals(steps_df, group_cols, [F.desc("high")], count_cols)


def _precision_bounds() -> tuple[Column, Column]:
    """Return the lower and upper bounds on the precision at any positive row within a step."""
    true_positives = F.col("n_caught")
    flagged = F.col("n_flagged")
    step_positives = F.col("n_positive")
    exact_if_tied = F.when(F.col("low") == F.col("high"), true_positives / flagged)
    worst_case = (true_positives - step_positives + 1) / (flagged - step_positives + 1)
    best_case = F.try_divide(
        true_positives, flagged - (F.col("n_rows") - step_positives)
    )
    return exact_if_tied.otherwise(worst_case), exact_if_tied.otherwise(best_case)


def _mean_over_positives(precision: Column) -> Column:
    return ratio_or_zero(F.sum(F.col("n_positive") * precision), F.sum("n_positive"))


def _sizes() -> list[Column]:
    return [F.sum("n_rows").alias("n_samples"), F.sum("n_positive").alias("n_positive")]
