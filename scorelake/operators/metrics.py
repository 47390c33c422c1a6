"""Classification metrics derived from a single table of confusion counts.

The ``group_cols`` columns distinguish multiple models, folds or feature sets in the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCORE_COLUMNS = {
    "precision": "precision_score",
    "recall": "recall_score",
    "f1": "f1_score",
}
CHAMPION_TOLERANCE = 1e-12


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the ratio, or 0 on division by zero as is conventional for these metrics."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def compute_confusion_counts(
    df: DataFrame, actual_col: str, predicted_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return ``n_samples`` for each observed pair of ``actual_label`` and ``predicted_label``."""
    label_cols = (
        F.col(actual_col).alias("actual_label"),
        F.col(predicted_col).alias("predicted_label"),
    )
    return df.groupBy(*group_cols, *label_cols).agg(F.count("*").alias("n_samples"))


def densify_confusion_matrix(
    counts_df: DataFrame, labels: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add a zero count for every pair of ``labels`` missing from a group."""
    exploded_labels = F.explode(F.lit(list(labels)))
    zeros_df = (
        counts_df.select(*group_cols, F.lit(0).alias("n_samples"))
        .distinct()
        .withColumn("actual_label", exploded_labels)
        .withColumn("predicted_label", exploded_labels)
    )
    grouped = counts_df.unionByName(zeros_df).groupBy(
        *group_cols, "actual_label", "predicted_label"
    )
    return grouped.agg(F.sum("n_samples").alias("n_samples"))


def compute_class_metrics(
    counts_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute support, true positives, precision, recall and F1 per actual or predicted class."""

    def count_samples_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n_samples")).otherwise(0))

    class_label = F.explode(
        F.array_distinct(F.array("actual_label", "predicted_label"))
    )
    is_actual = F.col("class_label") == F.col("actual_label")
    is_predicted = F.col("class_label") == F.col("predicted_label")
    support = count_samples_if(is_actual)
    n_predicted = count_samples_if(is_predicted)
    true_positives = count_samples_if(is_actual & is_predicted)
    return (
        counts_df.withColumn("class_label", class_label)
        .groupBy(*group_cols, "class_label")
        .agg(
            support.alias("support"),
            n_predicted.alias("n_predicted"),
            true_positives.alias("n_hits"),
            ratio_or_zero(true_positives, n_predicted).alias("precision_score"),
            ratio_or_zero(true_positives, support).alias("recall_score"),
            ratio_or_zero(2 * true_positives, support + n_predicted).alias("f1_score"),
        )
    )


def support_weighted(score: str) -> Column:
    """Return an aggregate for the support-weighted mean of a `compute_class_metrics` score."""
    return F.sum(F.col(score) * F.col("support")) / F.sum("support")


def compute_average_metrics(
    class_metrics_df: DataFrame,
    group_cols: Sequence[str] = (),
    also: Sequence[Column] = (),
) -> DataFrame:
    """Compute accuracy and the macro and weighted averages of `compute_class_metrics` output.

    Additional aggregate expressions can be passed in ``also``.
    """
    return class_metrics_df.groupBy(*group_cols).agg(
        F.sum("support").alias("n_samples"),
        (F.sum("n_hits") / F.sum("support")).alias("accuracy"),
        *(F.avg(score).alias(f"macro_{name}") for name, score in SCORE_COLUMNS.items()),
        *(
            support_weighted(score).alias(f"weighted_{name}")
            for name, score in SCORE_COLUMNS.items()
        ),
        *also,
    )


def mark_champion(df: DataFrame, score: str, tiebreak_col: str) -> DataFrame:
    """Flag the top-scoring row as ``is_champion``, breaking ties by lowest ``tiebreak_col``."""
    best_score = df.agg(F.max(score)).scalar()
    champion_key = (
        df.where(F.col(score) >= best_score - CHAMPION_TOLERANCE)
        .agg(F.min(tiebreak_col))
        .scalar()
    )
    return df.withColumn("is_champion", F.col(tiebreak_col) == champion_key)
