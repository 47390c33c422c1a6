"""Monitor feature drift and prediction quality by comparing the log with the labelled samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake.domain import FEATURES, HIGH_RISK, LABEL, SAMPLE_KEY
from scorelake.functions import verdicts
from scorelake.functions.text import contains_any
from scorelake.ml.scaler import Scaler
from scorelake.operators.classes import lookup_by_class
from scorelake.operators.columns import unpivot_columns
from scorelake.operators.joins import lookup_join
from scorelake.operators.ranking import with_running_totals
from scorelake.runtime import materialize
from scorelake.sources.tables import read_prediction_log, read_samples


def compute_weekly_drift(prediction_log: DataFrame, samples: DataFrame) -> DataFrame:
    """Compute the drift of logged values from the training distribution, per week and feature.

    ``mean_shift`` is in training standard deviations, ``n_outside`` counts values outside the
    training range, and ``ks_distance`` is the exact Kolmogorov-Smirnov distance. The CDF difference
    peaks at, or just below, one of the week's logged values, so the training CDF is computed once
    for all weeks.
    """
    feature = "column_name"
    value = F.col("value")
    n = F.col("n")
    week = F.trunc(F.to_date("logged_at"), "week").alias("week_start")
    dated_df = prediction_log.select(week, *FEATURES).dropna(subset=["week_start"])
    log_counts = unpivot_columns(dated_df, FEATURES, ["week_start"]).groupBy(
        "week_start", feature, value
    )
    log_counts = materialize(log_counts.agg(F.count("*").alias("n")))
    non_null_counts = log_counts.dropna()

    train_values = (
        unpivot_columns(samples, FEATURES).dropna().withColumn("n_trained", F.lit(1))
    )
    train_cdf = train_values.union(
        non_null_counts.select(feature, value, F.lit(0))
    ).groupBy(feature, value)
    train_cdf = train_cdf.agg(F.sum("n_trained").alias("n_trained"))
    train_cdf = with_running_totals(
        train_cdf, [feature], [value], {"trained": F.col("n_trained")}
    )
    weekly_cdf = with_running_totals(
        non_null_counts, ["week_start", feature], [value], {"seen": n}
    )

    def cdf_diff(log_cum_count: Column, train_cum_count: Column) -> Column:
        return F.abs(
            log_cum_count / F.col("seen_total")
            - train_cum_count / F.col("trained_total")
        )

    scaler = Scaler.fit(samples, FEATURES)
    mean_diff = F.sum(value * n) / F.sum(n) - lookup_by_class(
        feature, scaler.means, "double"
    )
    n_at_or_below = F.col("trained")
    n_below = F.col("trained") - F.col("n_trained")
    is_out_of_range = (n_at_or_below == 0) | (n_below == F.col("trained_total"))
    distance = F.greatest(
        cdf_diff(F.col("seen"), n_at_or_below), cdf_diff(F.col("seen") - n, n_below)
    )
    drift_df = (
        weekly_cdf.join(train_cdf.where("trained_total > 0"), [feature, "value"])
        .groupBy("week_start", feature)
        .agg(
            (mean_diff / lookup_by_class(feature, scaler.deviations, "double")).alias(
                "mean_shift"
            ),
            F.sum(F.when(is_out_of_range, n).otherwise(0)).alias("n_outside"),
            F.max(distance).alias("ks_distance"),
        )
    )
    weekly_counts = log_counts.groupBy("week_start", feature).agg(
        F.sum(F.when(value.isNull(), 0).otherwise(n)).alias("n_values"),
        F.sum(F.when(value.isNull(), n).otherwise(0)).alias("n_missing"),
    )
    return weekly_counts.join(
        drift_df, ["week_start", feature], "left"
    ).withColumnRenamed(feature, "feature")


def compute_daily_feedback(prediction_log: DataFrame, samples: DataFrame) -> DataFrame:
    """Compute daily confusion counts, precision and recall for logged high-risk predictions.

    The ground truth is the status of each field's latest labelled sample.
    """
    latest_labels = (
        samples.dropna(subset=["field_id", LABEL])
        .groupBy("field_id")
        .agg(F.max_by(F.col(LABEL) == HIGH_RISK, SAMPLE_KEY).alias("is_positive"))
    )
    prediction = F.col("target_label")
    flagged = F.when(
        verdicts.is_verdict(prediction),
        contains_any(prediction, verdicts.REJECTION_WORDS),
    )
    day = F.to_date("logged_at").alias("log_day")
    # Pre-aggregate to limit join skew: even a hot field_id has at most three rows per day.
    grouped = prediction_log.dropna(subset=["logged_at"]).groupBy(
        day, "field_id", flagged.alias("flagged")
    )
    is_flagged = F.col("flagged")
    is_positive = F.col("is_positive")
    outcomes = {
        "n_entries": F.lit(True),
        "n_caught": is_flagged & is_positive,
        "n_false_alarms": is_flagged & ~is_positive,
        "n_missed": ~is_flagged & is_positive,
        "n_cleared": ~is_flagged & ~is_positive,
        "n_unjudged": is_flagged.isNull() | is_positive.isNull(),
    }

    def count_outcome(name: str) -> Column:
        return F.sum(F.when(outcomes[name], F.col("count")).otherwise(0)).alias(name)

    def true_positive_ratio(error_col: str) -> Column:
        return F.zeroifnull(
            F.try_divide("n_caught", F.col("n_caught") + F.col(error_col))
        )

    joined_df = lookup_join(grouped.count(), latest_labels, ["field_id"], "left")
    daily_df = joined_df.groupBy("log_day").agg(*map(count_outcome, outcomes))
    return daily_df.withColumns(
        {
            "risk_precision": true_positive_ratio("n_false_alarms"),
            "risk_recall": true_positive_ratio("n_missed"),
        }
    )


def input_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the weekly drift of each logged feature from the training data."""
    return compute_weekly_drift(
        read_prediction_log(spark, data_dir), read_samples(spark, data_dir)
    )


def logged_verdict_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily high-risk confusion counts, precision and recall for logged predictions."""
    return compute_daily_feedback(
        read_prediction_log(spark, data_dir), read_samples(spark, data_dir)
    )
