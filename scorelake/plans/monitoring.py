"""Prediction logging and model monitoring reports."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake.domain import FEATURES
from scorelake.functions import verdicts
from scorelake.functions.numbers import parse_decimal
from scorelake.functions.text import trim_ascii
from scorelake.operators.columns import with_columns_no_pushdown
from scorelake.operators.distributions import (
    compute_box_plot_statistics,
    flag_iqr_outliers,
)
from scorelake.operators.profiling import value_counts
from scorelake.operators.scoring import rescale_fractions
from scorelake.runtime import materialize, create_scratch_dir
from scorelake.sources import schemas
from scorelake.sources.csv_tables import append_csv, count_csv_records, read_csv
from scorelake.sources.runs import append_runs
from scorelake.sources.tables import read_parquet, read_prediction_log

log = logging.getLogger(__name__)

ENTRY_KEY = "entry_id"
TREND_LENGTH = 20
ENVIRONMENT = "production"


def append_in_batches(
    entries: DataFrame, log_dir: str, n_batches: int = 3
) -> DataFrame:
    """Append entries to a CSV log and return the full log.

    Entries are written in separately committed batches, lowest IDs first.
    """
    spark = entries.sparkSession
    min_id, max_id = entries.agg(F.min(ENTRY_KEY), F.max(ENTRY_KEY)).first()
    bucket = F.width_bucket(ENTRY_KEY, F.lit(min_id), F.lit(max_id), F.lit(n_batches))
    for batch_no in range(1, n_batches + 1):
        append_csv(
            entries.where(F.least(bucket, F.lit(n_batches)) == batch_no), log_dir
        )
    log.info(
        "the log holds %d records",
        count_csv_records(spark, log_dir, schemas.PREDICTION_LOG),
    )
    return read_csv(spark, log_dir, schemas.PREDICTION_LOG)


def with_chart_confidence(entries: DataFrame) -> DataFrame:
    """Add the ``confidence_pct`` column used by the charts.

    Only plain numbers are parsed. If none exceeds 1, they are rescaled from fractions to percent.
    """
    parsed = entries.withColumn(
        "confidence_pct", parse_decimal(trim_ascii(F.col("confidence")))
    )
    return rescale_fractions(parsed, "confidence_pct")


def get_entries_for_review(
    entries: DataFrame, threshold: float = verdicts.REVIEW_THRESHOLD
) -> DataFrame:
    """Return entries whose confidence is unparseable or below ``threshold``.

    The ``reason`` column is set to ``unreadable`` or ``uncertain``, respectively.
    """
    confidence_pct = F.col("confidence_pct")
    return (
        entries.withColumn(
            "confidence_pct", verdicts.confidence_percent(F.col("confidence"))
        )
        .where(F.coalesce(confidence_pct < threshold, F.lit(True)))
        .withColumn(
            "reason",
            F.when(confidence_pct.isNull(), "unreadable").otherwise("uncertain"),
        )
    )


def record_inferences(entries: DataFrame, runs_dir: str) -> None:
    """Append one run per entry to the run table.

    Entries without a parseable confidence are skipped with a warning.
    """
    logged_at = F.col("logged_at")
    score = verdicts.parse_confidence(F.col("confidence"))
    # Avoid date_format: it converts via the session time zone and shifts times in a DST gap.
    hhmmss = (
        F.hour(logged_at) * 10_000 + F.minute(logged_at) * 100 + F.second(logged_at)
    )
    run_name = F.concat(F.lit("Inference_"), F.lpad(hhmmss.cast("string"), 6, "0"))
    records = with_columns_no_pushdown(entries, confidence_score=score).select(
        ENTRY_KEY,
        run_name.alias("run_name"),
        *FEATURES,
        "confidence_score",
        F.col("target_label").alias("verdict"),
        F.lit(ENVIRONMENT).alias("env"),
        logged_at,
    )
    append_runs(records.where(F.col("confidence_score").isNotNull()), runs_dir)

    confidence_counts = entries.groupBy("confidence").count()
    if n_skipped := confidence_counts.agg(
        F.sum(F.when(score.isNull(), F.col("count")))
    ).first()[0]:
        log.warning("skipped %d entries without a readable confidence", n_skipped)


def prediction_log_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the predictions to a CSV log in batches and read them back."""
    log_dir = f"{create_scratch_dir(spark, 'log')}/csv"
    return append_in_batches(read_prediction_log(spark, data_dir), log_dir)


def review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predictions that need manual review due to low or unparseable confidence."""
    queue = get_entries_for_review(read_prediction_log(spark, data_dir))
    return queue.select(
        ENTRY_KEY, "field_id", "target_label", "confidence_pct", "reason"
    )


def decision_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, share and number of distinct spellings for each decision."""
    entries = read_prediction_log(spark, data_dir)
    return (
        entries.groupBy("target_label")
        .count()
        .groupBy(verdicts.decision(F.col("target_label")).alias("decision"))
        .agg(
            F.sum("count").alias("n_entries"),
            F.count("target_label").alias("n_spellings"),
        )
        .withColumn(
            "entry_share", F.col("n_entries") / entries.agg(F.count("*")).scalar()
        )
        .select("decision", "n_entries", "entry_share", "n_spellings")
    )


def verdict_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank raw verdict strings by frequency and map each to its normalised decision."""
    counts = value_counts(read_prediction_log(spark, data_dir), "target_label")
    renamed = counts.withColumnsRenamed({"n_rows": "n_entries", "share": "entry_share"})
    return renamed.withColumn("decision", verdicts.decision(F.col("target_label")))


def reliability_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confidence percentage and risk zone flag for the latest 20 predictions."""
    entries = with_chart_confidence(read_prediction_log(spark, data_dir))
    latest = entries.orderBy(F.desc(ENTRY_KEY)).limit(TREND_LENGTH)
    oldest_first = F.sort_array(
        F.collect_list(F.struct(ENTRY_KEY, "logged_at", "confidence_pct"))
    )
    return (
        latest.agg(oldest_first.alias("trend"))
        .select(F.posexplode("trend").alias("no", "entry"))
        .select((F.col("no") + 1).alias("trend_no"), "entry.*")
        .withColumn(
            "in_risk_zone", F.col("confidence_pct") < verdicts.RISK_ZONE_THRESHOLD
        )
    )


def confidence_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics for logged confidence and the count of unparseable values."""
    confidence_counts = materialize(
        read_prediction_log(spark, data_dir).groupBy("confidence").count()
    )
    stats = compute_box_plot_statistics(
        with_chart_confidence(confidence_counts), "confidence_pct", frequency="count"
    )
    n_unparsed = F.coalesce(
        confidence_counts.agg(F.sum("count")).scalar(), F.lit(0)
    ) - F.col("n_values")
    return stats.select("n_values", n_unparsed.alias("n_unread"), *stats.columns[1:])


def confidence_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predictions whose confidence is outside the IQR fences, labelled low or high."""
    entries = with_chart_confidence(read_prediction_log(spark, data_dir))
    output_columns = [ENTRY_KEY, "field_id", "target_label"]
    outliers = flag_iqr_outliers(entries, "confidence_pct").where("is_outlier")
    side = F.when(F.col("value") < F.col("median"), "low").otherwise("high")
    return outliers.select(
        *output_columns, F.col("value").alias("confidence_pct"), side.alias("side")
    )


def inference_run_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write logged predictions to a scratch run table and return the tracking records."""
    runs_dir = create_scratch_dir(spark, "runs")
    record_inferences(read_prediction_log(spark, data_dir), runs_dir)
    return read_parquet(spark, runs_dir).drop("logged_at")
