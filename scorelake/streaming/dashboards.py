"""Streaming jobs that maintain dashboard tables from the prediction log and history files.

Late data must always be counted, so these jobs set no watermark. State is limited to one small
row per key, and each micro-batch is partially aggregated before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.internal import InternalFunction
from pyspark.sql.streaming import StreamingQuery

from scorelake.functions import verdicts
from scorelake.functions.numbers import array_mean
from scorelake.plans import audit
from scorelake.plans.monitoring import ENTRY_KEY, TREND_LENGTH
from scorelake.runtime import create_scratch_dir
from scorelake.sources import schemas
from scorelake.streaming.feeds import replay_table, start_job
from scorelake.streaming.sinks import KeyedTable


def get_hourly_kpis_table(folder: str) -> KeyedTable:
    """Return the output table of `start_hourly_kpis`."""
    return KeyedTable(folder, ["hour_start", "decision"])


def get_field_table(folder: str) -> KeyedTable:
    """Return the output table of `start_latest_assessments` or `start_field_trends`."""
    return KeyedTable(folder, ["field_id"])


def get_verdict_counts_table(folder: str) -> KeyedTable:
    """Return the output table of `start_verdict_counts`."""
    return KeyedTable(folder, [audit.FILE, "verdict"])


def start_hourly_kpis(
    entries: DataFrame, table_dir: str, every: str | None = None
) -> StreamingQuery:
    """Upsert the entry count, mean confidence and risk-zone count per hour and decision."""
    decision = verdicts.decision(F.col("target_label")).alias("decision")
    kpis_df = (
        _with_confidence_percent(entries)
        .groupBy(F.window("logged_at", "1 hour")["start"].alias("hour_start"), decision)
        .agg(
            F.count("*").alias("n_entries"),
            F.avg("percent").alias("mean_confidence"),
            F.count_if(F.col("percent") < verdicts.RISK_ZONE_THRESHOLD).alias(
                "n_risk_zone"
            ),
        )
    )
    return start_job(kpis_df, get_hourly_kpis_table(table_dir).upsert, table_dir, every)


def start_latest_assessments(
    entries: DataFrame, table_dir: str, every: str | None = None
) -> StreamingQuery:
    """Upsert each field's latest graded assessment by entry ID, regardless of arrival order."""
    assessment = F.struct(ENTRY_KEY, "target_label", "logged_at", "percent")
    latest_df = (
        _with_confidence_percent(entries)
        .dropna(subset=["field_id", "percent"])
        .where(verdicts.is_verdict(F.col("target_label")))
        .groupBy("field_id")
        .agg(
            F.max_by(assessment, ENTRY_KEY).alias("latest"),
            F.count("*").alias("n_assessments"),
        )
        .select("field_id", "latest.*", "n_assessments")
        .withColumn("badge", verdicts.grade(F.col("percent"), F.col("target_label")))
        .select(
            "field_id",
            ENTRY_KEY,
            "target_label",
            "logged_at",
            "badge.score",
            "badge.grade",
            "n_assessments",
        )
    )
    return start_job(latest_df, get_field_table(table_dir).upsert, table_dir, every)


def start_field_trends(
    entries: DataFrame, table_dir: str, every: str | None = None
) -> StreamingQuery:
    """Upsert each field's last 20 (entry ID, percent) pairs, to be read with `field_trends`.

    The pairs are held in the state store, so a micro-batch reads only the fields it contains.
    Spark's bounded top-k aggregate reduces hot keys before the shuffle.
    """
    latest_entries = InternalFunction.collect_top_k(
        F.struct(ENTRY_KEY, "percent"), TREND_LENGTH, False
    )
    valid_df = (
        _with_confidence_percent(entries)
        .select("field_id", ENTRY_KEY, "percent")
        .dropna()
    )
    trends_df = valid_df.groupBy("field_id").agg(
        F.sort_array(latest_entries).alias("latest")
    )
    return start_job(trends_df, get_field_table(table_dir).upsert, table_dir, every)


def field_trends(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return each field's confidence trend, oldest first, with its mean and risk-zone count."""
    trend = F.col("latest.percent")
    risk_zone_values = F.filter(
        trend, lambda percent: percent < verdicts.RISK_ZONE_THRESHOLD
    )
    trends_df = get_field_table(table_dir).read(spark)
    return trends_df.select(
        "field_id",
        F.element_at("latest", -1)[ENTRY_KEY].alias("last_entry_id"),
        trend.alias("trend"),
        array_mean(trend).alias("mean_confidence"),
        F.size(risk_zone_values).alias("n_risk_zone"),
    )


def start_verdict_counts(
    lines: DataFrame, table_dir: str, every: str | None = None
) -> StreamingQuery:
    """Upsert the line count and mean confidence per history file and verdict."""
    table = get_verdict_counts_table(table_dir)
    entries_df = audit.parse_audit_entries(lines)
    counts_df = entries_df.groupBy(*table.keys).agg(
        F.count("*").alias("n_lines"),
        F.avg("confidence").alias("mean_confidence"),
        F.max(audit.LINE).alias("last_line_id"),
    )
    return start_job(counts_df, table.upsert, table_dir, every)


def hourly_kpis_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the prediction log and return the hourly KPIs per decision."""
    table_dir = create_scratch_dir(spark, "hourly-kpis")
    start_hourly_kpis(
        _replay_prediction_log(spark, data_dir), table_dir
    ).awaitTermination()
    return get_hourly_kpis_table(table_dir).read(spark)


def latest_assessment_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the prediction log and return each field's latest graded assessment."""
    table_dir = create_scratch_dir(spark, "assessments")
    start_latest_assessments(
        _replay_prediction_log(spark, data_dir), table_dir
    ).awaitTermination()
    return get_field_table(table_dir).read(spark)


def reliability_trend_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the prediction log and return the confidence of each field's last 20 predictions."""
    table_dir = create_scratch_dir(spark, "trends")
    start_field_trends(
        _replay_prediction_log(spark, data_dir), table_dir
    ).awaitTermination()
    return field_trends(spark, table_dir)


def audit_verdicts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the history lines and return each file's verdict distribution."""
    lines = replay_table(spark, data_dir, "audit_lines", schemas.AUDIT_LINES)
    table_dir = create_scratch_dir(spark, "verdicts")
    start_verdict_counts(lines, table_dir).awaitTermination()
    return get_verdict_counts_table(table_dir).read(spark)


def _with_confidence_percent(entries: DataFrame) -> DataFrame:
    return entries.withColumn(
        "percent", verdicts.confidence_percent(F.col("confidence"))
    )


def _replay_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay_table(spark, data_dir, "prediction_log", schemas.PREDICTION_LOG)
