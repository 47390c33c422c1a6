"""Streaming jobs that score and count incoming scoring requests.

Delivery is at-least-once and duplicates can arrive arbitrarily late, so these jobs keep every
request ID in state. On a cluster, use the RocksDB state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scorelake.domain import FEATURES
from scorelake.functions import advice
from scorelake.ml.classifier import Classifier
from scorelake.plans import serving
from scorelake.plans.requests import (
    REQUEST_KEY,
    is_accepted,
    count_missing_features,
    parse_requests,
)
from scorelake.runtime import materialize, create_scratch_dir
from scorelake.sources import schemas
from scorelake.streaming.feeds import deduplicate_stream, replay_table, start_job
from scorelake.streaming.sinks import KeyedTable, append_batch, read_appended_batches

PREDICTION_LOG = "prediction_log"


def start_scoring(
    deliveries: DataFrame, model_dir: str, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Append predictions for valid requests to the prediction log and quarantine rejected ones."""
    classifier = Classifier.load(deliveries.sparkSession, model_dir)

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        requests_df = materialize(batch_df)
        predictions_df = serving.to_prediction_log(
            serving.answer(requests_df, classifier)
        )
        append_batch(predictions_df, f"{output_dir}/{PREDICTION_LOG}", batch_id)
        append_batch(
            serving.get_rejected_requests(requests_df),
            f"{output_dir}/{serving.REJECTED}",
            batch_id,
        )

    deduplicated_df = deduplicate_stream(parse_requests(deliveries), REQUEST_KEY)
    return start_job(deduplicated_df, score_batch, output_dir, every)


def get_daily_counts_table(folder: str) -> KeyedTable:
    """Return the output table of `start_daily_counts`."""
    return KeyedTable(folder, ["request_day"])


def start_daily_counts(
    deliveries: DataFrame, table_dir: str, every: str | None = None
) -> StreamingQuery:
    """Upsert daily counts of total, rejected and incomplete requests, and of rule violations."""
    table = get_daily_counts_table(table_dir)
    conditions = {
        "n_requests": F.lit(True),
        "n_rejected": ~is_accepted(),
        "n_incomplete": is_accepted() & (count_missing_features() > 0),
        "n_acid": advice.ACID_SOIL_RULE.is_broken(),
        "n_dry": advice.DROUGHT_RULE.is_broken(),
        "n_low_nitrogen": advice.LOW_NITROGEN_RULE.is_broken(),
    }

    def upsert_counts(batch_df: DataFrame, batch_id: int) -> None:
        by_day = batch_df.groupBy(
            F.col("received_at").cast("date").alias("request_day")
        )
        counts_df = by_day.agg(
            *(F.count_if(cond).alias(name) for name, cond in conditions.items())
        )
        combined_by_day = table.with_stored(counts_df, batch_id).groupBy(*table.keys)
        table.upsert(
            combined_by_day.agg(*(F.sum(name).alias(name) for name in conditions)),
            batch_id,
        )

    deduplicated_df = deduplicate_stream(
        parse_requests(deliveries.drop("field_id")), REQUEST_KEY
    )
    return start_job(deduplicated_df, upsert_counts, table_dir, every)


def score_requests_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the scoring requests through a saved model and return the prediction log."""
    model_dir = serving.deploy_starter_model(spark, data_dir)
    output_dir = create_scratch_dir(spark, "log")
    start_scoring(
        _replay_scoring_requests(spark, data_dir), model_dir, output_dir
    ).awaitTermination()
    return read_appended_batches(spark, f"{output_dir}/{PREDICTION_LOG}").select(
        F.col("entry_id").alias(REQUEST_KEY),
        *FEATURES,
        "target_label",
        F.col("confidence").cast("double"),
        "logged_at",
    )


def request_advisories_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the scoring requests and return the daily counts."""
    table_dir = create_scratch_dir(spark, "daily-counts")
    start_daily_counts(
        _replay_scoring_requests(spark, data_dir), table_dir
    ).awaitTermination()
    return get_daily_counts_table(table_dir).read(spark)


def _replay_scoring_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay_table(spark, data_dir, "scoring_requests", schemas.SCORING_REQUESTS)
