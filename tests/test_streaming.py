"""Tests that streaming results are unaffected by restarts, crashes and out-of-order input."""

import os
import random
import time
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from scorelake.errors import MissingInputError
from scorelake.ml import recipes
from scorelake.ml.boosting import BoostedTreesEstimator
from scorelake.ml.learners import Forest, LogisticLearner
from scorelake.plans import bronze, preparation, requests_sql, serving, silver_sql
from scorelake.plans.silver import BronzeTables, build_silver, refine_batch
from scorelake.sources import schemas
from scorelake.sources.landing import restore_landing_folder
from scorelake.sources.tables import read_samples, read_table
from scorelake.streaming import (
    dashboards,
    dashboards_sql,
    feeds,
    intake,
    intake_sql,
    lake,
)
from scorelake.streaming.sinks import KeyedTable, read_appended_batches
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    stored_plans,
    collect_tuples,
)

FEED_SCHEMAS = {
    "landing_files": schemas.LANDING_FILES,
    "field_images": schemas.FIELD_IMAGES,
    "scoring_requests": schemas.SCORING_REQUESTS,
    "prediction_log": schemas.PREDICTION_LOG,
    "audit_lines": schemas.AUDIT_LINES,
}


@pytest.fixture
def run_roughly(spark, awkward_dir, tmp_path, monkeypatch):
    """Stream a shuffled table to a job as three files, stopping after each and crashing once.

    Each file's modification time is a month earlier than the previous one's. The crash is
    injected after the second micro-batch is written but before it is committed to the checkpoint.
    """
    crash_batch_ids = [1]

    def start_crashing_job(changes, write_batch, output_dir, every):
        def write_then_crash(batch, batch_id):
            write_batch(batch, batch_id)
            if batch_id in crash_batch_ids:
                raise RuntimeError(f"power cut in batch {crash_batch_ids.pop()}")

        return feeds.start_job(changes, write_then_crash, output_dir, every)

    for module in (dashboards, intake, lake):
        monkeypatch.setattr(module, "start_job", start_crashing_job)

    def run(table_name, start_query, *inputs):
        table = pq.read_table(f"{awkward_dir}/{table_name}.parquet")
        shuffled_indices = random.Random(1).sample(range(len(table)), len(table))
        source_dir = tmp_path / "feed"
        output = str(tmp_path / "output")
        source_dir.mkdir()

        def process_available_files():
            stream = feeds.read_parquet_stream(
                spark, str(source_dir), FEED_SCHEMAS[table_name]
            )
            start_query(stream, *inputs, output).awaitTermination()

        for part in range(3):
            pq.write_table(
                table.take(shuffled_indices[part::3]), source_dir / f"{part}.parquet"
            )
            os.utime(
                source_dir / f"{part}.parquet", (0, time.time() - part * 30 * 86_400)
            )
            if part in crash_batch_ids:
                with pytest.raises(StreamingQueryException, match="power cut"):
                    process_available_files()
            process_available_files()
        return output

    return run


def test_hourly_kpis_match_sql_after_recovery(spark, awkward_dir, run_roughly):
    table = dashboards.get_hourly_kpis_table(
        run_roughly("prediction_log", dashboards.start_hourly_kpis)
    )
    assert_matches_sql(
        table.read(spark), awkward_dir, dashboards_sql.HOURLY_KPIS_STREAM
    )


def test_latest_assessments_match_sql_after_recovery(spark, awkward_dir, run_roughly):
    output = run_roughly("prediction_log", dashboards.start_latest_assessments)
    table = dashboards.get_field_table(output)
    assert_matches_sql(
        table.read(spark), awkward_dir, dashboards_sql.LATEST_ASSESSMENT_UPSERT
    )


def test_field_trends_match_sql_after_recovery(spark, awkward_dir, run_roughly):
    output = run_roughly("prediction_log", dashboards.start_field_trends)
    trends = dashboards.field_trends(spark, output)
    assert_matches_sql(trends, awkward_dir, dashboards_sql.RELIABILITY_TREND_STREAM)


def test_verdict_counts_match_sql_after_recovery(spark, awkward_dir, run_roughly):
    table = dashboards.get_verdict_counts_table(
        run_roughly("audit_lines", dashboards.start_verdict_counts)
    )
    assert_matches_sql(
        table.read(spark), awkward_dir, dashboards_sql.AUDIT_VERDICTS_STREAM
    )


def test_daily_counts_match_sql_after_recovery(spark, awkward_dir, run_roughly):
    table = intake.get_daily_counts_table(
        run_roughly("scoring_requests", intake.start_daily_counts)
    )
    assert_matches_sql(
        table.read(spark), awkward_dir, intake_sql.REQUEST_ADVISORIES_STREAM
    )


def test_each_request_is_scored_or_rejected_exactly_once(
    spark, awkward_dir, run_roughly
):
    model_dir = serving.deploy_starter_model(spark, awkward_dir)
    output = run_roughly("scoring_requests", intake.start_scoring, model_dir)
    for table, comparison in ((intake.PREDICTION_LOG, "="), (serving.REJECTED, "<>")):
        written = read_appended_batches(spark, f"{output}/{table}")
        assert_matches_sql(
            written.select(written[0].alias("request_id")),
            awkward_dir,
            f"SELECT request_id FROM {requests_sql.PARSED_REQUESTS}"
            f" WHERE outcome {comparison} 'accepted'",
        )


def test_all_silver_columns_match_sql_after_recovery(spark, awkward_dir, run_roughly):
    output = run_roughly(
        "field_images", lake.start_silver, BronzeTables.in_folder(awkward_dir)
    )
    assert_matches_sql(
        read_appended_batches(spark, output), awkward_dir, silver_sql.SILVER_REFINE
    )


def test_streaming_and_batch_bronze_produce_same_silver(
    spark, awkward_dir, tmp_path, run_roughly
):
    stream_dir = run_roughly("landing_files", lake.start_bronze)
    batch_dir = f"{tmp_path}/loaded"
    manifest = bronze.ingest_bronze(
        spark, restore_landing_folder(spark, awkward_dir), batch_dir
    )
    streamed_manifest = read_appended_batches(
        spark, f"{stream_dir}/{bronze.MANIFEST_DIR}"
    )
    assert_same_rows(
        collect_tuples(streamed_manifest.select(manifest.columns)),
        collect_tuples(manifest),
    )
    silver_tables = [
        build_silver(spark, BronzeTables.ingested(folder), f"{folder}-silver")
        for folder in (stream_dir, batch_dir)
    ]
    assert_same_rows(
        *(
            collect_tuples(table.select(sorted(table.columns)))
            for table in silver_tables
        )
    )


def test_replay_splits_table_into_micro_batches(spark, small_dir, tmp_path):
    batch_sizes = []
    lines = feeds.replay_table(spark, small_dir, "audit_lines", schemas.AUDIT_LINES)
    query = feeds.start_job(
        lines, lambda batch, _: batch_sizes.append(batch.count()), str(tmp_path)
    )
    query.awaitTermination()
    assert len(batch_sizes) == 3 and sum(batch_sizes) == len(
        pq.read_table(f"{small_dir}/audit_lines.parquet")
    )


def test_keyed_table_reads_only_latest_snapshot_and_later_batches(spark, tmp_path):
    table = KeyedTable(str(tmp_path), ["key"], snapshot_interval=2)
    batches = [[("a", 1), ("b", 1)], [("a", None)], [("c", 3)], [("b", 4)]]
    for batch_id, changes in enumerate(batches):
        table.upsert(spark.createDataFrame(changes, "key string, value int"), batch_id)
    (tmp_path / "_batch=4").mkdir()

    current = table.read(spark)
    assert sorted(collect_tuples(current)) == [("a", None), ("b", 4), ("c", 3)]
    assert {path.split("/")[-2] for path in current.inputFiles()} == {
        "_batch=2",
        "_batch=3",
    }
    with pytest.raises(MissingInputError):
        replace(table, folder=f"{tmp_path}/nowhere").read(spark)


def test_keyed_table_removes_only_its_own_superseded_batches(spark, tmp_path):
    previous_run_table, table = (
        KeyedTable(str(tmp_path), ["id"], snapshot_interval=2) for _ in range(2)
    )
    for batch_id in range(7):
        changes = spark.range(batch_id, batch_id + 1).selectExpr("id", "1 AS value")
        (table if batch_id else previous_run_table).upsert(changes, batch_id)
    assert sorted(os.listdir(tmp_path)) == [f"_batch={i}" for i in (0, 4, 5, 6)]
    assert table.read(spark).count() == 7


def test_silver_batch_does_not_shuffle_stored_records(spark, small_dir):
    tables = BronzeTables.in_folder(small_dir)
    with stored_plans() as plans:
        joined = refine_batch(tables.read_images(spark), *tables.read_records(spark))
    scans = [plan for plan in plans if "FileScan parquet [field_id" in plan]
    assert len(scans) == 2 and not any("hashpartitioning" in plan for plan in scans)
    assert not joined.inputFiles()


def test_saved_ensemble_scores_stream_without_stalling_on_adversarial_bodies(
    spark, small_dir, tmp_path
):
    model_dir, source_dir, stream_dir, batch_dir = (
        str(tmp_path / name) for name in ("model", "feed", "live", "bulk")
    )
    recipe = replace(
        recipes.PRODUCTION,
        learners=(Forest(4, 4), BoostedTreesEstimator(3, 0.3, 2), LogisticLearner(20)),
    )
    samples = preparation.clean_samples(read_samples(spark, small_dir))
    recipe.fit(samples).classifier.save(spark, model_dir)
    # Synthetic bodies: one truncated inside a 1 MB string of escaped quotes, one with a duplicate key.
    members = ",".join(f'"name {i}":1' for i in range(100_000))
    truncated_body = '{"remark":"' + '\\"a' * 350_000
    duplicate_key_body = f'{{"features":{{{members},"name 0":2}}}}'
    adversarial = spark.createDataFrame(
        [(-1, truncated_body), (-2, duplicate_key_body)], "request_id long, body string"
    )
    requests = read_table(spark, small_dir, "scoring_requests")
    requests.unionByName(adversarial, allowMissingColumns=True).write.parquet(
        source_dir
    )

    start_time = time.monotonic()
    stream = feeds.read_parquet_stream(spark, source_dir, schemas.SCORING_REQUESTS)
    assert intake.start_scoring(stream, model_dir, stream_dir).awaitTermination(120)
    batch_predictions = serving.answer_requests(
        spark.read.parquet(source_dir), model_dir, batch_dir
    )
    assert time.monotonic() - start_time < 120
    logged = read_appended_batches(spark, f"{stream_dir}/{intake.PREDICTION_LOG}")
    assert_same_rows(
        collect_tuples(
            logged.selectExpr("entry_id", "target_label", "double(confidence)")
        ),
        collect_tuples(
            batch_predictions.select(
                "request_id", "predicted_label", "confidence_score"
            )
        ),
    )
    for output in (stream_dir, batch_dir):
        rejected = spark.read.parquet(f"{output}/{serving.REJECTED}").where(
            "request_id < 0"
        )
        assert collect_tuples(rejected.select("request_id", "outcome")) == [
            (-1, "bad_json")
        ]
