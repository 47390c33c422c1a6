"""Tests for exported files: CSV logs, run records, JSON documents and text reports."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scorelake.errors import OutputPathConflictError
from scorelake.plans import audit, features, holdout, monitoring, monitoring_sql
from scorelake.sources import schemas
from scorelake.sources.csv_tables import (
    append_csv,
    count_csv_records,
    read_csv,
    replace_csv,
)
from scorelake.sources.history_files import read_history_lines
from scorelake.sources.tables import read_table, replace_parquet
from tests.support import (
    assert_same_rows,
    collect_dicts,
    run_sql,
    session_settings,
    collect_tuples,
)

TEXTS = st.none() | st.text("\0 \t\r\n,\"\\#'é\u2028\ufeff😀aN", min_size=1)
NUMBERS = st.none() | st.floats(allow_nan=False)


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(
    rows=st.lists(
        st.tuples(TEXTS, NUMBERS, st.none() | st.datetimes(), TEXTS), min_size=60
    )
)
def test_csv_round_trip_preserves_rows(spark, tmp_path_factory, rows):
    output_dir = f"{tmp_path_factory.mktemp('csv')}/out"
    schema = "a string, b double, c timestamp_ntz, d string"
    replace_csv(spark.createDataFrame(rows, schema), output_dir)
    assert_same_rows(collect_tuples(read_csv(spark, output_dir, schema)), rows)


def test_append_leaves_existing_files_unchanged(spark, awkward_dir, tmp_path):
    log_df = read_table(spark, awkward_dir, "prediction_log")
    log_dir = tmp_path / "log"
    assert count_csv_records(spark, str(log_dir), schemas.PREDICTION_LOG) == 0
    append_csv(log_df, str(log_dir))
    initial_files = {path: path.read_bytes() for path in log_dir.glob("*.csv")}
    append_csv(log_df, str(log_dir))
    assert all(path.read_bytes() == content for path, content in initial_files.items())
    assert all(
        content.startswith(b'"entry_id","field_id"')
        for content in initial_files.values()
    )
    assert (
        count_csv_records(spark, str(log_dir), schemas.PREDICTION_LOG)
        == 2 * log_df.count()
    )


@pytest.mark.parametrize("n_entries", [0, 1, 2])
def test_batched_append_writes_all_rows_of_small_logs(
    spark, awkward_dir, tmp_path, n_entries
):
    log_df = (
        read_table(spark, awkward_dir, "prediction_log")
        .orderBy("entry_id")
        .limit(n_entries)
    )
    assert monitoring.append_in_batches(log_df, f"{tmp_path}/log").count() == n_entries


def test_audit_export_contains_parsed_entries(spark, awkward_dir, tmp_path):
    audit_df = audit.export_audit(
        read_table(spark, awkward_dir, "audit_lines"), f"{tmp_path}/audit"
    )
    assert_same_rows(
        collect_tuples(read_csv(spark, f"{tmp_path}/audit", audit_df.schema)),
        collect_tuples(audit_df),
    )


def test_history_line_order_is_preserved_across_file_splits(spark, tmp_path):
    lines = [f"10:00:00,APPROVED,{i}%" if i % 500 < 200 else "" for i in range(2_000)]
    (tmp_path / "history.csv").write_text("\n".join(lines) + "\n")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "256"}):
        actual = sorted(collect_tuples(read_history_lines(spark, str(tmp_path))))
    assert [text for _, _, text in actual] == lines
    assert len({line_id for line_id, _, _ in actual}) == len(lines)


@pytest.mark.parametrize("replace", [replace_csv, replace_parquet])
def test_overwrite_rejects_non_table_directory(spark, tmp_path, replace):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(OutputPathConflictError, match="notes.txt"):
        replace(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_feature_schema_json_matches_overwritten_export(spark, awkward_dir, tmp_path):
    samples_df = read_table(spark, awkward_dir, "labelled_fields")
    for _ in range(2):
        result_df = features.export_feature_schema(
            samples_df, f"{tmp_path}/data", f"{tmp_path}/model"
        )
    (metadata,) = collect_dicts(result_df)
    assert metadata.pop("n_rows") == samples_df.count()
    assert (
        json.loads((tmp_path / "model" / "feature_schema.json").read_text()) == metadata
    )


def test_inference_records_are_appended_across_runs(
    spark, awkward_dir, tmp_path, caplog
):
    log_df = read_table(spark, awkward_dir, "prediction_log")
    for _ in range(2):
        monitoring.record_inferences(log_df, str(tmp_path))
    n_records = len(run_sql(awkward_dir, monitoring_sql.INFERENCE_RUN_RECORDS)[1])
    runs = spark.read.parquet(str(tmp_path)).collect()
    assert len(runs) == 2 * n_records
    assert {run["env"] for run in runs} == {"production"}
    assert f"skipped {log_df.count() - n_records} entries" in caplog.text


def test_metrics_and_class_report_are_published(spark, medium_dir, tmp_path):
    tables = [
        read_table(spark, medium_dir, name)
        for name in ("holdout_scores", "labelled_fields")
    ]
    metrics = collect_dicts(holdout.publish_metrics(*tables, f"{tmp_path}/metrics"))
    metric_cols = ["accuracy", "weighted_f1"]
    published_df = spark.read.json(f"{tmp_path}/metrics").select(
        "model_name", *metric_cols
    )
    assert sorted(collect_tuples(published_df)) == sorted(
        (row["model_name"], *(round(row[name], 4) for name in metric_cols))
        for row in metrics
    )

    report = collect_dicts(holdout.publish_class_report(*tables, f"{tmp_path}/report"))
    lines = [
        line.split()
        for (line,) in collect_tuples(spark.read.text(f"{tmp_path}/report"))
    ]
    for row in report:
        assert [row["model_name"]] in lines
        assert [row["class_label"], str(row["support"])] in (
            line[:1] + line[-1:] for line in lines
        )
