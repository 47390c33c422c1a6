"""Test the CLI end to end, from landing files to predictions."""

import shutil
from unittest.mock import patch

import pytest

from scorelake import cli
from scorelake.sources.landing import restore_landing_folder


@pytest.fixture
def run(spark, tmp_path):
    def run_command(line):
        return cli.main(line.replace("@", f"{tmp_path}/").split(), spark)

    return run_command


def test_layers_can_be_built_individually(spark, small_dir, tmp_path, run):
    assert (
        run(
            f"ingest --landing {restore_landing_folder(spark, small_dir)} --bronze @bronze"
        )
        == 0
    )
    assert run("refine --bronze @bronze --silver @silver --skip-damaged") == 0
    weather_path = f"{small_dir}/climate_responses.parquet"
    assert run(f"score --silver @silver --gold @gold --weather {weather_path}") == 0
    assert run("publish --gold @gold --database from_cli --table scores") == 0
    # Simulate a new session, where the catalog is empty but the table's files still exist.
    spark.sql("DROP TABLE from_cli.scores")
    assert run("publish --gold @gold --database from_cli --table scores") == 0
    assert spark.table("from_cli.scores").where("credit_score > 0").count() > 0

    assert run("snapshot --gold @gold --tables @tables") == 0
    assert run("report rescore_samples --tables @tables --output @rescored") == 0
    changes = spark.read.parquet(f"{tmp_path}/rescored").select("changed").collect()
    assert changes == [(False,)] * spark.table("from_cli.scores").count()


@pytest.mark.slow
def test_trained_model_scores_tables_and_requests(spark, small_dir, tmp_path, run):
    samples_path = f"{small_dir}/labelled_fields.parquet"
    requests_path = f"{small_dir}/scoring_requests.parquet"
    assert run(f"train --samples {samples_path} --model @model --runs @runs") == 0
    assert (
        run(f"predict --samples {samples_path} --model @model --output @predicted") == 0
    )
    assert (
        run(f"answer --requests {requests_path} --model @model --output @answered") == 0
    )
    assert (
        run(
            f"assess --requests {requests_path} --model @model --log @log --output @assessed"
        )
        == 0
    )

    def count_rows(path):
        return spark.read.parquet(str(tmp_path / path)).count()

    assert count_rows("predicted") == count_rows(samples_path)
    assert count_rows("answered/answers") == count_rows("assessed") > 0


@pytest.mark.parametrize(
    "line, job",
    [
        (
            "run-layers --landing a --lake b --stop-after gold",
            "lakehouse.run_lakehouse",
        ),
        (
            "load-harvests --landing a --output b --quarantine c",
            "deliveries.load_harvests",
        ),
        (
            "export-schema --samples {} --data a --model b",
            "features.export_feature_schema",
        ),
        (
            "train-with-fallback --gold a --samples {} --model b",
            "training.train_from_first_source",
        ),
        (
            "retrain --samples {} --model a --data b --runs c --also d",
            "training.retrain",
        ),
        ("train-from-export --data a --model b", "training.train_from_export"),
        ("compare-models --samples {} --model b", "experiments.crown_champion"),
    ],
)
def test_commands_dispatch_to_jobs(small_dir, run, line, job):
    with patch(f"scorelake.plans.{job}", autospec=True) as mock_job:
        assert run(line.format(f"{small_dir}/labelled_fields.parquet")) == 0
    assert "b" in mock_job.call_args.args


def test_jdbc_settings_are_loaded_from_file(small_dir, tmp_path, run):
    # The URL and user are dummy values; no database connection is made.
    (tmp_path / "jdbc.json").write_text(
        '{"url": "jdbc:example://db.invalid/x", "user": "nobody"}'
    )
    gold_path = f"{small_dir}/labelled_fields.parquet"
    with patch("pyspark.sql.DataFrameWriter.jdbc") as mock_jdbc:
        assert run(f"publish --gold {gold_path} --jdbc @jdbc.json --table scores") == 0
    mock_jdbc.assert_called_once_with(
        "jdbc:example://db.invalid/x",
        "scores",
        mode="overwrite",
        properties={"user": "nobody"},
    )


def test_missing_input_logs_error_and_returns_nonzero_exit_code(run, caplog):
    assert run("try-weighted-vote --samples @nowhere") == 1
    assert "samples not found" in caplog.text


def test_reports_are_printed_or_written_to_parquet(
    spark, small_dir, tmp_path, run, capsys
):
    assert run(f"report loan_status_distribution --tables {small_dir}") == 0
    assert "STANDARD_ELIGIBLE" in capsys.readouterr().out
    assert run(f"report score_by_ph_band --tables {small_dir} --output @bands") == 0
    assert spark.read.parquet(f"{tmp_path}/bands").count() == 5


def test_stream_stops_after_processing_available_data(spark, small_dir, tmp_path, run):
    (tmp_path / "feed").mkdir()
    shutil.copy(f"{small_dir}/audit_lines.parquet", tmp_path / "feed")
    assert run("stream verdict-counts --feed @feed --output @counts") == 0
    assert spark.read.parquet(f"{tmp_path}/counts").count() > 0
