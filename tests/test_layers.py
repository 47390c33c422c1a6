"""Tests for the output, error handling and logging of the silver, gold and warehouse jobs."""

import logging
import shutil

import pyarrow.parquet as pq
import pytest

from scorelake.errors import EmptyResultError, MissingInputError
from scorelake.plans import gold, imagery, lakehouse, publishing, silver
from scorelake.sources.landing import restore_landing_folder
from scorelake.sources.warehouse import CatalogWarehouse
from tests.support import (
    assert_same_rows,
    collect_dicts,
    stored_records,
    collect_tuples,
    write_table,
)

SILVER_INPUT_SCHEMA = (
    "field_id string, yield double, climate_1_pr double, soil_phh2o_5_15cm_mean double, "
    "soil_nitrogen_5_15cm_mean double, soil_ocd_5_15cm_mean double"
)


@pytest.fixture
def warehouse(tmp_path):
    return CatalogWarehouse(f"db_{tmp_path.name}", str(tmp_path / "warehouse"))


def test_normalize_schema_lowercases_names_coalesces_variants_and_parses_numbers(spark):
    raw_df = spark.createDataFrame(
        [("007", "1.5", None, "3 t", "x"), ("b", None, "2", "4", "y")],
        ["Field_ID", "SOIL_a-b_mean", "soil_a_b_mean", "Yield", "_source_file"],
    )
    assert collect_dicts(silver.normalize_schema(raw_df)) == [
        {"field_id": "007", "soil_a_b_mean": 1.5, "yield": None},
        {"field_id": "b", "soil_a_b_mean": 2.0, "yield": 4.0},
    ]


def test_extra_string_columns_pass_through_silver_without_affecting_gold(spark):
    extra_cols = {
        "soil_type": "loam",
        "home_province": "Kivu",
        "climate_zone": "Aw",
        "_note": "new",
    }
    schema = ", ".join(
        [SILVER_INPUT_SCHEMA, *(f"{name} string" for name in extra_cols)]
    )
    row = ("a", 2.0, 50.0, 60.0, 1.0, 1.0, *extra_cols.values())
    normalized_df = silver.normalize_schema(spark.createDataFrame([row], schema))
    assert collect_tuples(normalized_df) == [row]
    assert collect_tuples(
        gold.score_fields(normalized_df, 0.0).select("final_precipitation")
    ) == [(35.0,)]


def test_empty_silver_raises_and_preserves_existing_table(spark, awkward_dir, tmp_path):
    silver_dir = str(tmp_path / "silver")
    unmatched_dir = shutil.copytree(awkward_dir, tmp_path / "in")
    bronze_tables = silver.BronzeTables.in_folder(awkward_dir)
    before = collect_tuples(silver.build_silver(spark, bronze_tables, silver_dir))
    write_table(unmatched_dir, "field_images", [("nobody", 1, None)], like=awkward_dir)
    with pytest.raises(EmptyResultError):
        silver.build_silver(
            spark, silver.BronzeTables.in_folder(str(unmatched_dir)), silver_dir
        )
    assert_same_rows(collect_tuples(spark.read.parquet(silver_dir)), before)


def test_score_equal_to_threshold_gets_lower_status(spark):
    rows = [
        ("best", 8.0, 100.0, 70.0, 1.0, 10.0),
        ("eighty", 4.0, 100.0, 70.0, 1.0, 10.0),
        ("fifty", 1.0, 100.0, 35.0, 1.0, 10.0),
        ("no yield", None, 100.0, 70.0, 1.0, 10.0),
    ]
    scored_df = gold.score_fields(
        spark.createDataFrame(rows, SILVER_INPUT_SCHEMA), recent_rain=0.0
    )
    assert collect_tuples(
        scored_df.select("field_id", "credit_score", "loan_status")
    ) == [
        ("best", 100.0, "PREMIUM_ELIGIBLE"),
        ("eighty", 80.0, "STANDARD_ELIGIBLE"),
        ("fifty", 50.0, "HIGH_RISK"),
        ("no yield", None, "HIGH_RISK"),
    ]


def test_score_is_null_when_column_maximum_is_zero(spark):
    silver_df = spark.createDataFrame(
        [("a", 0.0, 50.0, 60.0, None, None)], SILVER_INPUT_SCHEMA
    )
    assert collect_tuples(
        gold.score_fields(silver_df, 3.5).select("credit_score", "loan_status")
    ) == [(None, "HIGH_RISK")]


def test_missing_input_column_is_treated_as_null(spark, caplog):
    silver_df = spark.createDataFrame(
        [("a", 2.0, 50.0, 60.0, 1.0, 1.0)], SILVER_INPUT_SCHEMA
    )
    scored_df = gold.score_fields(silver_df.drop("soil_ocd_5_15cm_mean"), 3.5)
    assert collect_tuples(scored_df.select("organic_matter", "credit_score")) == [
        (None, 100.0)
    ]
    assert "silver has no soil_ocd_5_15cm_mean" in caplog.text


@pytest.mark.parametrize("responses", [[], [(1, 1, None, "{")]], ids=["none", "broken"])
def test_gold_warns_when_using_fallback_rainfall(
    spark, awkward_dir, tmp_path, caplog, responses
):
    caplog.set_level(logging.INFO, "scorelake")
    silver_df = spark.createDataFrame(
        [("a", 2.0, 100.0, 60.0, 1.0, 1.0)], SILVER_INPUT_SCHEMA
    )
    silver_df.write.parquet(f"{tmp_path}/silver")
    write_table(tmp_path, "climate_responses", responses, like=awkward_dir)
    weather_path = f"{tmp_path}/climate_responses.parquet"
    gold_df = gold.build_gold(
        spark, f"{tmp_path}/silver", f"{tmp_path}/new/gold", weather_path
    )
    assert gold_df.first()["final_precipitation"] == pytest.approx(
        0.7 * 100 + 0.3 * 3.5
    )
    assert "falling back" in caplog.text
    assert "mean credit score 100.0" in caplog.text


def test_publish_overwrites_data_and_schema(spark, awkward_dir, warehouse):
    gold_dir = gold.rebuild_gold(spark, awkward_dir)
    expected = collect_tuples(spark.read.parquet(gold_dir))
    warehouse.replace(publishing.FACT_TABLE, spark.range(5))
    for _ in range(2):
        assert publishing.publish_gold(spark, gold_dir, warehouse) == len(expected)
    for table in publishing.SCORING_TABLES:
        assert_same_rows(collect_tuples(warehouse.read(spark, table)), expected)


def test_publish_without_gold_raises_and_leaves_warehouse_unchanged(
    spark, tmp_path, warehouse
):
    warehouse.replace(publishing.FACT_TABLE, spark.range(5))
    with pytest.raises(MissingInputError, match="gold table"):
        publishing.publish_gold(spark, f"{tmp_path}/gold", warehouse)
    assert warehouse.read(spark, publishing.FACT_TABLE).count() == 5


def test_pipeline_resumes_after_each_layer(spark, small_dir, tmp_path, warehouse):
    landing_dir = restore_landing_folder(spark, small_dir)
    weather_path = f"{small_dir}/climate_responses.parquet"

    def run_pipeline(**options):
        lake_dir = f"{tmp_path}/lake"
        return lakehouse.run_lakehouse(
            spark, landing_dir, lake_dir, warehouse, weather_path, **options
        )

    for layer in lakehouse.LAYERS:
        assert run_pipeline(stop_after=layer) == [layer]
    full_run_rows = collect_tuples(lakehouse.lakehouse_end_to_end(spark, small_dir))
    assert_same_rows(
        collect_tuples(warehouse.read(spark, publishing.FINAL_TABLE)), full_run_rows
    )

    assert run_pipeline(stop_after="bronze") == ["bronze"]
    assert run_pipeline(stop_after="bronze") == []
    assert run_pipeline(stop_after="bronze", from_scratch=True) == ["bronze"]
    landing_dir = restore_landing_folder(spark, small_dir)
    assert run_pipeline(stop_after="bronze") == ["bronze"]


def test_corrupt_batches_are_logged_and_skipped_entirely(
    spark, medium_dir, tmp_path, caplog
):
    batch_dir = tmp_path / "batches with + and %20"
    (batch_dir / "deep").mkdir(parents=True)
    images = pq.read_table(f"{medium_dir}/field_images.parquet")
    pq.write_table(images, batch_dir / "deep" / "all.parquet", row_group_size=100)
    valid_bytes = (batch_dir / "deep" / "all.parquet").read_bytes()
    # Simulate corruption: truncate one file, and zero a byte range after the first rows of another.
    (batch_dir / "cut.parquet").write_bytes(valid_bytes[: len(valid_bytes) // 2])
    (batch_dir / "a hole.parquet").write_bytes(
        valid_bytes[:100_000] + bytes(40_000) + valid_bytes[140_000:]
    )
    empty_files = [f"empty {i}.parquet" for i in range(25)]
    for name in empty_files:
        (batch_dir / name).touch()
    for name in ("copy.bak", "_second.parquet", ".third.parquet"):
        (batch_dir / name).write_bytes(valid_bytes)

    summaries = collect_dicts(imagery.summarise_image_batches(spark, str(batch_dir)))
    n_images = len(stored_records(medium_dir, "field_images"))
    assert sum(batch["n_images"] for batch in summaries) == 3 * n_images
    assert all(
        name in caplog.text for name in ["cut.parquet", "a hole.parquet", *empty_files]
    )


def test_warehouse_refresh_drops_temporary_database(spark, small_dir):
    before = spark.catalog.listDatabases()
    assert not publishing.warehouse_refresh(spark, small_dir).isEmpty()
    assert spark.catalog.listDatabases() == before
