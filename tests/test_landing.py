"""Tests for bronze ingestion and landing file readers, checked against plain Python parsing."""

import csv
import io
import re
from collections import Counter, defaultdict
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from scorelake.errors import EmptyResultError, MissingInputError
from scorelake.plans import bronze, deliveries, gold_sql, lakehouse
from scorelake.plans.common_sql import DECIMAL_PATTERN, MEASUREMENT_COLUMNS
from scorelake.sources.delivered_arrays import read_images
from scorelake.sources.delivered_csv import _read_split, read_records
from scorelake.sources.files import FileSet
from scorelake.sources.landing import restore_landing_folder
from scorelake.streaming.lake import bronze_ingest_stream
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_dicts,
    stored_records,
    collect_tuples,
    write_table,
)


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def delivered(data_dir, pattern=".*"):
    files = stored_records(data_dir, "landing_files")
    return {
        f["file_path"]: f["file_bytes"]
        for f in files
        if re.fullmatch(pattern, f["file_path"])
    }


def parse_csv(content):
    rows = [
        row for row in csv.reader(io.StringIO(content.decode("utf-8-sig"), "")) if row
    ]
    return [name.lower() for name in (rows or [[]])[0]], rows[1:]


def parse_image(content):
    try:
        image = np.load(io.BytesIO(content))
    except Exception:
        return None
    return image if image.ndim == 3 and image.dtype.kind in "iuf" else None


def parse_decimal(cell):
    return float(cell) if re.fullmatch(DECIMAL_PATTERN, cell) else None


def parse_integer(cell, bits):
    is_valid = re.fullmatch("[+-]?[0-9]+", cell) and -(2 ** (bits - 1)) <= int(
        cell
    ) < 2 ** (bits - 1)
    return int(cell) if is_valid else None


def expected_images(data_dir):
    for path, content in delivered(
        data_dir, r"[^/]+/image_arrays_train/[^/]*\.npy"
    ).items():
        if (image := parse_image(content)) is not None:
            pixels = np.where(np.isnan(image), None, image.astype(float)).tolist()
            yield path, Path(path).name.split(".")[0], *image.shape, pixels


def expected_manifest(data_dir):
    for path, content in delivered(data_dir).items():
        _, *path_parts = path.split("/")
        if len(path_parts) == 1 and path.endswith(".csv"):
            yield path, "table", f"tabular/{path_parts[0][:-4]}", len(
                parse_csv(content)[1]
            )
        elif len(path_parts) == 1 and path.endswith(".txt"):
            yield path, "text", f"metadata/{path}", 1
        elif path_parts[:-1] != ["image_arrays_train"] or not path.endswith(".npy"):
            yield path, "ignored", None, 0
        elif parse_image(content) is None:
            yield path, "rejected", None, 0
        else:
            yield path, "image", "images/image_arrays_train", 1


def test_manifest_lists_every_file(spark, data_dir):
    manifest = collect_tuples(bronze.bronze_ingest(spark, data_dir))
    assert_same_rows(manifest, list(expected_manifest(data_dir)))


def test_bronze_matches_manifest_after_rerun(spark, awkward_dir, tmp_path):
    landing_dir = restore_landing_folder(spark, awkward_dir)
    bronze_dir = tmp_path / "new/bronze"
    bronze.ingest_bronze(spark, landing_dir, str(bronze_dir))
    manifest = collect_dicts(bronze.ingest_bronze(spark, landing_dir, str(bronze_dir)))

    expected_counts = Counter()
    for file in manifest:
        if file["kind"] == "text":
            copied_bytes = (bronze_dir / file["target"]).read_bytes()
            assert copied_bytes == delivered(awkward_dir)[file["file_path"]]
        elif file["kind"] == "table":
            expected_counts[
                bronze.get_table_folder(file["target"].partition("/")[2])
            ] += file["n_records"]
        elif file["kind"] == "image":
            expected_counts[file["target"]] += 1
    assert len(expected_counts) == 6
    assert {
        t: spark.read.parquet(str(bronze_dir / t)).count() for t in expected_counts
    } == expected_counts

    rejected_paths = pq.read_table(bronze_dir / bronze.REJECTED)[
        "file_path"
    ].to_pylist()
    assert sorted(rejected_paths) == sorted(
        f["file_path"] for f in manifest if f["kind"] == "rejected"
    )
    harvests = pq.read_table(bronze_dir / "tabular" / "Train").to_pylist()
    assert [row["yield"] for row in harvests if row["extra"] == "x"] == ["7.5", "7.5"]


def test_images_are_stored_in_snappy_batches_of_bounded_size(
    spark, awkward_dir, tmp_path
):
    content = delivered(awkward_dir)["d1/image_arrays_train/A.npy"]
    files = [(f"d/image_arrays_train/{i}.npy", content) for i in range(600)]
    files_df = spark.createDataFrame(
        files, "file_path string, file_bytes binary"
    ).coalesce(1)
    bronze.load_files(FileSet.in_table(files_df), str(tmp_path))
    batches = [
        pq.read_metadata(path)
        for path in (tmp_path / bronze.IMAGES_DIR).glob("*.parquet")
    ]
    assert sum(batch.num_rows for batch in batches) == 600
    assert max(batch.num_rows for batch in batches) <= 250
    assert {batch.row_group(0).column(0).compression for batch in batches} == {"SNAPPY"}


def test_streaming_ingest_matches_batch_ingest(spark, data_dir):
    files = {
        file["file_path"]: file for file in stored_records(data_dir, "landing_files")
    }
    groups = defaultdict(list)
    for path, kind, _, n_records in expected_manifest(data_dir):
        stats = (n_records, len(files[path]["file_bytes"]), files[path]["arrived_at"])
        groups[path.split("/")[0], kind].append(stats)
    expected = []
    for group_key, stats in groups.items():
        n_records, sizes, arrival_times = zip(*stats)
        expected.append(
            (*group_key, len(stats), sum(n_records), sum(sizes), max(arrival_times))
        )
    assert_same_rows(collect_tuples(bronze_ingest_stream(spark, data_dir)), expected)


def test_image_arrays_decode_for_any_numeric_dtype(spark, data_dir, caplog):
    images = collect_tuples(deliveries.image_array_decode(spark, data_dir))
    assert_same_rows(images, list(expected_images(data_dir)))
    assert "could not decode" in caplog.text


@pytest.mark.parametrize("shape", [(10**6, 10**6, 0), (4, 2**13, 2**13)])
def test_valid_but_oversized_array_raises_with_file_name(spark, tmp_path, shape):
    with open(tmp_path / "huge.npy", "wb") as file:
        header = {"descr": "|u1", "fortran_order": False, "shape": shape}
        np.lib.format.write_array_header_1_0(file, header)
        file.truncate(file.tell() + np.prod(shape))
    with pytest.raises(PythonException, match="huge.npy .* too large"):
        read_images(FileSet.in_folder(spark, str(tmp_path))).collect()


def test_schema_inference_uses_all_files_of_a_table(spark, data_dir):
    n_files, cells = Counter(), defaultdict(list)
    for path, content in delivered(data_dir, r"[^/]+/[^/]*\.csv").items():
        header, rows = parse_csv(content)
        for name in set(header):
            key, col_index = (Path(path).name[:-4], name), header.index(name)
            n_files[key] += 1
            cells[key] += [
                row[col_index] if col_index < len(row) else "" for row in rows
            ]

    expected = []
    for key, column in cells.items():
        n_missing = sum(cell in ("", "NA", "NaN") for cell in column)
        n_numbers = sum(parse_decimal(cell) is not None for cell in column)
        n_strings = len(column) - n_missing - n_numbers
        all_integers = column and all(
            parse_integer(cell, 64) is not None for cell in column
        )
        inferred_type = (
            "string" if n_strings else "bigint" if all_integers else "double"
        )
        expected.append(
            (*key, inferred_type, n_files[key], n_numbers, n_strings, n_missing)
        )
    assert_same_rows(
        collect_tuples(deliveries.csv_schema_inference(spark, data_dir)), expected
    )


def test_harvest_records_are_cast_and_validated(spark, data_dir):
    expected = []
    for path, content in delivered(data_dir, r"[^/]+/Train\.csv").items():
        header, rows = parse_csv(content)
        for row in rows:
            record = defaultdict(str, zip(header, row))
            raw_values = [record["harvest_year"], record["quality"], record["yield"]]
            values = [
                parse_integer(raw_values[0], 32),
                parse_integer(raw_values[1], 32),
                parse_decimal(raw_values[2]),
            ]
            unparsed = {raw for raw, value in zip(raw_values, values) if value is None}
            violations = {
                "cell_count": len(row) != len(header),
                "no_id": not record["field_id"],
                "bad_number": unparsed - {"", "NA", "NaN"},
            }
            first_violation = next(filter(violations.get, violations), None)
            expected.append(
                (path, record["field_id"] or None, *values, first_violation)
            )
    assert_same_rows(
        collect_tuples(deliveries.yield_csv_typed_read(spark, data_dir)), expected
    )


def test_invalid_harvest_records_are_quarantined(spark, awkward_dir, tmp_path):
    landing_dir = restore_landing_folder(spark, awkward_dir)
    deliveries.load_harvests(
        spark, landing_dir, str(tmp_path / "good"), str(tmp_path / "bad")
    )
    assert sorted(pq.read_table(tmp_path / "good")["field_id"].to_pylist()) == [
        "A",
        "B",
        "B",
        "NA",
    ]
    quarantined = pq.read_table(tmp_path / "bad").to_pylist()
    assert len(quarantined) == 7
    assert all(row["problem"] and row["file_path"] for row in quarantined)


def test_end_to_end_pipeline_matches_reference_scores(spark, data_dir, tmp_path):
    def parse_table(file_pattern, numeric_cols):
        for content in delivered(data_dir, f"[^/]+/{file_pattern}").values():
            header, csv_rows = parse_csv(content)
            for row in csv_rows:
                record = defaultdict(
                    str, zip((name.replace("-", "_") for name in header), row)
                )
                values = {name: parse_decimal(record[name]) for name in numeric_cols}
                yield {"field_id": record["field_id"] or None, **values}

    parsed_tables = {
        "field_images": [
            (image[1], 0, image[-1]) for image in expected_images(data_dir)
        ],
        "field_yields": parse_table(r"Train\.csv", ["yield"]),
        "field_info": parse_table(
            r"fields_w_additional_info\.csv", MEASUREMENT_COLUMNS
        ),
        "climate_responses": stored_records(data_dir, "climate_responses"),
    }
    for name, rows in parsed_tables.items():
        write_table(tmp_path, name, rows, like=data_dir)
    result_df = lakehouse.lakehouse_end_to_end(spark, data_dir)
    assert_matches_sql(result_df, tmp_path, gold_sql.GOLD_CREDIT_SCORING)


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(
    bodies=st.lists(
        st.text('aé,,""\n\n\r ', min_size=30, max_size=200), min_size=25, max_size=25
    ),
    piece_bytes=st.integers(5, 40),
)
def test_reading_csv_in_splits_matches_whole_file_read(
    spark, tmp_path_factory, bodies, piece_bytes
):
    input_dir = tmp_path_factory.mktemp("pieces")
    expected = []
    for i, body in enumerate(bodies):
        content = f'\ufeff"first\nname",b,c\n{body}'.encode()
        (input_dir / f"{i}.csv").write_bytes(content)
        for row in parse_csv(content)[1]:
            cells = [cell or None for cell in [*row, "", ""][:3]]
            expected.append((f"{i}.csv", cells, len(row) != 3))
    records_df = read_records(
        FileSet.in_folder(spark, str(input_dir)), piece_bytes=piece_bytes
    )
    assert_same_rows(collect_tuples(records_df), expected)


def test_missing_landing_folder_raises_with_path(spark, tmp_path):
    with pytest.raises(MissingInputError, match="nowhere"):
        bronze.ingest_bronze(spark, str(tmp_path / "nowhere"), str(tmp_path / "bronze"))


def test_empty_landing_folder_returns_empty_manifest(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    assert bronze.ingest_bronze(
        spark, str(tmp_path / "landing"), str(tmp_path / "out")
    ).isEmpty()


def test_deleted_source_files_are_purged_from_bronze_and_fail_pipeline(
    spark, small_dir, tmp_path, caplog
):
    full_dir = restore_landing_folder(spark, small_dir)
    lake_dir = str(tmp_path / "lake")
    partial_dir = str(tmp_path / "reduced")
    warehouse = Mock()
    is_retained = ~F.col("file_path").rlike(r"Train\.csv$|\.txt$")
    FileSet.in_folder(spark, full_dir).where(is_retained).copy_to(partial_dir)
    bronze.ingest_bronze(spark, full_dir, f"{lake_dir}/bronze")
    assert (
        bronze.read_text_files(spark, f"{lake_dir}/bronze").copy_to(
            str(tmp_path / "texts")
        )
        > 0
    )

    with pytest.raises(EmptyResultError):
        lakehouse.run_lakehouse(spark, partial_dir, lake_dir, warehouse)
    assert not warehouse.mock_calls
    assert spark.read.parquet(f"{lake_dir}/bronze/tabular/Train").isEmpty()
    assert bronze.read_text_files(spark, f"{lake_dir}/bronze").index.isEmpty()
    assert "survey_notes.txt (no longer delivered)" in caplog.text


@settings(max_examples=1_000, deadline=None, derandomize=True, database=None)
@given(st.sampled_from(["a", "a,b", ""]), st.text('aé,,""\n\r \0\ufeff', max_size=25))
def test_arrow_parser_matches_python_csv_parser(header, body):
    content = f"{header}\n{body}".encode()
    col_names, rows = parse_csv(content)
    n_cols = len(col_names)
    padded = [
        [cell or None for cell in [*row, *[""] * n_cols][:n_cols]] for row in rows
    ]
    chunks = _read_split(
        None, {"start": 0, "end": len(content)}, lambda: io.BytesIO(content)
    )
    actual = [
        tuple(record.values())
        for chunk in chunks
        for record in pa.table(chunk).to_pylist()
    ]
    assert_same_rows(
        actual, [(cells, len(row) != n_cols) for cells, row in zip(padded, rows)]
    )


def test_copy_rejects_path_traversal(spark, tmp_path):
    files_df = spark.createDataFrame(
        [("../escape.txt", b"x")], "file_path string, file_bytes binary"
    )
    with pytest.raises(Exception, match="outside"):
        FileSet.in_table(files_df).copy_to(str(tmp_path / "target"))
    assert not (tmp_path / "escape.txt").exists()
