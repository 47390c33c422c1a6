"""Helpers for comparing results."""

import math
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from scorelake.domain import FEATURES, LABEL, SAMPLE_KEY


def collect_dicts(df):
    """Collect a DataFrame's rows as dictionaries."""
    return df.toArrow().to_pylist()


def collect_tuples(df):
    return [tuple(row.values()) for row in collect_dicts(df)]


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def stored_plans():
    """Capture the physical plan of every DataFrame written or checkpointed within the context."""
    plans = []

    def with_plan_capture(method):
        def wrapper(instance, *args, **kwargs):
            plans.append(
                get_physical_plan(
                    instance if isinstance(instance, DataFrame) else instance._df
                )
            )
            return method(instance, *args, **kwargs)

        return wrapper

    sinks = [
        (DataFrameWriter, name) for name in ("parquet", "csv", "json", "saveAsTable")
    ]
    with pytest.MonkeyPatch.context() as patch:
        for cls, name in [*sinks, (DataFrame, "checkpoint")]:
            patch.setattr(cls, name, with_plan_capture(getattr(cls, name)))
        yield plans


def stored_records(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def is_missing(value):
    return value is None or (isinstance(value, float) and math.isnan(value))


def read_complete_samples(data_dir):
    """Return the ID, label and features of each sample where none is null or NaN, sorted by ID."""
    samples = stored_records(data_dir, "labelled_fields")
    rows = [
        tuple(sample[name] for name in (SAMPLE_KEY, LABEL, *FEATURES))
        for sample in samples
    ]
    return sorted(row for row in rows if not any(map(is_missing, row)))


def recall(predictions, label):
    is_correct = [
        row["predicted_label"] == label for row in predictions if row[LABEL] == label
    ]
    return sum(is_correct) / len(is_correct)


def weighted_f1(predictions):
    actual = Counter(row[LABEL] for row in predictions)
    predicted = Counter(row["predicted_label"] for row in predictions)
    true_positives = Counter(
        row[LABEL] for row in predictions if row[LABEL] == row["predicted_label"]
    )
    weighted_scores = (
        n * 2 * true_positives[label] / (n + predicted[label])
        for label, n in actual.items()
    )
    return sum(weighted_scores) / len(predictions)


@contextmanager
def session_settings(spark, settings):
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def write_table(output_dir, name, rows, like):
    """Write tuples or dicts to Parquet using the schema of the same table in directory ``like``."""
    schema = pq.ParquetDataset(f"{like}/{name}.parquet").schema.remove_metadata()
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    pq.write_table(
        pa.Table.from_pylist(records, schema), f"{output_dir}/{name}.parquet"
    )


def run_sql(data_dir, sql):
    """Run a DuckDB query on the Parquet tables in ``data_dir`` and return column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def assert_matches_sql(df, data_dir, sql):
    columns, expected = run_sql(data_dir, sql)
    assert df.columns == columns
    assert_same_rows(collect_tuples(df), expected)


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, allowing for floating-point rounding error."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"


def _row_sort_key(row):
    exact_values = [value for value in row if not isinstance(value, (float, list))]
    return repr(exact_values), repr(_format_if_float(row))


def _format_if_float(value):
    if isinstance(value, (list, tuple)):
        return [_format_if_float(item) for item in value]
    return f"{value + 0.0:.9e}" if isinstance(value, float) else value


def _values_match(left, right):
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    return type(left) is type(right) and left == right
