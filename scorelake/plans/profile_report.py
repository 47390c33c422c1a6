"""Data profiling report for a labelled table, returned as a long-format table of findings.

Each finding has a ``section``, the columns it describes, a ``metric``, a ``value`` and an optional
text ``detail``. The number of findings depends on the input columns, not the row count.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake.domain import LABEL, SAMPLE_KEY
from scorelake.functions.numbers import count_non_null
from scorelake.operators import profiling
from scorelake.operators.associations import (
    compute_correlation_ratios,
    compute_spearman_correlations,
)
from scorelake.operators.columns import (
    column,
    get_columns_except,
    get_measurement_columns,
    unpivot_columns,
)
from scorelake.operators.distributions import compute_pairwise_histograms
from scorelake.runtime import run_concurrently, materialize
from scorelake.sources.tables import read_samples

QUANTILES = {"p05": 0.05, "q1": 0.25, "median": 0.5, "q3": 0.75, "p95": 0.95}
INTERACTION_BINS = 10

# A metric triggers an alert when its absolute value exceeds the threshold.
ALERT_THRESHOLDS = {
    "missing": 0.01,
    "zeros": 0.01,
    "skewed": 20,
    "high_cardinality": 50,
    "imbalance": 0.5,
    "high_correlation": 0.5,
}


def build_profile_report(samples: DataFrame, key: str, label: str) -> DataFrame:
    """Build all sections of the profiling report.

    The sections are overview, variables, alerts, interactions, associations, missing patterns
    and duplicates. The input needs a unique ``key``, which is excluded from profiling, and at
    least two measurement columns.
    """
    columns = get_columns_except(samples, [key])
    numeric_columns = get_measurement_columns(samples)
    section_builders = [
        lambda: _profile_overview_and_duplicates(samples, columns),
        lambda: _profile_variables(samples, columns),
        lambda: _profile_distributions(samples, numeric_columns),
        lambda: _profile_class_balance(samples, label),
        lambda: _profile_interactions(samples, numeric_columns),
        lambda: _profile_correlations(
            profiling.compute_pearson_correlations(samples, numeric_columns),
            "pearson_r",
        ),
        lambda: _profile_correlations(
            compute_spearman_correlations(samples, key, numeric_columns), "spearman_rho"
        ),
        lambda: _profile_label_associations(samples, label, numeric_columns),
        lambda: _profile_missing_patterns(samples, columns),
    ]
    findings = run_concurrently(
        samples.sparkSession, lambda build: materialize(build()), section_builders
    )
    return reduce(lambda left, right: left.union(right), findings)


def full_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full profiling report for the labelled samples."""
    return build_profile_report(read_samples(spark, data_dir), SAMPLE_KEY, LABEL)


def _finding(
    section: str,
    metric: str,
    value: Column,
    column_names: Sequence[Column] = (),
    detail: Column | str | None = None,
) -> Column:
    column_a, column_b = (*column_names, None, None)[:2]
    return F.struct(
        F.lit(section).alias("section"),
        F.lit(column_a).cast("string").alias("column_a"),
        F.lit(column_b).cast("string").alias("column_b"),
        F.lit(metric).alias("metric"),
        value.cast("double").alias("value"),
        F.lit(detail).cast("string").alias("detail"),
    )


def _build_metric_findings(
    section: str, metrics: Mapping[str, Column], *column_names: Column
) -> list[Column]:
    return [
        _finding(section, metric, value, column_names)
        for metric, value in metrics.items()
    ]


def _build_alert(
    name: str, value: Column, *column_names: Column, detail: str | None = None
) -> Column:
    return _finding(
        "alerts",
        name,
        F.when(F.abs(value) > ALERT_THRESHOLDS[name], value),
        column_names,
        detail,
    )


def _explode_findings(df: DataFrame, *findings: Column) -> DataFrame:
    """Explode each row into one row per finding, dropping findings with a null value."""
    return df.select(F.inline(F.array(*findings))).where(F.col("value").isNotNull())


def _profile_overview_and_duplicates(
    samples: DataFrame, columns: Sequence[str]
) -> DataFrame:
    n_copies = F.col("_copies")
    distinct_rows = samples.groupBy(*map(column, columns)).agg(
        F.count("*").alias("_copies")
    )
    totals = distinct_rows.agg(
        F.coalesce(F.sum(n_copies), F.lit(0)).alias("n_rows"),
        F.lit(len(columns)).alias("n_columns"),
        F.sum(n_copies * (len(columns) - count_non_null(columns))).alias(
            "n_missing_cells"
        ),
        F.sum(n_copies - 1).alias("n_duplicate_rows"),
    )
    overview = _explode_findings(
        totals,
        *_build_metric_findings(
            "overview", {name: F.col(name) for name in totals.columns}
        ),
        _finding("alerts", "duplicates", F.nullif("n_duplicate_rows", F.lit(0))),
    )
    row_json = F.to_json(F.struct(*map(column, columns)))
    duplicate_finding = _finding("duplicates", "n_rows", n_copies, detail=row_json)
    return overview.union(
        _explode_findings(distinct_rows.where(n_copies > 1), duplicate_finding)
    )


def _profile_variables(samples: DataFrame, columns: Sequence[str]) -> DataFrame:
    profile = profiling.profile_columns(samples, columns, QUANTILES)
    name = F.col("column_name")
    metrics = get_columns_except(
        profile, ["column_name", "top_text", "top_number", "top_count"]
    )
    top_value = F.coalesce("top_text", F.col("top_number").cast("string"))
    n_distinct = F.col("n_distinct")
    n_missing = F.col("n_missing")
    return _explode_findings(
        profile,
        *_build_metric_findings(
            "variables", {metric: F.col(metric) for metric in metrics}, name
        ),
        _finding("variables", "top_count", F.col("top_count"), [name], top_value),
        _finding(
            "alerts", "constant", F.when(n_distinct == 1, n_distinct), [name], top_value
        ),
        _build_alert(
            "missing", F.try_divide(n_missing, n_missing + F.col("n_values")), name
        ),
        _build_alert(
            "high_cardinality", F.when(F.col("top_text").isNotNull(), n_distinct), name
        ),
    )


def _profile_distributions(
    samples: DataFrame, numeric_columns: Sequence[str]
) -> DataFrame:
    name, value = F.col("column_name"), F.col("value")
    has_variance = F.min(value) < F.max(value)
    aggregates = {
        "std_value": F.stddev_samp(value),
        "skewness": F.when(has_variance, F.skewness(value)),
        "kurtosis": F.when(has_variance, F.kurtosis(value)),
        "zero_share": F.avg((value == 0).cast("double")),
        "negative_share": F.avg((value < 0).cast("double")),
    }
    by_column = unpivot_columns(samples, numeric_columns).groupBy(name)
    return _explode_findings(
        by_column.agg(
            *(aggregate.alias(metric) for metric, aggregate in aggregates.items())
        ),
        *_build_metric_findings(
            "variables", {metric: F.col(metric) for metric in aggregates}, name
        ),
        _build_alert("zeros", F.col("zero_share"), name),
        _build_alert("skewed", F.col("skewness"), name),
    )


def _profile_class_balance(samples: DataFrame, label: str) -> DataFrame:
    """Compute class imbalance as one minus the normalised entropy of the label distribution."""
    class_size = F.col("count")
    n_rows = F.sum("count")
    n_classes = F.count("*")
    entropy = F.log(n_rows) - F.sum(class_size * F.log(class_size)) / n_rows
    class_sizes = samples.dropna(subset=[label]).groupBy(label).count()
    imbalance = class_sizes.agg(
        (1 - F.try_divide(entropy, F.log(n_classes))).alias("imbalance")
    )
    return _explode_findings(
        imbalance,
        _finding("variables", "imbalance", F.col("imbalance"), [F.lit(label)]),
        _build_alert("imbalance", F.col("imbalance"), F.lit(label)),
    )


def _profile_interactions(
    samples: DataFrame, numeric_columns: Sequence[str]
) -> DataFrame:
    pair = [F.col("column_x"), F.col("column_y")]
    bin_label = F.format_string("bins %d, %d", "bin_x", "bin_y")
    histograms = compute_pairwise_histograms(
        samples, numeric_columns, n_bins=INTERACTION_BINS
    )
    return _explode_findings(
        histograms,
        _finding("interactions", "n_rows", F.col("n_samples"), pair, bin_label),
    )


def _profile_correlations(matrix: DataFrame, metric: str) -> DataFrame:
    pair = [F.col("column_a"), F.col("column_b")]
    return _explode_findings(
        matrix.where(pair[0] < pair[1]),
        _finding("associations", metric, F.col(metric), pair),
        _build_alert("high_correlation", F.col(metric), *pair, detail=metric),
    )


def _profile_label_associations(
    samples: DataFrame, label: str, numeric_columns: Sequence[str]
) -> DataFrame:
    pair = [F.lit(label), F.col("column_name")]
    return _explode_findings(
        compute_correlation_ratios(samples, label, numeric_columns),
        _finding("associations", "eta", F.col("eta"), pair),
        _build_alert("high_correlation", F.col("eta"), *pair, detail="eta"),
    )


def _profile_missing_patterns(samples: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the rows for each combination of null columns."""
    null_columns = F.concat_ws(
        ", ", *(F.when(column(name).isNull(), name) for name in columns)
    )
    patterns = samples.groupBy(null_columns.alias("gaps")).count()
    pattern_label = F.coalesce(F.nullif("gaps", F.lit("")), F.lit("nothing"))
    return _explode_findings(
        patterns,
        _finding("missing_patterns", "n_rows", F.col("count"), (), pattern_label),
    )
