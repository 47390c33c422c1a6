"""Parse and validate raw scoring request bodies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake.domain import FEATURES
from scorelake.functions.documents import (
    as_number,
    as_object,
    member,
    member_values,
    parse_object,
)
from scorelake.functions.numbers import count_non_null
from scorelake.operators.columns import with_columns_no_pushdown
from scorelake.sources.tables import read_table

REQUEST_KEY = "request_id"
MISSING_FEATURE_DEFAULT = 0.0


def parse_requests(raw_requests: DataFrame) -> DataFrame:
    """Replace ``body`` with a validation ``outcome`` and the four features (null if missing).

    The outcome is ``bad_json`` if the body is not a single, strictly valid JSON object,
    ``no_features`` if it has no ``features`` object, ``bad_value`` if any value in that object
    is neither a number nor a numeric string, and ``accepted`` otherwise.
    """
    document = F.col("_document")
    features = F.col("_features")
    has_bad_value = F.exists(member_values(features), lambda x: as_number(x).isNull())
    outcome = (
        F.when(document.isNull(), "bad_json")
        .when(features.isNull(), "no_features")
        .when(has_bad_value, "bad_value")
        .otherwise("accepted")
    )
    feature_values = {
        name: F.when(is_accepted(), as_number(member(features, name)))
        for name in FEATURES
    }
    parsed = with_columns_no_pushdown(
        raw_requests, _document=parse_object(F.col("body"))
    )
    return (
        with_columns_no_pushdown(
            parsed, _features=as_object(member(document, "features"))
        )
        .withColumn("outcome", outcome)
        .withColumns(feature_values)
        .drop("body", "_document", "_features")
    )


def validate_requests(raw_requests: DataFrame) -> DataFrame:
    """Parse requests and deduplicate by request ID. Parsing first avoids shuffling the bodies."""
    return parse_requests(raw_requests).dropDuplicates([REQUEST_KEY])


def is_accepted() -> Column:
    """Return a predicate that is true when a parsed request is valid for scoring."""
    return F.col("outcome") == "accepted"


def count_missing_features() -> Column:
    """Count how many of the four features are null in a parsed request."""
    return len(FEATURES) - count_non_null(FEATURES)


def request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's outcome and, if accepted, its model inputs with defaults applied."""
    requests = validate_requests(read_table(spark, data_dir, "scoring_requests"))
    inputs = {
        name: F.coalesce(name, F.lit(MISSING_FEATURE_DEFAULT)) for name in FEATURES
    }
    output_exprs = {**inputs, "n_defaulted": count_missing_features()}
    output_columns = (
        F.when(is_accepted(), expr).alias(name) for name, expr in output_exprs.items()
    )
    return requests.select(REQUEST_KEY, "outcome", *output_columns)
