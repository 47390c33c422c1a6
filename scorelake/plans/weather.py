"""Rainfall statistics computed from stored weather API responses."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake.functions.documents import (
    as_object,
    member,
    extract_numeric_members,
    extract_numbers_at_path,
    parse_object,
)
from scorelake.functions.numbers import array_mean, count_non_null, row_mean
from scorelake.operators.columns import get_columns_containing, with_columns_no_pushdown
from scorelake.operators.joins import lookup_join
from scorelake.runtime import create_scratch_dir
from scorelake.sources.tables import read_table, replace_parquet

log = logging.getLogger(__name__)

# JSON paths of the daily rainfall and soil wetness series, and the API's missing-value sentinel.
SERIES_PATH = ("properties", "parameter")
RAIN_NAME = "PRECTOTCORR"
WETNESS_NAME = "GWETROOT"
RAIN_SERIES = (*SERIES_PATH, RAIN_NAME)
MISSING_READING_SENTINEL = -999.0
# Typical daily rainfall in mm, used when the API returned no usable data.
FALLBACK_RAIN = 3.5

# Substring that identifies monthly rainfall columns, and the weights used by `blend_rain`.
MONTHLY_RAIN_MARKER = "_pr"
HISTORY_WEIGHT = 0.7
RECENT_WEIGHT = 0.3


def compute_rain_means(responses: DataFrame) -> DataFrame:
    """Compute the mean daily rainfall of each response.

    A response is ``usable`` if its series is a non-empty JSON object of numbers; otherwise
    ``mean_rain`` is the fallback value. ``mean_rain`` averages the raw series, including
    missing-value sentinels, while ``mean_rain_measured`` excludes them.
    """
    daily_rain = F.col("days")
    is_usable = array_mean(daily_rain).isNotNull()
    measured_rain = F.array_remove(daily_rain, MISSING_READING_SENTINEL)
    return with_columns_no_pushdown(
        responses, days=extract_numbers_at_path(F.col("body"), *RAIN_SERIES)
    ).select(
        "response_id",
        "site_id",
        is_usable.alias("usable"),
        F.when(is_usable, F.size(daily_rain)).otherwise(0).alias("n_days"),
        F.when(is_usable, F.size(daily_rain) - F.size(measured_rain))
        .otherwise(0)
        .alias("n_gaps"),
        F.coalesce(array_mean(daily_rain), F.lit(FALLBACK_RAIN)).alias("mean_rain"),
        F.when(is_usable, array_mean(measured_rain)).alias("mean_rain_measured"),
    )


def get_latest_mean_rain(responses: DataFrame | None) -> float:
    """Return the latest response's mean rainfall if usable, else warn and return the fallback."""
    if responses is not None:
        latest_id = responses.agg(F.max("response_id")).scalar()
        for row in compute_rain_means(
            responses.where(F.col("response_id") == latest_id)
        ).collect():
            if row["usable"]:
                return row["mean_rain"]
    log.warning(
        "no usable weather response; falling back to %s mm of rain a day", FALLBACK_RAIN
    )
    return FALLBACK_RAIN


def blend_rain(historical_rain: Column, recent_rain: Column) -> Column:
    """Return the weighted average of a field's historical and recent rainfall."""
    return historical_rain * HISTORY_WEIGHT + recent_rain * RECENT_WEIGHT


def blend_by_site(fields: DataFrame, responses: DataFrame) -> DataFrame:
    """Blend each field's mean monthly rainfall with the latest measured rainfall at its site."""
    site_rain = (
        compute_rain_means(responses)
        .where(F.col("mean_rain_measured").isNotNull())
        .groupBy("site_id")
        .agg(F.max_by("mean_rain_measured", "response_id").alias("site_rain"))
    )
    monthly_rain_cols = get_columns_containing(fields, MONTHLY_RAIN_MARKER)
    history = fields.select(
        "field_id",
        "site_id",
        count_non_null(monthly_rain_cols).alias("n_months"),
        row_mean(monthly_rain_cols).alias("history_rain"),
    )
    return (
        lookup_join(history, site_rain, ["site_id"], "left")
        .select(
            *history.columns,
            F.coalesce("site_rain", F.lit(FALLBACK_RAIN)).alias("site_rain"),
        )
        .withColumn(
            "final_precipitation", blend_rain(F.col("history_rain"), F.col("site_rain"))
        )
    )


def extract_daily_readings(responses: DataFrame) -> DataFrame:
    """Return the latest valid rainfall reading and soil wetness reading per site and day.

    A valid reading is a JSON number keyed by a valid date. Invalid entries are skipped
    individually, so a missing value in a newer response never overrides an older reading.
    """
    series = parse_object(F.col("body"))
    for key in SERIES_PATH:
        series = as_object(member(series, key))
    daily_entries = extract_numeric_members(as_object(F.col("days")))
    series_array = F.array(
        member(F.col("series"), RAIN_NAME), member(F.col("series"), WETNESS_NAME)
    )
    iso_date = F.regexp_replace("name", "(....)(..)(..)", "$1-$2-$3")
    reading_day = F.when(
        F.col("name").rlike(r"\A(?!0000)[0-9]{8}\z"), iso_date.try_cast("date")
    )
    readings = (
        with_columns_no_pushdown(responses, series=series)
        .select(
            "response_id",
            "site_id",
            F.posexplode(series_array).alias("series_no", "days"),
        )
        .select("response_id", "site_id", "series_no", F.inline(daily_entries))
        .withColumn("reading_day", reading_day)
        .where(
            F.col("reading_day").isNotNull()
            & (F.col("number") != MISSING_READING_SENTINEL)
        )
    )

    def build_latest_aggs(
        series_index: int, value_alias: str, id_alias: str
    ) -> list[Column]:
        response_id = F.when(F.col("series_no") == series_index, F.col("response_id"))
        return [
            F.max_by("number", response_id).alias(value_alias),
            F.max(response_id).alias(id_alias),
        ]

    return readings.groupBy("site_id", "reading_day").agg(
        *build_latest_aggs(0, "rain_mm", "rain_response_id"),
        *build_latest_aggs(1, "soil_wetness", "wetness_response_id"),
        F.count_distinct("response_id").alias("n_responses"),
    )


def climate_daily_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily rainfall and soil wetness of all sites to one table and return it."""
    daily_readings = extract_daily_readings(
        read_table(spark, data_dir, "climate_responses")
    )
    return replace_parquet(
        daily_readings, f"{create_scratch_dir(spark, 'weather')}/daily"
    )


def climate_rain_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean daily rainfall of each stored weather response."""
    return compute_rain_means(read_table(spark, data_dir, "climate_responses"))


def site_precipitation_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each field's historical rainfall blended with the recent rainfall at its site."""
    fields = read_table(spark, data_dir, "field_info")
    return blend_by_site(fields, read_table(spark, data_dir, "climate_responses"))
