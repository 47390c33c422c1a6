"""Reports on the loan desks' history files.

The files are untyped and have no common schema, so the cells in each line are identified by
pattern matching. The audit and the feedback panel use different parsing rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake.functions import verdicts
from scorelake.functions.text import contains_any, first_match, is_not_blank, trim_ascii
from scorelake.operators.columns import with_columns_no_pushdown
from scorelake.operators.joins import lookup_join
from scorelake.operators.ranking import collect_latest_per_group, get_top_n_per_group
from scorelake.runtime import materialize, create_scratch_dir
from scorelake.sources.csv_tables import replace_csv
from scorelake.sources.tables import read_table

FILE, LINE = "log_file", "line_id"

# Mean confidence a healthy file must exceed (with a rounding tolerance), and entries shown per file.
HEALTHY_CONFIDENCE_THRESHOLD = 75 + 1e-9
TREND_LENGTH = 25
PANEL_LENGTH = 10
# A bare number in this range is treated as a percentage; smaller values are measurements.
BARE_PERCENT_RANGE = (5, 100)
UNSIGNED_NUMBER_PATTERN = r"\A(?:[0-9]++\.?[0-9]*+|\.[0-9]++)\z"
# The panel treats a cell up to this length containing a dot as a score, and a longer cell
# containing a colon as a time. Scores of at most TEN_POINT_SCALE are rescaled to percentages.
SHORT_CELL_LENGTH = 5
TEN_POINT_SCALE = 10


def filter_well_formed_lines(lines_df: DataFrame) -> DataFrame:
    """Keep non-blank lines that have no more cells than their file's first non-blank line."""
    n_commas = F.length("line_text") - F.length(F.replace("line_text", F.lit(",")))
    non_blank_df = lines_df.where(is_not_blank(F.col("line_text")))
    widths_df = non_blank_df.groupBy(FILE).agg(F.min_by(n_commas, LINE).alias("width"))
    return (
        lookup_join(non_blank_df, widths_df, [FILE])
        .where(n_commas <= F.col("width"))
        .drop("width")
    )


def parse_audit_entries(lines_df: DataFrame) -> DataFrame:
    """Parse time, verdict and confidence from each line that has a verdict. Supports streaming."""
    cells = F.col("cells")

    def is_confidence(cell: Column) -> Column:
        low, high = BARE_PERCENT_RANGE
        number = F.when(cell.rlike(UNSIGNED_NUMBER_PATTERN), cell.try_cast("double"))
        return cell.contains("%") | ((number > low) & (number <= high))

    parsed_df = with_columns_no_pushdown(
        lines_df.withColumn(
            "cells", F.transform(F.split("line_text", ","), trim_ascii)
        ),
        time_text=F.coalesce(
            first_match(cells, lambda cell: cell.contains(":")), F.lit("Live")
        ),
        verdict=F.upper(first_match(cells, verdicts.is_verdict)),
        confidence_text=F.coalesce(first_match(cells, is_confidence), F.lit("0%")),
    )
    return (
        parsed_df.where(F.col("verdict").isNotNull())
        .select(LINE, FILE, "time_text", "verdict", "confidence_text")
        .withColumn("confidence", verdicts.parse_confidence(F.col("confidence_text")))
    )


def parse_feedback_entries(lines_df: DataFrame) -> DataFrame:
    """Parse time, verdict and confidence text using the feedback panel's rules.

    Unlike `parse_audit_entries`, this matches cells before trimming and preserves their case.
    """

    def is_time(cell: Column) -> Column:
        return cell.contains(":") & (F.length(cell) > SHORT_CELL_LENGTH)

    def is_confidence(cell: Column) -> Column:
        return cell.contains("%") | (
            cell.contains(".") & (F.length(cell) <= SHORT_CELL_LENGTH)
        )

    cells = F.col("cells")
    parsed_df = with_columns_no_pushdown(
        lines_df.withColumn("cells", F.split("line_text", ",")),
        time_text=F.coalesce(trim_ascii(first_match(cells, is_time)), F.lit("Recent")),
        verdict=trim_ascii(first_match(cells, verdicts.is_verdict)),
        confidence_text=F.coalesce(
            trim_ascii(first_match(cells, is_confidence)), F.lit("N/A")
        ),
    )
    entries_df = parsed_df.where(F.col("verdict").isNotNull())
    return entries_df.select(LINE, FILE, "time_text", "verdict", "confidence_text")


def get_latest_entries(entries_df: DataFrame, n: int) -> DataFrame:
    """Return the latest ``n`` entries per file, ranked by ``recency`` (1 is the most recent)."""
    latest_df = get_top_n_per_group(
        entries_df, [FILE], [F.desc(LINE)], n, rank="recency"
    )
    return latest_df.select(FILE, "recency", *entries_df.drop(FILE).columns)


def export_audit(lines_df: DataFrame, export_dir: str) -> DataFrame:
    """Parse the history lines, write the entries as CSV and return them."""
    entries_df = materialize(parse_audit_entries(filter_well_formed_lines(lines_df)))
    replace_csv(entries_df, export_dir)
    return entries_df


def audit_log_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the audit table of time, verdict and confidence for the auditors and return it."""
    lines_df = read_table(spark, data_dir, "audit_lines")
    return export_audit(lines_df, f"{create_scratch_dir(spark, 'audit')}/csv")


def audit_health_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each file's entry count, mean confidence, success rates and last 25 confidences.

    ``success_pct`` counts verdicts that exactly match an approval keyword. ``eligible_pct``
    counts those that contain one, such as ``STANDARD_ELIGIBLE``.
    """
    parsed_df = parse_audit_entries(_lines(spark, data_dir))
    entries_df = materialize(parsed_df.select(FILE, LINE, "verdict", "confidence"))
    verdict = F.col("verdict")
    mean_confidence = F.avg("confidence")

    def percentage(condition: Column) -> Column:
        return 100 * F.count_if(condition) / F.count("*")

    kpis_df = entries_df.groupBy(FILE).agg(
        F.count("*").alias("n_inferences"),
        mean_confidence.alias("mean_confidence"),
        F.when(mean_confidence > HEALTHY_CONFIDENCE_THRESHOLD, "Optimal")
        .otherwise("Stable")
        .alias("health"),
        percentage(verdict.isin(*verdicts.APPROVAL_WORDS)).alias("success_pct"),
        percentage(contains_any(verdict, verdicts.APPROVAL_WORDS)).alias(
            "eligible_pct"
        ),
    )
    latest_df = collect_latest_per_group(
        entries_df, [FILE], LINE, "confidence", TREND_LENGTH
    )
    return kpis_df.join(
        latest_df.select(FILE, F.col("latest.confidence").alias("trend")), FILE
    )


def audit_recent_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten latest audit entries per file for the governance view."""
    return get_latest_entries(
        parse_audit_entries(_lines(spark, data_dir)), PANEL_LENGTH
    )


def feedback_recent_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten latest assessments per file for the feedback panel."""
    return get_latest_entries(
        parse_feedback_entries(_lines(spark, data_dir)), PANEL_LENGTH
    )


def feedback_grade_badge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the letter grade of each file's latest assessment, unless its score is unparseable."""
    raw_score = verdicts.parse_confidence(F.col("confidence_text"))
    score_pct = F.when(raw_score <= TEN_POINT_SCALE, raw_score * 10).otherwise(
        raw_score
    )
    return (
        get_latest_entries(parse_feedback_entries(_lines(spark, data_dir)), 1)
        .where(raw_score.isNotNull())
        .withColumn("badge", verdicts.grade(score_pct, F.col("verdict")))
        .select(FILE, LINE, "time_text", F.upper("verdict").alias("verdict"), "badge.*")
    )


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_well_formed_lines(read_table(spark, data_dir, "audit_lines"))
