"""Advisories for fields with a risk verdict in the prediction log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake.domain import NITROGEN, PH, RAIN
from scorelake.functions import advice
from scorelake.functions.text import is_not_blank
from scorelake.functions.verdicts import is_risk
from scorelake.sources.tables import read_prediction_log

VERDICT_COL = "target_label"

# Risk factor -> (input column, default for missing values, divisor for chart scaling).
RISK_FACTORS = {
    "Ph level": (PH, 7, 1),
    "Final precipitation": (RAIN, 1000, 10),
    "Nitrogen": (NITROGEN, 50, 1),
}


def mitigation_advisories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per risk verdict and violated soil or precipitation rule."""
    return _read_risk_entries(spark, data_dir).select(
        "entry_id", F.inline(advice.breaches())
    )


def advisory_narrative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the spoken summary text for each logged verdict."""
    verdict = F.col(VERDICT_COL)
    advisories = F.col("advisories")
    return (
        read_prediction_log(spark, data_dir)
        .where(is_not_blank(verdict))
        .withColumn("advisories", advice.advisories(verdict, advice.breaches()))
        .select(
            "entry_id",
            is_risk(verdict).alias("is_risk"),
            F.size(advisories).alias("n_advisories"),
            advice.narrative(verdict, advisories).alias("narrative"),
        )
    )


def risk_factor_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pH, precipitation and nitrogen for each risk verdict, scaled to fit one chart."""
    factor_cols = (
        (F.coalesce(col_name, F.lit(default)) / divisor).alias(factor)
        for factor, (col_name, default, divisor) in RISK_FACTORS.items()
    )
    entries_df = _read_risk_entries(spark, data_dir).select("entry_id", *factor_cols)
    return entries_df.unpivot("entry_id", None, "factor", "factor_value")


def _read_risk_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_prediction_log(spark, data_dir).where(is_risk(F.col(VERDICT_COL)))
