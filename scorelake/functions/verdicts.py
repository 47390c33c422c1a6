"""Parsing of the verdicts and confidence scores logged by models and loan desks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from scorelake.functions.numbers import parse_decimal
from scorelake.functions.text import contains_any, last_word, trim_ascii

# Keywords that identify a verdict, matched case-insensitively.
APPROVAL_WORDS = ("ELIGIBLE", "STANDARD", "APPROVED")
REJECTION_WORDS = ("RISK", "REJECTED")
RISK_WORDS = ("RISK", "REJECTED", "HIGH")

# Confidence thresholds in percent.
RISK_ZONE_THRESHOLD = 75
REVIEW_THRESHOLD = 60
GRADE_A_MIN_SCORE = 80
GRADE_B_MIN_SCORE = 60
REJECTION_SCORE_CAP = 40.0


def is_verdict(text: Column) -> Column:
    """Return whether the text contains an approval or rejection keyword."""
    return contains_any(text, APPROVAL_WORDS + REJECTION_WORDS)


def is_risk(verdict: Column) -> Column:
    """Return whether the verdict indicates a risk that requires a mitigation plan."""
    return contains_any(verdict, RISK_WORDS)


def decision(verdict: Column) -> Column:
    """Return the verdict's last word in uppercase, dropping any preceding dates and remarks."""
    return F.coalesce(F.upper(last_word(verdict)), F.lit("UNKNOWN"))


def confidence_percent(text: Column) -> Column:
    """Normalize a confidence given as a fraction (``0.55``) or percentage (``55%``) to percent."""
    trimmed = trim_ascii(text)
    percentage = parse_decimal(F.left(trimmed, F.length(trimmed) - 1))
    return F.when(trimmed.endswith("%"), percentage).otherwise(
        parse_decimal(trimmed) * 100
    )


def parse_confidence(text: Column) -> Column:
    """Parse a confidence string as a number, stripping percent signs without rescaling."""
    return parse_decimal(trim_ascii(F.replace(text, F.lit("%"))))


def grade(score: Column, verdict: Column) -> Column:
    """Return a struct of ``score``, letter ``grade`` and ``grade_label``. Rejections get a C."""

    def build_grade(display_score: Column, letter: str, label: str) -> Column:
        return F.struct(
            display_score.alias("score"),
            F.lit(letter).alias("grade"),
            F.lit(label).alias("grade_label"),
        )

    capped_score = F.when(score > REJECTION_SCORE_CAP, REJECTION_SCORE_CAP).otherwise(
        score
    )
    return (
        F.when(
            contains_any(verdict, REJECTION_WORDS),
            build_grade(capped_score, "C", "HIGH RISK / MARGINAL"),
        )
        .when(
            score >= GRADE_A_MIN_SCORE, build_grade(score, "A", "EXCELLENT / ELIGIBLE")
        )
        .when(score >= GRADE_B_MIN_SCORE, build_grade(score, "B", "GOOD / ELIGIBLE"))
        .otherwise(build_grade(score, "C", "ELIGIBLE / CAUTION REQUIRED"))
    )
