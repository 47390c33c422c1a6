"""Soil and rainfall rules, and the advice given when a field violates them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from scorelake.domain import NITROGEN, PH, RAIN
from scorelake.functions.text import trim_ascii
from scorelake.functions.verdicts import is_risk

SEVERE_IMPACTS = ("Critical", "High")


@dataclass(frozen=True)
class AdviceRule:
    """A minimum threshold for one feature, and the advice for fields that fall below it."""

    feature: str
    limit: float
    topic: str
    impact: str
    remedy: str

    @property
    def is_severe(self) -> bool:
        return any(keyword in self.impact for keyword in SEVERE_IMPACTS)

    def is_broken(self) -> Column:
        """Return whether the feature is below the limit. Null is not a violation."""
        return F.coalesce(F.col(self.feature) < self.limit, F.lit(False))


# The lender's agronomic thresholds and advice text, in output order.
ACID_SOIL_RULE = AdviceRule(
    PH,
    5.8,
    "Soil Acidification",
    "High (Nutrient Lock)",
    "Immediate Liming (CaCO3) required to unlock Phosphorus uptake.",
)
DROUGHT_RULE = AdviceRule(
    RAIN,
    750,
    "Hydraulic Deficit",
    "Critical (Yield Gap)",
    "Switch to drought-resistant cultivars and implement mulching to preserve moisture.",
)
LOW_NITROGEN_RULE = AdviceRule(
    NITROGEN,
    30,
    "Nitrogen Depletion",
    "Medium (Stunted Growth)",
    "Leguminous intercropping (Soy/Beans) to naturally fix atmospheric Nitrogen.",
)
RULES = (ACID_SOIL_RULE, DROUGHT_RULE, LOW_NITROGEN_RULE)

# Templates for the summary that accompanies a verdict.
NO_ISSUES_MESSAGE = "Optimal profile detected. All systems green."
RISK_WITHOUT_ADVICE_TEMPLATE = (
    "Analysis complete. Status: %s. Profile requires technical review."
)
RISK_WITH_ADVICE_TEMPLATE = "Analysis complete. Status: %s. Recommendations: %s"


def breaches(rules: Sequence[AdviceRule] = RULES) -> Column:
    """Return violations as an array of (topic, measured, impact, remedy, is_severe) structs."""

    def build_advisory(rule: AdviceRule) -> Column:
        return F.struct(
            F.lit(rule.topic).alias("topic"),
            F.col(rule.feature).alias("measured"),
            F.lit(rule.impact).alias("impact"),
            F.lit(rule.remedy).alias("remedy"),
            F.lit(rule.is_severe).alias("is_severe"),
        )

    return F.array_compact(
        F.array(*(F.when(rule.is_broken(), build_advisory(rule)) for rule in rules))
    )


def advisories(verdict: Column, violations: Column) -> Column:
    """Return the row's `breaches` if the verdict indicates risk, otherwise an empty array."""
    return F.when(is_risk(verdict), violations).otherwise(F.array())


def narrative(verdict: Column, advice: Column) -> Column:
    """Build the summary text for a verdict and its `advisories`."""
    status = F.upper(trim_ascii(verdict))
    recommendations = F.transform(
        advice, lambda item: F.concat_ws(". ", item["topic"], item["remedy"])
    )
    return (
        F.when(~is_risk(verdict), NO_ISSUES_MESSAGE)
        .when(
            F.size(advice) == 0, F.format_string(RISK_WITHOUT_ADVICE_TEMPLATE, status)
        )
        .otherwise(
            F.format_string(
                RISK_WITH_ADVICE_TEMPLATE, status, F.array_join(recommendations, " . ")
            )
        )
    )
