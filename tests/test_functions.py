"""Edge-case tests for column functions, checked against hand-computed values."""

import pytest
from pyspark.sql import functions as F

from scorelake.functions import (
    advice,
    documents,
    images,
    numbers,
    probabilities,
    verdicts,
)
from scorelake.operators.scoring import rescale_fractions
from tests.support import assert_same_rows, collect_tuples

IMAGE = "array<array<array<double>>>"

CASES = {
    "half to even": (
        "double",
        lambda x: numbers.round_half_even(x, 2),
        [(0.125, 0.12), (0.375, 0.38), (-0.125, -0.12), (None, None)],
    ),
    "right-closed bands": (
        "double",
        lambda x: numbers.band_number(x, (0, 5, 14)),
        [(0.0, None), (5.0, 1), (5.01, 2), (14.0, 2), (14.1, None)],
    ),
    "decimal numbers": (
        "string",
        numbers.parse_decimal,
        [
            ("1.", 1.0),
            ("-.5E+1", -5.0),
            (".", None),
            ("1d", None),
            ("1\n", None),
            ("١", None),
        ],
    ),
    "percent": (
        "string",
        verdicts.confidence_percent,
        [("0.6", 60.0), ("\t55% ", 55.0), ("55 %", None), ("%", None), ("0,87", None)],
    ),
    "decision": (
        "string",
        verdicts.decision,
        [("7 Jan\vHigh risk ", "RISK"), ("à vérifier", "VÉRIFIER"), ("\f", "UNKNOWN")],
    ),
    "grade of an approval": (
        "double",
        lambda score: verdicts.grade(score, F.lit("approved"))["grade"],
        [(80.0, "A"), (79.9, "B"), (60.0, "B"), (59.9, "C")],
    ),
    "score of a refusal": (
        "double",
        lambda score: verdicts.grade(score, F.lit("High Risk"))["score"],
        [(95.0, 40.0), (12.0, 12.0)],
    ),
    "pixel mean": (
        IMAGE,
        images.pixel_mean,
        [
            ([[[1.0]], [[4.0]]], 2.5),
            (None, 0.0),
            ([[[]]], None),
            ([[[1.0, None]]], None),
        ],
    ),
    "first of near ties": (
        "array<double>",
        lambda p: probabilities.argmax_class(p, tolerance=1e-9),
        [([0.1, 0.45, 0.45 + 1e-12], 1), ([0.1, 0.44, 0.46], 2), (None, None)],
    ),
    "numbers in a document": (
        "string",
        lambda body: documents.extract_numbers_at_path(body, "a", "b"),
        [
            ('{"a": {"b": {"x": 1, "y": 2.5, "x": 3}}, "seal": []}', [2.5, 3.0]),
            ('{"a": {"b": {"x": 1, "y": "2", "z": 3}}}', None),
            ('{"a": {"b": {"x": "NaN"}}}', None),
            ('{"A": {"b": {"x": 1}}}', None),
            ('{"a": {"b": {"x": 1}}}, "more": 1', None),
        ],
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_column_function_returns_expected_values(spark, name):
    data_type, function, pairs = CASES[name]
    input_df = spark.createDataFrame([(value,) for value, _ in pairs], f"x {data_type}")
    assert_same_rows(
        collect_tuples(input_df.select("x", function(F.col("x")).alias("y"))), pairs
    )


def test_narrative_lists_each_recommendation(spark):
    field_df = spark.createDataFrame(
        [(5.0, 750.0, 29.9)], ["ph_level", "final_precipitation", "nitrogen_content"]
    )
    verdict = F.lit(" high risk ")
    narrative_col = advice.narrative(
        verdict, advice.advisories(verdict, advice.breaches())
    )
    assert field_df.select(narrative_col).first()[0] == (
        "Analysis complete. Status: HIGH RISK. Recommendations: "
        "Soil Acidification. Immediate Liming (CaCO3) required to unlock Phosphorus uptake. . "
        "Nitrogen Depletion. "
        "Leguminous intercropping (Soy/Beans) to naturally fix atmospheric Nitrogen."
    )


@pytest.mark.parametrize("greatest, factor", [(1.0, 100), (1.01, 1)])
def test_column_is_rescaled_only_if_all_values_are_fractions(spark, greatest, factor):
    df = spark.createDataFrame([(0.5,), (greatest,), (None,)], "x double")
    expected = [(0.5 * factor,), (greatest * factor,), (None,)]
    assert_same_rows(collect_tuples(rescale_fractions(df, "x")), expected)
