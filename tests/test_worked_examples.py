"""Tests for reports on small synthetic datasets with hand-calculated expected results."""

import json
import math
from datetime import date, datetime

import pytest

from scorelake.domain import HIGH_RISK, PREMIUM, STANDARD
from scorelake.plans import (
    audit,
    feedback,
    gold,
    holdout,
    monitoring,
    score_analysis,
    weather,
)
from tests.support import assert_same_rows, collect_tuples, write_table

HISTORY = [
    (1, "a", "time,verdict,confidence"),
    (2, "a", "09:15:00, approved ,85.5%"),
    (3, "a", "09:16:00,HIGH_RISK,90%,one cell too many"),
    (4, "a", "High Risk,5,72.5"),
    (5, "a", "09:18:00,pending,99%"),
    (6, "b", " "),
    (7, "b", "10:00:00,standard,8.0"),
    (8, "c", "eligible,0.87"),
    (9, "d", "approved,61%"),
    (10, "d", "approved,n/a%"),
]


@pytest.fixture
def run(spark, small_dir, tmp_path):
    def run_query(query, **tables):
        for name, rows in tables.items():
            write_table(tmp_path, name, rows, like=small_dir)
        return collect_tuples(query(spark, str(tmp_path)))

    return run_query


def rows_to_dicts(column_names, rows):
    return [dict(zip(column_names.split(), row, strict=True)) for row in rows]


def make_weather_response(**series):
    return json.dumps({"properties": {"parameter": series}})


def test_gold(run):
    soil_columns = " ".join(
        f"soil_{name}_5_15cm_mean" for name in ("phh2o", "nitrogen", "ocd")
    )
    measurements = [
        ("A", 80, 2, 30, 130, 150),
        ("B", 40, None, 10, 60, None),
        ("C", None, 4, 20, 0, 40),
    ]
    latest_response = make_weather_response(
        PRECTOTCORR={"20240101": 30, "20240102": 50}
    )
    actual = run(
        gold.gold_credit_scoring,
        field_images=[(name, 1, None) for name in "ABCD"],
        field_yields=rows_to_dicts(
            "field_id yield", [("A", 8), ("B", 6), ("C", 1), ("c", 99)]
        ),
        field_info=rows_to_dicts(
            f"field_id {soil_columns} climate_2023_1_pr climate_2024_7_pr", measurements
        ),
        climate_responses=[(1, 1, None, "{"), (2, 1, None, latest_response)],
    )
    # Precipitation is 0.7 * monthly mean + 12. B scores 30 + 14.727 + 15, and C 5 + 7.091 + 22.5.
    expected = [
        ("A", 110.0, 8.0, 2.0, 3.0, 8.0, 100.0, PREMIUM),
        ("B", 54.0, 4.0, 3.0, 1.0, 6.0, 59.73, STANDARD),
        ("C", 26.0, 6.0, 4.0, 2.0, 1.0, 34.59, HIGH_RISK),
    ]
    assert_same_rows(actual, expected)


def test_audit_log(run):
    expected = [
        (2, "a", "09:15:00", "APPROVED", "85.5%", 85.5),
        (4, "a", "Live", "HIGH RISK", "72.5", 72.5),
        (7, "b", "10:00:00", "STANDARD", "8.0", 8.0),
        (8, "c", "Live", "ELIGIBLE", "0%", 0.0),
        (9, "d", "Live", "APPROVED", "61%", 61.0),
        (10, "d", "Live", "APPROVED", "n/a%", None),
    ]
    assert_same_rows(run(audit.audit_log_export, audit_lines=HISTORY), expected)


def test_recent_audit_entries(run):
    def select_recent_entries(spark, data_dir):
        return audit.audit_recent_entries(spark, data_dir).select(
            "log_file", "recency", "line_id"
        )

    lines = [
        *((line_id, "a", "approved") for line_id in range(12)),
        (12, "a", "note"),
        (13, "b", "risk"),
    ]
    expected = [
        *(("a", recency, 12 - recency) for recency in range(1, 11)),
        ("b", 1, 13),
    ]
    assert_same_rows(run(select_recent_entries, audit_lines=lines), expected)


def test_grade_badges(run):
    expected = [
        ("a", 4, "Recent", "HIGH RISK", 40.0, "C", "HIGH RISK / MARGINAL"),
        ("b", 7, "10:00:00", "STANDARD", 80.0, "A", "EXCELLENT / ELIGIBLE"),
        ("c", 8, "Recent", "ELIGIBLE", 8.7, "C", "ELIGIBLE / CAUTION REQUIRED"),
    ]
    assert_same_rows(run(audit.feedback_grade_badge, audit_lines=HISTORY), expected)


def test_model_metrics(run):
    risky = (0.8, 0.0, 0.2)
    safe = (0.1, 0.0, 0.9)
    tied = (0.5, 0.0, 0.5)
    probabilities = {"forest": [tied, risky, safe, safe, safe], "tree": [safe] * 5}
    actual = run(
        holdout.model_metrics,
        labelled_fields=rows_to_dicts(
            "sample_id loan_status", enumerate([HIGH_RISK, *[STANDARD] * 3])
        ),
        holdout_scores=[
            (i, name, *p)
            for name in probabilities
            for i, p in enumerate(probabilities[name])
        ],
    )
    # Forest precision, recall and F1: 1/2, 1, 2/3 for HIGH_RISK, and 1, 2/3, 4/5 for STANDARD.
    expected = [
        ("forest", 4, 3 / 4, 3 / 4, 5 / 6, 11 / 15, 7 / 8, 3 / 4, 23 / 30, True),
        ("tree", 4, 3 / 4, 3 / 8, 1 / 2, 3 / 7, 9 / 16, 3 / 4, 9 / 14, False),
    ]
    assert_same_rows(actual, expected)


def test_credit_score_summary(run):
    # Constant precipitation and pH add 60 points per row, so the scores are 70, 80, 100 and null.
    rows = [
        (sample_id, 50, 6, avg_yield)
        for sample_id, avg_yield in enumerate([1, 2, 4, None])
    ]
    samples = rows_to_dicts("sample_id final_precipitation ph_level avg_yield", rows)
    expected = [(3, 250 / 3, math.sqrt(700 / 3), 70.0, 75.0, 80.0, 90.0, 100.0)]
    assert_same_rows(
        run(score_analysis.credit_score_summary, labelled_fields=samples), expected
    )


def test_verdict_spellings(run):
    entries = rows_to_dicts(
        "entry_id target_label", enumerate(["ok", "High Risk", None, "ok", "APPROVED"])
    )
    expected = [
        ("ok", 2, 0.5, 1, "OK"),
        ("APPROVED", 1, 0.25, 2, "APPROVED"),
        ("High Risk", 1, 0.25, 3, "RISK"),
    ]
    assert_same_rows(
        run(monitoring.verdict_spellings, prediction_log=entries), expected
    )


def test_confidence_outliers(run):
    # Q1 is 50 and Q3 is 60, so the 1.5 * IQR outlier bounds are 35 and 75.
    confidences = ["34", "35", "50", "52", "55", "58", "60", "75", "76", "N/A"]
    entries = rows_to_dicts("entry_id confidence", enumerate(confidences))
    expected = [(0, None, None, 34.0, "low"), (8, None, None, 76.0, "high")]
    assert_same_rows(
        run(monitoring.confidence_outliers, prediction_log=entries), expected
    )


def test_daily_weather(run):
    older_readings = {
        "20240228": 1,
        "20240229": 2,
        "20230229": 3,
        "2024011": 4,
        "20240301": "5",
    }
    bodies = [
        make_weather_response(PRECTOTCORR=older_readings, GWETROOT={"20240228": 0.5}),
        make_weather_response(
            PRECTOTCORR={"20240228": -999, "20240229": 7.5, "20240302": None},
            GWETROOT=[],
        ),
        make_weather_response(GWETROOT={"20240229": 0.1, "again": 0.2}).replace(
            "again", "20240229"
        ),
        make_weather_response(PRECTOTCORR={"20240228": 9})[:-1],
        None,
    ]
    responses = [
        (response_id, 7, None, body) for response_id, body in enumerate(bodies, 1)
    ]
    expected = [
        (7, date(2024, 2, 28), 1.0, 1, 0.5, 1, 1),
        (7, date(2024, 2, 29), 7.5, 2, 0.2, 3, 3),
    ]
    assert_same_rows(
        run(weather.climate_daily_table, climate_responses=responses), expected
    )


def test_input_drift(run):
    sunday = datetime(2025, 1, 12, 23, 59)
    monday = datetime(2025, 1, 13)
    logged = [(sunday, 4, 1), (sunday, 8, None), (None, 99, 1)]
    logged += [(monday, ph, None) for ph in (5, 9, 9, 9, math.nan)]
    entries = [(0, *entry) for entry in logged]
    actual = run(
        feedback.input_drift_report,
        labelled_fields=rows_to_dicts(
            "sample_id ph_level", enumerate([4, 4, 8, 8, None])
        ),
        prediction_log=rows_to_dicts(
            "entry_id logged_at ph_level organic_matter", entries
        ),
    )
    expected = [
        (date(2025, 1, 6), "ph_level", 2, 0, 0.0, 0, 0.0),
        (date(2025, 1, 6), "organic_matter", 1, 1, None, None, None),
        (date(2025, 1, 13), "ph_level", 4, 1, 1.0, 3, 0.75),
    ]
    assert len(actual) == 8
    assert_same_rows([row for row in actual if row[2]], expected)


def test_verdict_feedback(run):
    samples = [
        (1, "R", STANDARD),
        (2, "R", HIGH_RISK),
        (3, "R", None),
        (4, "S", STANDARD),
    ]
    verdicts = [("R", "rejected"), ("R", "APPROVED"), ("S", "High Risk"), ("S", "risk")]
    verdicts += [("S", "eligible"), ("S", "pending"), ("r", "risk"), (None, "risk")]
    entries = [(0, *entry, datetime(2025, 1, 6)) for entry in verdicts]
    entries += [(0, "R", None, datetime(2025, 1, 7)), (0, "R", "risk", None)]
    actual = run(
        feedback.logged_verdict_feedback,
        labelled_fields=rows_to_dicts(
            "sample_id field_id loan_status", [*samples, (5, None, HIGH_RISK)]
        ),
        prediction_log=rows_to_dicts(
            "entry_id field_id target_label logged_at", entries
        ),
    )
    expected = [
        (date(2025, 1, 6), 8, 1, 2, 1, 1, 3, 1 / 3, 1 / 2),
        (date(2025, 1, 7), 1, 0, 0, 0, 0, 1, 0.0, 0.0),
    ]
    assert_same_rows(actual, expected)
