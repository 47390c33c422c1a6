"""Tests for scoring and assessing requests with a saved model."""

import math
from collections import defaultdict

import pytest

from scorelake.domain import FEATURES, HIGH_RISK, LABEL, STATUSES
from scorelake.errors import MissingInputError, ScorelakeError
from scorelake.functions import advice
from scorelake.ml import recipes
from scorelake.plans import requests, requests_sql, serving
from scorelake.sources import schemas
from scorelake.sources.csv_tables import read_csv
from scorelake.sources.tables import read_table
from scorelake.streaming import intake
from tests.support import (
    assert_same_rows,
    read_complete_samples,
    is_missing,
    recall,
    collect_dicts,
    run_sql,
    stored_records,
    collect_tuples,
    weighted_f1,
)


@pytest.fixture(scope="module")
def model_dir(spark, small_dir):
    return serving.deploy_starter_model(spark, small_dir)


@pytest.fixture(scope="module")
def answers(spark, medium_dir):
    return serving.score_requests(spark, medium_dir)


@pytest.mark.parametrize(
    "body, outcome, ph_level",
    [
        ('{"features": 1, "features": {"ph_level": 2}}', "accepted", 2.0),
        ('{"features": {"ph_level": 2}, "features": 1}', "no_features", None),
        ('{"features": {"ph_level": "acid", "ph_level": 3}}', "accepted", 3.0),
        ('{"features": {"ph_level": 3, "ph_level": "acid"}}', "bad_value", None),
        (
            '{"features": {"ph_level": 100000000000000000000000000000}}',
            "accepted",
            1e29,
        ),
        ('{"features": {"ph_level": "~5"}}', "bad_value", None),
        ('{"features": {"ph_level": "5\\n"}}', "bad_value", None),
        ('{"features": {"ph_level": NaN}}', "bad_json", None),
        ('{"features": {"ph_level": 5,}}', "bad_json", None),
        ('{"features": {}, "note": "raw\nbreak"}', "bad_json", None),
        ('{"features": {}},{"seal": 0}]', "bad_json", None),
        (
            '{"features": {}, "note": "' + '\\"long\\\\' * 50_000 + '"}',
            "accepted",
            None,
        ),
    ],
    ids=range(12),
)
def test_request_bodies_are_parsed_strictly(spark, body, outcome, ph_level):
    parsed = requests.parse_requests(spark.createDataFrame([(body,)], "body string"))
    assert collect_tuples(parsed.select("outcome", "ph_level")) == [(outcome, ph_level)]


def test_saved_model_predicts_all_scorable_samples_and_meets_metric_thresholds(
    spark, medium_dir
):
    samples = {
        row["sample_id"]: row for row in stored_records(medium_dir, "labelled_fields")
    }
    rows = collect_dicts(serving.predict_saved_model(spark, medium_dir))
    assert sorted(row["sample_id"] for row in rows) == sorted(samples)
    for row in rows:
        has_missing = any(
            is_missing(samples[row["sample_id"]][name]) for name in FEATURES
        )
        assert row["scorable"] != has_missing
        assert row["predicted_label"] == (
            None if has_missing else STATUSES[row["predicted_class"]]
        )
    labelled = [row for row in rows if row["scorable"] and row[LABEL]]
    assert weighted_f1(labelled) >= 0.78 and recall(labelled, HIGH_RISK) >= 0.55


@pytest.mark.parametrize("threshold", [0.1, 0.7])
def test_risk_threshold_overrides_most_probable_class(
    spark, small_dir, model_dir, threshold
):
    samples = read_table(spark, small_dir, "labelled_fields")
    rows = collect_dicts(
        serving.add_predictions(samples, model_dir, threshold).where("scorable")
    )
    for row in rows:
        risk, premium, standard = row["probabilities"]
        assert (
            row["decision"]
            == STATUSES[0 if risk >= threshold else 1 + (standard > premium)]
        )
    assert any(row["decision"] != row["predicted_label"] for row in rows)


def test_risk_threshold_is_inclusive(spark, small_dir, model_dir):
    sample = (
        read_table(spark, small_dir, "labelled_fields")
        .dropna()
        .orderBy("sample_id")
        .limit(1)
    )
    risk = serving.add_predictions(sample, model_dir).first()["probabilities"][0]
    for threshold, is_high_risk in ((risk, True), (math.nextafter(risk, 1), False)):
        decision = serving.add_predictions(sample, model_dir, threshold).first()[
            "decision"
        ]
        assert (decision == HIGH_RISK) == is_high_risk


def test_risk_threshold_requires_model_with_high_risk_class(spark, small_dir, tmp_path):
    samples = read_table(spark, small_dir, "labelled_fields").dropna()
    eligible = samples.where(samples[LABEL] != HIGH_RISK)
    recipes.STARTER.fit(eligible).classifier.save(spark, str(tmp_path))
    with pytest.raises(ScorelakeError, match="no HIGH_RISK"):
        serving.add_predictions(samples, str(tmp_path), 0.3)


def test_lender_threshold_meets_high_risk_recall_and_precision_targets(
    spark, medium_dir
):
    rows = collect_dicts(serving.risk_threshold_decision(spark, medium_dir))
    assert {
        value for row in rows if not row["scorable"] for value in [*row.values()][3:]
    } == {None}
    labelled = [row for row in rows if row["scorable"] and row[LABEL]]
    flagged = [row for row in labelled if row["decided_label"] == HIGH_RISK]
    assert flagged == [row for row in labelled if row["risk_probability"] >= 0.3]
    n_true_positives, n_positives = (
        sum(row[LABEL] == HIGH_RISK for row in subset) for subset in (flagged, labelled)
    )
    assert n_true_positives >= max(0.7 * n_positives, 0.35 * len(flagged))
    assert any(row["flipped"] for row in flagged)


def test_each_accepted_request_gets_one_consistent_prediction(answers, medium_dir):
    validated = run_sql(medium_dir, requests_sql.REQUEST_VALIDATION)[1]
    accepted = [(row[0], *row[2:6]) for row in validated if row[1] == "accepted"]
    assert_same_rows(collect_tuples(answers.select("request_id", *FEATURES)), accepted)
    for row in collect_dicts(answers):
        by_label = dict(row["all_probabilities"])
        assert tuple(by_label) == STATUSES and sum(by_label.values()) == pytest.approx(
            1
        )
        assert row["predicted_label"] == STATUSES[row["predicted_class"]]
        assert (
            row["confidence_score"]
            == by_label[row["predicted_label"]]
            == max(by_label.values())
        )


def test_predictions_for_known_fields_mostly_match_labels(answers, medium_dir):
    labels_by_features = defaultdict(set)
    for _, label, *features in read_complete_samples(medium_dir):
        labels_by_features[tuple(features)].add(label)
    predicted = collect_tuples(answers.select(*FEATURES, "predicted_label"))
    matches = [
        row[4] in labels_by_features[row[:4]]
        for row in predicted
        if row[:4] in labels_by_features
    ]
    assert sum(matches) >= 0.7 * len(matches) > 0
    assert len({row[4] for row in predicted}) >= 2


def test_streaming_predictions_match_batch_predictions(spark, answers, medium_dir):
    received = read_table(spark, medium_dir, "scoring_requests").select(
        "request_id", "received_at"
    )
    expected = answers.join(received.distinct(), "request_id").select(
        "request_id", *FEATURES, "predicted_label", "confidence_score", "received_at"
    )
    assert_same_rows(
        collect_tuples(intake.score_requests_stream(spark, medium_dir)),
        collect_tuples(expected),
    )


def test_rejected_requests_are_quarantined(spark, awkward_dir, model_dir, tmp_path):
    raw_requests = read_table(spark, awkward_dir, "scoring_requests")
    serving.answer_requests(raw_requests, model_dir, str(tmp_path))
    validated = run_sql(awkward_dir, requests_sql.REQUEST_VALIDATION)[1]
    rejected = spark.read.parquet(f"{tmp_path}/rejected").select(
        "request_id", "outcome"
    )
    assert_same_rows(
        collect_tuples(rejected), [row[:2] for row in validated if row[1] != "accepted"]
    )


@pytest.mark.parametrize(
    "job", [serving.answer_requests, serving.assess, intake.start_scoring]
)
def test_missing_model_raises_and_writes_no_output(spark, awkward_dir, tmp_path, job):
    with pytest.raises(MissingInputError, match="saved model"):
        job(
            read_table(spark, awkward_dir, "scoring_requests"),
            str(tmp_path),
            f"{tmp_path}/out",
        )
    assert not (tmp_path / "out").exists()


def test_assessment_applies_rules_to_raw_request_features(spark, medium_dir):
    columns, parsed = run_sql(medium_dir, f"FROM {requests_sql.PARSED_REQUESTS}")
    accepted_by_id = {
        row[0]: dict(zip(columns, row)) for row in parsed if "accepted" in row
    }
    assessments = collect_dicts(serving.assess_requests(spark, medium_dir))
    assert sorted(row["request_id"] for row in assessments) == sorted(accepted_by_id)
    for row in assessments:
        provided = {
            name: x
            for name, x in accepted_by_id[row["request_id"]].items()
            if x is not None
        }
        breached = [
            rule
            for rule in advice.RULES
            if provided.get(rule.feature, rule.limit) < rule.limit
        ]
        assert row["breaches"] == [rule.topic for rule in breached]
        assert row["is_risk"] == (row["predicted_label"] == HIGH_RISK)
        assert row["advice"] == (row["breaches"] if row["is_risk"] else [])

        recommendations = " . ".join(
            f"{rule.topic}. {rule.remedy}" for rule in breached
        )
        outcome = (
            f"Recommendations: {recommendations}"
            if breached
            else "Profile requires technical review."
        )
        warning = f"Analysis complete. Status: HIGH_RISK. {outcome}"
        assert row["narrative"] == (
            warning if row["is_risk"] else advice.NO_ISSUES_MESSAGE
        )


def test_assessments_are_appended_to_prediction_log(
    spark, awkward_dir, model_dir, tmp_path
):
    raw_requests = read_table(spark, awkward_dir, "scoring_requests")
    for _ in range(2):
        assessed = serving.assess(raw_requests, model_dir, f"{tmp_path}/log")
    logged = collect_dicts(read_csv(spark, f"{tmp_path}/log", schemas.PREDICTION_LOG))
    assert_same_rows(
        [
            (row["entry_id"], row["target_label"], float(row["confidence"]))
            for row in logged
        ],
        2
        * collect_tuples(
            assessed.select("request_id", "predicted_label", "confidence_score")
        ),
    )
    assert all(row["logged_at"] and row["ph_level"] is not None for row in logged)
