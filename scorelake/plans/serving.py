"""Batch inference on tables and scoring requests with a saved classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake.domain import FEATURES, HIGH_RISK, LABEL, SAMPLE_KEY
from scorelake.errors import ScorelakeError
from scorelake.functions import advice
from scorelake.functions.probabilities import class_by_threshold
from scorelake.functions.verdicts import is_risk
from scorelake.ml import recipes
from scorelake.ml.classifier import Classifier
from scorelake.plans.preparation import clean_samples
from scorelake.plans.requests import (
    MISSING_FEATURE_DEFAULT,
    REQUEST_KEY,
    is_accepted,
    validate_requests,
)
from scorelake.runtime import materialize, create_scratch_dir
from scorelake.sources.csv_tables import append_csv
from scorelake.sources.tables import read_samples, read_table, replace_parquet

RESPONSES_TABLE = "answers"
REJECTED = "rejected"
# The lender declines a loan when the high-risk probability is at or above this threshold.
RISK_THRESHOLD = 0.3


def add_predictions(
    df: DataFrame, model_dir: str, risk_threshold: float | None = None
) -> DataFrame:
    """Add ``scorable`` and the saved model's predictions, which are null if a feature is missing.

    If ``risk_threshold`` is set, also add ``all_probabilities`` (keyed by label) and ``decision``.
    The decision is high risk if and only if the high-risk probability is at or above the
    threshold, regardless of which class is the most probable.
    """
    classifier = Classifier.load(df.sparkSession, model_dir)
    predictions = classifier.predict(
        df.withColumn("scorable", classifier.is_scorable())
    )
    if risk_threshold is None:
        return predictions
    if HIGH_RISK not in classifier.codes.labels:
        raise ScorelakeError(
            f"the model in {model_dir} has no {HIGH_RISK} label to decide on"
        )
    high_risk_index = classifier.codes.labels.index(HIGH_RISK)
    decision_index = class_by_threshold(
        F.col("probabilities"), high_risk_index, risk_threshold
    )
    return predictions.withColumns(
        {
            "all_probabilities": classifier.by_label(),
            "decision": classifier.codes.decode(decision_index),
        }
    )


def answer(requests: DataFrame, classifier: Classifier) -> DataFrame:
    """Filter parsed requests to the accepted ones and score them, filling null features with 0."""
    return classifier.predict(
        requests.where(is_accepted()).fillna(MISSING_FEATURE_DEFAULT, list(FEATURES))
    )


def get_rejected_requests(requests: DataFrame) -> DataFrame:
    """Return the parsed requests that were not accepted, each with its validation outcome."""
    return requests.where(~is_accepted()).drop(*FEATURES)


def to_prediction_log(predictions: DataFrame) -> DataFrame:
    """Project scored requests onto the prediction log schema."""
    return predictions.select(
        F.col(REQUEST_KEY).alias("entry_id"),
        "field_id",
        *FEATURES,
        F.col("predicted_label").alias("target_label"),
        F.col("confidence").cast("string"),
        F.col("received_at").alias("logged_at"),
    )


def answer_requests(
    deliveries: DataFrame, model_dir: str, output_dir: str
) -> DataFrame:
    """Score each valid request once, quarantine the rest, and return the written responses."""
    classifier = Classifier.load(deliveries.sparkSession, model_dir)
    requests = materialize(validate_requests(deliveries))
    replace_parquet(get_rejected_requests(requests), f"{output_dir}/{REJECTED}")
    responses = answer(requests, classifier).select(
        REQUEST_KEY,
        *FEATURES,
        "predicted_class",
        "predicted_label",
        F.col("confidence").alias("confidence_score"),
        classifier.by_label().alias("all_probabilities"),
    )
    return replace_parquet(responses, f"{output_dir}/{RESPONSES_TABLE}")


def assess(deliveries: DataFrame, model_dir: str, log_dir: str) -> DataFrame:
    """Score valid requests, append them to the CSV log, and return them with advice and a summary.

    The advice rules run on the raw features, so a missing feature violates no rule even though
    it is filled with 0 for the model.
    """
    classifier = Classifier.load(deliveries.sparkSession, model_dir)
    requests = validate_requests(deliveries).withColumn("breaches", advice.breaches())
    predictions = materialize(answer(requests, classifier))
    append_csv(to_prediction_log(predictions), log_dir)

    predicted_label = F.col("predicted_label")
    advisories = advice.advisories(predicted_label, F.col("breaches"))
    return predictions.select(
        REQUEST_KEY,
        predicted_label,
        F.col("confidence").alias("confidence_score"),
        is_risk(predicted_label).alias("is_risk"),
        F.col("breaches")["topic"].alias("breaches"),
        advisories["topic"].alias("advice"),
        advice.narrative(predicted_label, advisories).alias("narrative"),
    )


def deploy_starter_model(spark: SparkSession, data_dir: str) -> str:
    """Train the lightweight starter model on all cleaned samples, save it and return its path."""
    samples = materialize(clean_samples(read_samples(spark, data_dir)))
    model_dir = create_scratch_dir(spark, "model")
    recipes.STARTER.fit(samples).classifier.save(spark, model_dir)
    return model_dir


def predict_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each sample's loan status with a model that has been saved and reloaded."""
    samples = read_samples(spark, data_dir)
    predictions = add_predictions(samples, deploy_starter_model(spark, data_dir))
    return predictions.select(
        SAMPLE_KEY, LABEL, "scorable", "predicted_class", "predicted_label"
    )


def risk_threshold_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each sample at the lender's risk threshold and flag changes from the prediction."""
    samples = read_samples(spark, data_dir)
    model_dir = deploy_starter_model(spark, data_dir)
    return add_predictions(samples, model_dir, RISK_THRESHOLD).select(
        SAMPLE_KEY,
        LABEL,
        "scorable",
        "all_probabilities",
        F.col("all_probabilities")[HIGH_RISK].alias("risk_probability"),
        "predicted_label",
        F.col("decision").alias("decided_label"),
        (F.col("decision") != F.col("predicted_label")).alias("flipped"),
    )


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class, label, confidence and class probabilities of each valid scoring request."""
    raw_requests = read_table(spark, data_dir, "scoring_requests")
    model_dir = deploy_starter_model(spark, data_dir)
    return answer_requests(
        raw_requests, model_dir, create_scratch_dir(spark, "answers")
    )


def assess_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full loan assessment for each valid scoring request."""
    raw_requests = read_table(spark, data_dir, "scoring_requests")
    return assess(
        raw_requests,
        deploy_starter_model(spark, data_dir),
        create_scratch_dir(spark, "log"),
    )
