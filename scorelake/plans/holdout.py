"""Model evaluation based on the class probabilities stored for holdout samples."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake.domain import HIGH_RISK, LABEL, SAMPLE_KEY, STATUSES
from scorelake.functions.numbers import round_half_even
from scorelake.functions.probabilities import (
    class_code,
    class_name,
    argmax_class,
    weighted_vote,
)
from scorelake.operators import curves, metrics
from scorelake.operators.classes import lookup_by_class
from scorelake.operators.reports import format_classification_report
from scorelake.runtime import materialize, create_scratch_dir
from scorelake.sources import storage
from scorelake.sources.tables import read_samples, read_table

MODEL_COL = "model_name"
# The probability column and display name of each status, ordered by class code.
PROBABILITY_COLUMNS = ("p_high_risk", "p_premium", "p_standard")
DISPLAY_NAMES = ("High Risk", "Premium", "Standard")

VOTE_WEIGHTS = {"forest": 3}
VOTE_MEMBERS = ("forest", "boosted")
# Averaged probabilities that are equal within this tolerance or precision are treated as ties.
TIE_TOLERANCE = 1e-9
COMPARISON_PRECISION = 10

SWEEP_PERCENTS = range(0, 101, 5)


def compute_soft_vote(
    scores: DataFrame, weights: Mapping[str, float] = VOTE_WEIGHTS
) -> DataFrame:
    """Compute a weighted soft vote per sample over the models that scored it.

    Models not listed in ``weights`` have a weight of 1.
    """
    weight = F.coalesce(lookup_by_class(MODEL_COL, weights, "double"), F.lit(1.0))
    n_members = F.count("*").cast("int")
    weighted_means = (
        F.when(n_members == 1, F.max(name)).otherwise(
            F.sum(weight * F.col(name)) / F.sum(weight)
        )
        for name in PROBABILITY_COLUMNS
    )
    return (
        scores.dropna(subset=PROBABILITY_COLUMNS)
        .groupBy(SAMPLE_KEY)
        .agg(n_members, *weighted_means)
        .toDF(SAMPLE_KEY, "n_members", *PROBABILITY_COLUMNS)
        .withColumn(
            "predicted_class",
            argmax_class(F.array(*PROBABILITY_COLUMNS), TIE_TOLERANCE),
        )
        .withColumn("predicted_label", class_name(F.col("predicted_class"), STATUSES))
        .withColumn("confidence", F.greatest(*PROBABILITY_COLUMNS))
    )


def join_predictions_with_labels(scores: DataFrame, samples: DataFrame) -> DataFrame:
    """Return the ``predicted_label`` and true label for score rows with no null probabilities."""
    predicted = class_name(argmax_class(F.array(*PROBABILITY_COLUMNS)), STATUSES)
    complete_scores = scores.dropna(subset=PROBABILITY_COLUMNS)
    predictions = complete_scores.select(
        SAMPLE_KEY, MODEL_COL, predicted.alias("predicted_label")
    )
    return _join_true_labels(predictions, samples)


def get_risk_scores(scores: DataFrame, samples: DataFrame) -> DataFrame:
    """Return each model's high-risk probability as ``score``, with the ``is_positive`` label."""
    is_positive = (F.col(LABEL) == HIGH_RISK).alias("is_positive")
    risk_scores = scores.select(
        SAMPLE_KEY, MODEL_COL, F.col("p_high_risk").alias("score")
    ).dropna()
    return risk_scores.join(
        samples.select(SAMPLE_KEY, is_positive).dropna(), SAMPLE_KEY
    )


def publish_metrics(
    scores: DataFrame, samples: DataFrame, metrics_dir: str
) -> DataFrame:
    """Return each model's averaged metrics with the champion flagged.

    Also writes the rounded accuracy and weighted F1 to ``metrics_dir`` as JSON.
    """
    per_class_scores = metrics.compute_class_metrics(
        _compute_model_confusion(scores, samples), [MODEL_COL]
    )
    averages = materialize(
        metrics.compute_average_metrics(per_class_scores, [MODEL_COL])
    )
    rounded_metrics = (
        F.bround(name, 4).alias(name) for name in ("accuracy", "weighted_f1")
    )
    storage.require_safe_to_overwrite(scores.sparkSession, metrics_dir)
    averages.select(MODEL_COL, *rounded_metrics).write.mode("overwrite").json(
        metrics_dir
    )
    return metrics.mark_champion(averages, "weighted_f1", MODEL_COL)


def publish_class_report(
    scores: DataFrame, samples: DataFrame, report_dir: str
) -> DataFrame:
    """Return precision, recall, F1 and support per model and class, and write them as text."""
    report = materialize(
        metrics.compute_class_metrics(
            _compute_model_confusion(scores, samples), [MODEL_COL]
        )
    )
    text_df = report.groupBy(MODEL_COL).agg(
        F.format_string("%s\n%s\n", MODEL_COL, format_classification_report())
    )
    storage.require_safe_to_overwrite(scores.sparkSession, report_dir)
    text_df.sortWithinPartitions(MODEL_COL).drop(MODEL_COL).write.mode(
        "overwrite"
    ).text(report_dir)
    return report.drop("n_hits")


def build_member_and_vote_scores(
    scores: DataFrame, members: Sequence[str]
) -> DataFrame:
    """Return the ``probabilities`` of each ensemble member and of their equal-weight ``vote``.

    Only samples scored by every member are included.
    """

    def get_model_probabilities(model: str) -> Column:
        return F.array(
            *(
                F.max(F.when(F.col(MODEL_COL) == model, F.col(p)))
                for p in PROBABILITY_COLUMNS
            )
        )

    member_probs = [get_model_probabilities(model) for model in members]
    vote_probs = weighted_vote(member_probs, [1] * len(members), len(STATUSES))
    return (
        scores.dropna(subset=PROBABILITY_COLUMNS)
        .where(F.col(MODEL_COL).isin(*members))
        .groupBy(SAMPLE_KEY)
        .agg(
            F.count("*").alias("n_members"),
            F.array(*member_probs, vote_probs).alias("arrays"),
        )
        .where(F.col("n_members") == len(members))
        .withColumn("by_model", F.map_from_arrays(F.lit([*members, "vote"]), "arrays"))
        .select(SAMPLE_KEY, F.explode("by_model").alias(MODEL_COL, "probabilities"))
    )


def compare_vote_with_members(
    scores: DataFrame, samples: DataFrame, members: Sequence[str] = VOTE_MEMBERS
) -> DataFrame:
    """Compute weighted F1, high-risk recall and high-risk average precision per model.

    Covers each ensemble member and their vote, as returned by `build_member_and_vote_scores`.
    """
    rounded_probs = F.transform(
        "probabilities", lambda p: round_half_even(p, COMPARISON_PRECISION)
    )
    labelled_df = materialize(
        _join_true_labels(
            build_member_and_vote_scores(scores, members), samples
        ).select(
            MODEL_COL,
            LABEL,
            class_name(argmax_class(rounded_probs), STATUSES).alias("predicted_label"),
            rounded_probs[0].alias("score"),
            (F.col(LABEL) == HIGH_RISK).alias("is_positive"),
        )
    )
    counts = metrics.compute_confusion_counts(
        labelled_df, LABEL, "predicted_label", [MODEL_COL]
    )
    risk_recall = F.max(
        F.col("recall_score") * (F.col("class_label") == HIGH_RISK).cast("int")
    )
    averages = metrics.compute_average_metrics(
        metrics.compute_class_metrics(counts, [MODEL_COL]),
        [MODEL_COL],
        also=[risk_recall.alias("risk_recall")],
    )
    avg_precision_df = curves.average_precision(labelled_df, [MODEL_COL]).select(
        MODEL_COL, F.col("average_precision").alias("risk_average_precision")
    )
    return averages.select(MODEL_COL, "n_samples", "weighted_f1", "risk_recall").join(
        avg_precision_df, MODEL_COL
    )


def soft_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each holdout sample by soft vote of all stored models, weighting the forest 3x."""
    return compute_soft_vote(read_table(spark, data_dir, "holdout_scores"))


def model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored model's accuracy, macro and weighted averages, and champion flag."""
    return publish_metrics(
        *_read_scores_and_samples(spark, data_dir),
        f"{create_scratch_dir(spark, 'metrics')}/json",
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dense 3x3 confusion matrix of each stored model."""
    return metrics.densify_confusion_matrix(
        _compute_model_confusion(*_read_scores_and_samples(spark, data_dir)),
        STATUSES,
        [MODEL_COL],
    )


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return precision, recall, F1 and support per class for each stored model."""
    report_dir = f"{create_scratch_dir(spark, 'report')}/text"
    return publish_class_report(*_read_scores_and_samples(spark, data_dir), report_dir)


def prediction_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted classes with their display names and an ``is_correct`` flag."""
    actual = class_code(F.col(LABEL), STATUSES)
    predicted = class_code(F.col("predicted_label"), STATUSES)
    return join_predictions_with_labels(
        *_read_scores_and_samples(spark, data_dir)
    ).select(
        SAMPLE_KEY,
        MODEL_COL,
        actual.alias("actual_class"),
        class_name(actual, DISPLAY_NAMES).alias("actual_name"),
        predicted.alias("predicted_class"),
        class_name(predicted, DISPLAY_NAMES).alias("predicted_name"),
        (actual == predicted).alias("is_correct"),
    )


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored model's exact precision-recall curve for the high-risk class."""
    return curves.compute_precision_recall_curve(
        get_risk_scores(*_read_scores_and_samples(spark, data_dir)), [MODEL_COL]
    )


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored model's exact average precision for the high-risk class."""
    return curves.average_precision(
        get_risk_scores(*_read_scores_and_samples(spark, data_dir)), [MODEL_COL]
    )


def average_precision_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each stored model's high-risk average precision to within 0.01, without a sort."""
    return curves.estimate_average_precision(
        get_risk_scores(*_read_scores_and_samples(spark, data_dir)), [MODEL_COL]
    )


def risk_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare true and false positives across high-risk probability thresholds in 5% steps."""
    return curves.sweep_thresholds(
        get_risk_scores(*_read_scores_and_samples(spark, data_dir)),
        [MODEL_COL],
        SWEEP_PERCENTS,
    )


def vote_vs_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the soft vote of random forest and boosted trees with each individual model."""
    return compare_vote_with_members(*_read_scores_and_samples(spark, data_dir))


def _read_scores_and_samples(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    scores = read_table(spark, data_dir, "holdout_scores")
    return scores, read_samples(spark, data_dir)


def _join_true_labels(df: DataFrame, samples: DataFrame) -> DataFrame:
    valid_samples = samples.where(F.col(LABEL).isin(*STATUSES))
    return df.join(valid_samples.select(SAMPLE_KEY, LABEL), SAMPLE_KEY)


def _compute_model_confusion(scores: DataFrame, samples: DataFrame) -> DataFrame:
    labelled_df = join_predictions_with_labels(scores, samples)
    return metrics.compute_confusion_counts(
        labelled_df, LABEL, "predicted_label", [MODEL_COL]
    )
