"""Jobs that train, evaluate and deploy the loan classifier."""

from __future__ import annotations

import logging
import operator
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake.domain import FEATURES, LABEL, SAMPLE_KEY, SCORE
from scorelake.ml import recipes
from scorelake.ml.evaluation import Evaluation
from scorelake.ml.recipes import FitResult, TrainingRecipe
from scorelake.operators.metrics import SCORE_COLUMNS, compute_class_metrics
from scorelake.operators.ranking import with_surrogate_key
from scorelake.operators.splitting import TrainTestSplit, split_random, split_stratified
from scorelake.plans.gold import rebuild_gold
from scorelake.plans.preparation import clean_samples, impute_samples
from scorelake.runtime import (
    run_concurrently,
    materialize,
    ensure_min_partitions,
    create_scratch_dir,
)
from scorelake.sources.csv_tables import read_csv, replace_csv
from scorelake.sources.fallback import Sources, first_available
from scorelake.sources.runs import append_training_run
from scorelake.sources.tables import read_parquet, read_samples

log = logging.getLogger(__name__)

TRAINING_EXPORT = "processed"
EXPORT_SCHEMA = ", ".join([*(f"{name} double" for name in FEATURES), f"{LABEL} string"])


@dataclass(frozen=True)
class TrainingResult:
    """A fitted recipe, its materialized train and test ``predictions``, and its evaluation."""

    fitted: FitResult
    predictions: DataFrame
    evaluation: Evaluation

    def verdicts(self) -> DataFrame:
        """Return each sample's label, test set flag, predicted label and class probabilities."""
        return select_prediction_columns(self.predictions)


def select_prediction_columns(predictions: DataFrame) -> DataFrame:
    """Select the prediction columns that a training job reports."""
    return predictions.select(
        SAMPLE_KEY, LABEL, "is_test", "predicted_label", "probabilities"
    )


def with_sample_keys(samples: DataFrame) -> DataFrame:
    """Add a surrogate key if needed and materialize, so training does not rescan the source.

    The gold table and CSV exports have no key of their own.
    """
    has_key = SAMPLE_KEY in samples.columns
    return materialize(samples if has_key else with_surrogate_key(samples, SAMPLE_KEY))


def split_train_test(samples: DataFrame) -> TrainTestSplit:
    """Split the samples 80/20 into training and test sets, stratified by label."""
    return split_stratified(with_sample_keys(samples), SAMPLE_KEY, LABEL)


def train_and_evaluate(
    split: TrainTestSplit, recipe: TrainingRecipe, model_dirs: Sequence[str] = ()
) -> TrainingResult:
    """Fit a recipe on the training set only, score all rows and evaluate on the test set.

    The fitted classifier overwrites the model in each of ``model_dirs``.
    """
    spark = split.rows.sparkSession
    fitted = recipe.fit(split.train)
    jobs = [
        lambda: materialize(
            fitted.classifier.predict(ensure_min_partitions(split.rows))
        ),
        *(
            partial(fitted.classifier.save, spark, model_dir)
            for model_dir in set(model_dirs)
        ),
    ]
    predictions, *_ = run_concurrently(spark, operator.call, jobs)
    evaluation = Evaluation.of(predictions.where("is_test"), LABEL)
    log.info(
        "%s on held-out rows: %s\n%s",
        recipe.name,
        evaluation.headline(4),
        evaluation.report,
    )
    return TrainingResult(fitted, predictions, evaluation)


def train_production(
    samples: DataFrame,
    model_dir: str,
    runs_dir: str,
    recipe: TrainingRecipe = recipes.PRODUCTION,
) -> TrainingResult:
    """Clean, split, scale, balance and train; save the model with its metrics; record the run."""
    spark = samples.sparkSession
    result = train_and_evaluate(
        split_train_test(clean_samples(samples)), recipe, [model_dir]
    )
    result.evaluation.publish(spark, model_dir, result.evaluation.headline(digits=4))
    _record_run(spark, runs_dir, recipe, result)
    return result


def train_from_first_source(
    sources: Sources, model_dir: str, recipe: TrainingRecipe = recipes.PRODUCTION
) -> DataFrame:
    """Train on the first available source and save the model with its evaluation reports.

    Returns one row per loan status with ``source_used``, the sample count and test set metrics.
    """
    source_name, samples = first_available(sources)
    result = train_and_evaluate(
        split_train_test(clean_samples(samples)), recipe, [model_dir]
    )
    result.evaluation.publish(
        samples.sparkSession, model_dir, result.evaluation.headline()
    )

    class_counts = result.predictions.groupBy(LABEL).agg(
        F.count("*").alias("n_samples")
    )
    class_metrics = compute_class_metrics(result.evaluation.counts).withColumnRenamed(
        "class_label", LABEL
    )
    return (
        class_counts.join(class_metrics, LABEL, "left")
        .fillna(0)
        .select(
            LABEL,
            F.lit(source_name).alias("source_used"),
            "n_samples",
            "support",
            *SCORE_COLUMNS.values(),
        )
    )


def retrain(
    samples: DataFrame,
    model_dirs: Sequence[str],
    export_dir: str,
    runs_dir: str,
    recipe: TrainingRecipe = recipes.CHAMPION,
) -> TrainingResult:
    """Retrain the champion model, overwrite it in all ``model_dirs``, export its training set."""
    spark = samples.sparkSession
    result = train_and_evaluate(
        split_train_test(impute_samples(samples)), recipe, model_dirs
    )
    log.info(
        "held-out samples by actual and predicted status: %s",
        result.evaluation.confusion(),
    )
    _record_run(spark, runs_dir, recipe, result)
    for model_dir in model_dirs:
        result.evaluation.publish(
            spark, model_dir, result.evaluation.headline(digits=4)
        )
    export_training_set(result.fitted.rows, export_dir)
    return result


def export_training_set(train_df: DataFrame, export_dir: str) -> None:
    """Write features and labels to a single CSV table so that they stay aligned."""
    replace_csv(train_df.select(*FEATURES, LABEL), f"{export_dir}/{TRAINING_EXPORT}")


def train_from_export(
    spark: SparkSession,
    export_dir: str,
    model_dir: str,
    recipe: TrainingRecipe = recipes.SERVING,
) -> DataFrame:
    """Train and save the serving model from an exported training set, and return its metrics.

    The export is already oversampled, so the test set contains synthetic samples derived from
    training rows. This leakage overstates the accuracy on unseen fields.
    """
    split = split_train_test(
        read_csv(spark, f"{export_dir}/{TRAINING_EXPORT}", EXPORT_SCHEMA)
    )
    fitted = recipe.fit(split.train)
    evaluation = Evaluation.of(fitted.classifier.predict(split.test), LABEL)
    fitted.classifier.save(spark, model_dir)
    metrics = {
        "accuracy": evaluation.scores["accuracy"],
        "model_type": recipe.model_type,
        "training_date": datetime.now(UTC).isoformat(),
        "n_samples_train": fitted.n_rows,
        "target_column": LABEL,
    }
    evaluation.publish(spark, model_dir, metrics)
    return spark.createDataFrame(
        [
            (
                LABEL,
                split.n_train + split.n_test,
                split.n_test,
                fitted.n_rows,
                metrics["accuracy"],
            )
        ],
        "target_column string, n_exported long, n_test long, n_samples_train long, accuracy double",
    )


def try_weighted_vote(
    samples: DataFrame, recipe: TrainingRecipe = recipes.WEIGHTED_VOTE
) -> TrainingResult:
    """Train and evaluate the weighted voting ensemble on a random split, without saving it."""
    return train_and_evaluate(
        split_random(with_sample_keys(impute_samples(samples)), SAMPLE_KEY), recipe
    )


def train_production_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the production voting ensemble on the labelled samples and return its predictions."""
    samples = read_samples(spark, data_dir)
    output_dir = create_scratch_dir(spark, "train")
    return train_production(
        samples, f"{output_dir}/model", f"{output_dir}/runs"
    ).verdicts()


def train_on_fresh_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild gold, train the production ensemble, and return predicted and rule-based labels."""
    gold = read_parquet(spark, rebuild_gold(spark, data_dir))
    output_dir = create_scratch_dir(spark, "train")
    predictions = train_production(
        gold, f"{output_dir}/model", f"{output_dir}/runs"
    ).predictions
    return predictions.select(
        "field_id", SCORE, LABEL, "is_test", "predicted_label", "confidence"
    )


def retrain_champion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the champion model on the labelled samples and return its predictions."""
    samples = read_samples(spark, data_dir)
    output_dir = create_scratch_dir(spark, "train")
    model_dirs = [f"{output_dir}/serving", f"{output_dir}/production"]
    return retrain(
        samples, model_dirs, f"{output_dir}/data", f"{output_dir}/runs"
    ).verdicts()


def train_weighted_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the voting ensemble (regression, forest, tree; weights 1:3:1), return predictions."""
    return try_weighted_vote(read_samples(spark, data_dir)).verdicts()


def train_from_exported_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the champion model's training set, then train the serving model from that export."""
    samples = read_samples(spark, data_dir)
    output_dir = create_scratch_dir(spark, "train")
    export_training_set(
        recipes.CHAMPION.balance(split_train_test(impute_samples(samples)).train),
        output_dir,
    )
    return train_from_export(spark, output_dir, f"{output_dir}/model")


def _record_run(
    spark: SparkSession, runs_dir: str, recipe: TrainingRecipe, result: TrainingResult
) -> None:
    metrics = result.evaluation.scores
    append_training_run(spark, runs_dir, recipe.name, recipe.parameters(), metrics)
