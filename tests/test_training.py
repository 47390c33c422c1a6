"""Tests for training job artifacts and reports, using small models in place of the real ones."""

import json
import logging
import math
from collections import Counter
from dataclasses import replace
from datetime import UTC, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from scorelake.domain import FEATURES, HIGH_RISK, LABEL
from scorelake.errors import MissingInputError
from scorelake.ml import recipes
from scorelake.ml.boosting import BoostedTreesEstimator
from scorelake.ml.classifier import Classifier
from scorelake.ml.learners import LogisticLearner, DecisionTreeLearner
from scorelake.plans import experiments, gold, preparation, requests, serving, training
from scorelake.sources.csv_tables import read_csv
from scorelake.sources.tables import read_parquet, read_table
from scorelake.sources.warehouse import CatalogWarehouse
from tests.support import assert_same_rows, collect_dicts, collect_tuples, weighted_f1


def make_fast_recipe(recipe, *learners):
    return replace(recipe, learners=learners or (DecisionTreeLearner(3),), weights=None)


FAST_PRODUCTION_RECIPE = make_fast_recipe(recipes.PRODUCTION)


@pytest.fixture
def samples(spark, small_dir):
    return read_table(spark, small_dir, "labelled_fields")


def test_production_job_saves_loadable_model_metrics_and_run_log(
    spark, samples, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "scorelake")
    model_dir = tmp_path / "model"
    runs_dir = str(tmp_path / "runs")
    for _ in range(2):
        trained = training.train_production(
            samples, str(model_dir), runs_dir, FAST_PRODUCTION_RECIPE
        )
    held_out = [row for row in collect_dicts(trained.verdicts()) if row["is_test"]]
    accuracy = np.mean([row["predicted_label"] == row[LABEL] for row in held_out])

    assert json.loads((model_dir / "metrics.json").read_text()) == {
        "accuracy": round(accuracy, 4),
        "weighted_f1": round(weighted_f1(held_out), 4),
    }
    assert HIGH_RISK in (model_dir / "class_report.txt").read_text()
    assert (
        "median" in caplog.text
        and "dropped" in caplog.text
        and "weighted avg" in caplog.text
    )
    runs = spark.read.parquet(runs_dir).collect()
    assert [run["parameters"]["tree.depth"] for run in runs] == ["3", "3"]

    reloaded = serving.add_predictions(
        preparation.clean_samples(samples), str(model_dir)
    )
    columns = ["sample_id", "predicted_label", "probabilities"]
    assert_same_rows(
        collect_tuples(reloaded.select(columns)),
        collect_tuples(trained.verdicts().select(columns)),
    )


@pytest.mark.parametrize("recipe", [recipes.PRODUCTION, recipes.WEIGHTED_VOTE])
def test_held_out_rows_do_not_leak_into_scaler_or_model(samples, recipe):
    split = training.split_train_test(preparation.clean_samples(samples))
    perturbed_features = {
        name: F.when(F.col("is_test"), 1e6).otherwise(F.col(name)) for name in FEATURES
    }
    results = [
        training.train_and_evaluate(replace(split, rows=df), make_fast_recipe(recipe))
        for df in (split.rows, split.rows.withColumns(perturbed_features))
    ]
    assert results[0].fitted.classifier.scaler == results[1].fitted.classifier.scaler
    assert_same_rows(
        *(collect_tuples(result.verdicts().where("NOT is_test")) for result in results)
    )


def test_training_falls_back_to_first_available_source(
    spark, awkward_dir, tmp_path, caplog
):
    sources = {
        "lake": lambda: read_parquet(spark, f"{tmp_path}/nowhere"),
        "warehouse": lambda: CatalogWarehouse().read(spark, "no_such_table"),
        "local": lambda: read_table(spark, awkward_dir, "labelled_fields"),
    }
    report = collect_dicts(
        training.train_from_first_source(sources, str(tmp_path), FAST_PRODUCTION_RECIPE)
    )
    clean_rows = collect_dicts(preparation.clean_training_rows(spark, awkward_dir))
    label_counts = Counter(row[LABEL] for row in clean_rows)
    assert {row[LABEL]: row["n_samples"] for row in report} == label_counts
    assert {row["source_used"] for row in report} == {"local"}
    assert sum(row["support"] for row in report) == math.ceil(label_counts.total() / 5)
    assert (
        "lake is unavailable" in caplog.text
        and "warehouse is unavailable" in caplog.text
    )

    del sources["local"]
    with pytest.raises(MissingInputError, match="lake, warehouse"):
        training.train_from_first_source(sources, str(tmp_path))


def test_retraining_deploys_to_all_model_dirs_and_exports_data_for_serving_job(
    spark, samples, tmp_path
):
    model_dirs = [f"{tmp_path}/serving", f"{tmp_path}/production"]
    recipe = make_fast_recipe(recipes.CHAMPION)
    trained = training.retrain(
        samples, model_dirs, str(tmp_path), f"{tmp_path}/runs", recipe
    )
    for model_dir in model_dirs:
        assert (
            Classifier.load(spark, model_dir).scaler == trained.fitted.classifier.scaler
        )
    (run,) = spark.read.parquet(f"{tmp_path}/runs").collect()
    assert {"accuracy", "weighted_precision", "weighted_recall", "weighted_f1"} <= {
        *run["metrics"]
    }

    exported = collect_tuples(
        read_csv(spark, f"{tmp_path}/processed", training.EXPORT_SCHEMA)
    )
    original_train_rows = collect_tuples(
        trained.predictions.where("NOT is_test").select(*FEATURES, LABEL)
    )
    assert set(original_train_rows) < set(exported)
    assert len(set(Counter(row[-1] for row in exported).values())) == 1

    result = training.train_from_export(
        spark, str(tmp_path), model_dirs[0], make_fast_recipe(recipes.SERVING)
    )
    (summary,) = collect_dicts(result)
    assert summary["n_exported"] == len(exported)
    assert summary["n_test"] == math.ceil(len(exported) / 5)
    metrics = json.loads((tmp_path / "serving" / "metrics.json").read_text())
    assert datetime.fromisoformat(metrics.pop("training_date")).tzinfo == UTC
    assert metrics == {
        "accuracy": summary["accuracy"],
        "model_type": "SoftVote(tree)",
        "n_samples_train": summary["n_samples_train"],
        "target_column": LABEL,
    }


def test_training_on_gold_keeps_duplicate_rows(spark, awkward_dir, tmp_path):
    scored = read_parquet(spark, gold.rebuild_gold(spark, awkward_dir))
    recipe = make_fast_recipe(recipes.PRODUCTION)
    trained = training.train_production(
        scored, f"{tmp_path}/model", f"{tmp_path}/runs", recipe
    )
    predictions = trained.predictions
    columns = ["field_id", "credit_score", LABEL]
    assert_same_rows(
        collect_tuples(predictions.select(columns)),
        collect_tuples(scored.select(columns)),
    )
    assert predictions.where("is_test").count() == math.ceil(scored.count() / 5)


def test_best_candidate_is_selected_and_saved_as_champion(spark, samples, tmp_path):
    recipe = make_fast_recipe(
        recipes.CONTEST,
        DecisionTreeLearner(0),
        LogisticLearner(50),
        BoostedTreesEstimator(3, 0.3, 2),
    )
    results = collect_dicts(experiments.crown_champion(samples, str(tmp_path), recipe))
    (champion,) = [row for row in results if row["is_champion"]]
    assert champion == max(results, key=lambda row: row["weighted_f1"])
    saved = Classifier.load(spark, str(tmp_path))
    assert [member.name for member in saved.members] == [champion["model_name"]]


def test_feature_sets_share_split_and_save_scalers(spark, samples, tmp_path):
    recipe = make_fast_recipe(recipes.UNTUNED)
    results = experiments.compare_feature_sets(samples, str(tmp_path), recipe=recipe)
    n_usable = preparation.clean_samples(samples).where("avg_yield IS NOT NULL").count()
    n_test = math.ceil(n_usable / 5)
    assert (
        collect_tuples(results.select("n_train", "n_test"))
        == [(n_usable - n_test, n_test)] * 2
    )
    assert (
        len(json.loads((tmp_path / "engineered" / "scaler.json").read_text())["means"])
        == 7
    )
    assert (tmp_path / "engineered" / "label_codes.json").exists()


def test_constant_feature_has_zero_importance(spark, awkward_dir):
    ranking = collect_dicts(experiments.feature_importance(spark, awkward_dir))
    assert ranking[-1]["feature"] == "organic_matter" and ranking[-1]["importance"] == 0
    assert sum(row["importance"] for row in ranking) == pytest.approx(1)


def test_split_does_not_reread_source_files(samples):
    assert not training.split_train_test(
        preparation.clean_samples(samples)
    ).rows.inputFiles()
