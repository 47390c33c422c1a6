"""Learners for the voting ensemble: MLlib models, random forests and boosted trees."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.ml import Model
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake.functions.probabilities import weighted_vote
from scorelake.ml.binning import N_BINS, Binning
from scorelake.ml.boosting import BoostedTreesEstimator, BoostedModel
from scorelake.ml.forest_growth import grow_forest
from scorelake.ml.forest_model import ForestModel, serialize_sub_forests
from scorelake.ml.training_set import CLASS_WEIGHT_COL, CLASS_CODE_COL, TrainingSet
from scorelake.runtime import run_concurrently
from scorelake.sources import storage

# Maximum tree depth supported by MLlib.
MAX_TREE_DEPTH = 30
# MLlib holds all forest nodes on the driver during training; they fit in memory up to this depth.
MAX_SUB_FOREST_DEPTH = 12
# Maximum number of trees per sub-forest. Sub-forests are trained concurrently.
TREES_PER_GROVE = 50
# Each MLlib task shuffles one histogram per node, which for deep trees outweighs its input rows.
MOST_DEEP_TREE_TASKS = 4

_VECTOR = "_vector"
_PROBABILITY = "_probability"
_WEIGHT = "_weight"
_COLUMN_PARAMS = {
    "featuresCol": _VECTOR,
    "labelCol": CLASS_CODE_COL,
    "weightCol": _WEIGHT,
    "probabilityCol": _PROBABILITY,
    "rawPredictionCol": "_raw_prediction",
    "predictionCol": "_prediction",
}
_MODEL_TYPES = {
    "logistic": LogisticRegressionModel,
    "forest": RandomForestClassificationModel,
    "tree": DecisionTreeClassificationModel,
}


@dataclass(frozen=True)
class MllibModel:
    """Averages the probabilities of MLlib models of one type. Tree models use binned features."""

    name: str
    parts: Sequence[Model]
    binning: Binning | None = None

    def add_probabilities(
        self, rows: DataFrame, input_cols: Sequence[str], output: str
    ) -> DataFrame:
        """Score the standardised ``input_cols`` and add the class probability array as ``output``."""
        probability_cols = [f"{output}_{i}" for i in range(len(self.parts))]
        if self.binning:
            binned_df = self.binning.transform(rows, input_cols)
            # A forest far exceeds the CPU cache, so a local sort pays off through cache locality.
            if self.name == Forest.name and not rows.isStreaming:
                binned_df = self.binning.alike_together(binned_df)
            scored_df = _with_feature_vector(binned_df, self.binning.columns).drop(
                *self.binning.columns
            )
        else:
            scored_df = _with_feature_vector(rows, input_cols)
        for model, probability_col in zip(self.parts, probability_cols):
            scored_df = model.transform(scored_df).withColumn(
                probability_col, vector_to_array(F.col(_PROBABILITY))
            )
            scored_df = scored_df.drop(
                _PROBABILITY, model.getRawPredictionCol(), model.getPredictionCol()
            )
        mean = weighted_vote(
            list(map(F.col, probability_cols)), self._sizes(), self.parts[0].numClasses
        )
        return scored_df.withColumn(output, mean).drop(_VECTOR, *probability_cols)

    def importances(self) -> list[float]:
        """Return normalised impurity-based feature importances (trees and forests only)."""
        weighted_models = zip(self.parts, self._sizes())
        totals = sum(
            n_trees * model.featureImportances.toArray()
            for model, n_trees in weighted_models
        )
        return (totals / (totals.sum() or 1)).tolist()

    def _sizes(self) -> list[int]:
        return [
            model.getNumTrees if self.name == Forest.name else 1 for model in self.parts
        ]

    def save(self, spark: SparkSession, folder: str) -> None:
        def save_part(index: int) -> None:
            self.parts[index].write().overwrite().save(f"{folder}/part-{index}")

        run_concurrently(spark, save_part, range(len(self.parts)))
        metadata = {
            "n_parts": len(self.parts),
            "edges": self.binning and self.binning.edges,
        }
        storage.write_json(spark, f"{folder}/parts.json", metadata, indent=None)

    @classmethod
    def load(cls, spark: SparkSession, folder: str, name: str) -> MllibModel:
        metadata = storage.read_json(
            spark, f"{folder}/parts.json", f"saved {name} model"
        )
        paths = [f"{folder}/part-{i}" for i in range(metadata["n_parts"])]
        parts = run_concurrently(spark, _MODEL_TYPES[name].load, paths)
        return cls(name, parts, metadata["edges"] and Binning(metadata["edges"]))


@dataclass(frozen=True)
class LogisticLearner:
    """Multinomial logistic regression minimising total log loss plus half the squared L2 norm."""

    max_iterations: int = 2000
    balanced: bool = False
    tolerance: float = 1e-4

    name = "logistic"

    def fit(self, training_set: TrainingSet, seed: int) -> MllibModel:
        # MLlib minimises the mean loss, so the penalty is divided by the total weight.
        estimator = LogisticRegression(
            family="multinomial",
            regParam=1 / training_set.n_rows,
            standardization=False,
            maxIter=self.max_iterations,
            tol=self.tolerance,
            **_COLUMN_PARAMS,
        )
        train_df = training_set.rows.withColumn(_WEIGHT, _row_weight(self.balanced))
        return MllibModel(
            self.name,
            [estimator.fit(_with_feature_vector(train_df, training_set.inputs))],
        )


@dataclass(frozen=True)
class DecisionTreeLearner:
    """A single decision tree that predicts the class proportions of each row's leaf."""

    depth: int = MAX_TREE_DEPTH
    balanced: bool = False
    min_leaf: int = 1

    name = "tree"

    def fit(self, training_set: TrainingSet, seed: int) -> MllibModel:
        estimator = DecisionTreeClassifier(
            seed=seed, **_build_tree_params(self.depth, self.min_leaf)
        )
        max_partitions = (
            MOST_DEEP_TREE_TASKS if self.depth > MAX_SUB_FOREST_DEPTH else None
        )
        model = estimator.fit(
            _prepare_tree_input(training_set, self.balanced, max_partitions)
        )
        return MllibModel(self.name, [model], training_set.binning())


class _LazyForestModel(RandomForestClassificationModel):
    """Creates Python tree wrappers lazily; PySpark creates them eagerly, which takes seconds."""

    @property
    def trees(self) -> list[DecisionTreeClassificationModel]:
        return super().trees


class _GroveClassifier(RandomForestClassifier):
    def _create_model(self, java_model: JavaObject) -> _LazyForestModel:
        return _LazyForestModel(java_model)


@dataclass(frozen=True)
class Forest:
    """A random forest in which each tree is trained on a bootstrap sample of the rows.

    Up to `MAX_SUB_FOREST_DEPTH`, MLlib trains the forest level by level. Deeper forests are
    trained by distributing whole trees across tasks, which is far cheaper; ``by_tree`` forces
    this at any depth. Both strategies follow the same rules but use different random draws.
    """

    trees: int = 200
    depth: int = MAX_TREE_DEPTH
    balanced: bool = False
    min_leaf: int = 1
    by_tree: bool = False

    name = "forest"

    def fit(self, training_set: TrainingSet, seed: int) -> ForestModel:
        if self.by_tree or self.depth > MAX_SUB_FOREST_DEPTH:
            return grow_forest(
                training_set, self.trees, self.depth, self.min_leaf, self.balanced, seed
            )
        train_df = _prepare_tree_input(training_set, self.balanced)

        def fit_sub_forest(tree_offset: int) -> Model:
            return _GroveClassifier(
                numTrees=min(TREES_PER_GROVE, self.trees - tree_offset),
                featureSubsetStrategy="sqrt",
                # MLlib adds the partition index to the seed, so space sub-forest seeds far apart.
                seed=seed + 1_000_003 * tree_offset,
                **_build_tree_params(self.depth, self.min_leaf),
            ).fit(train_df)

        sub_forests = run_concurrently(
            train_df.sparkSession, fit_sub_forest, range(0, self.trees, TREES_PER_GROVE)
        )
        importances = MllibModel(self.name, sub_forests).importances()
        trees = serialize_sub_forests(
            train_df.sparkSession, sub_forests, training_set.n_classes
        )
        return ForestModel(
            training_set.binning().edges, trees, importances, sub_forests
        )


Learner = LogisticLearner | DecisionTreeLearner | Forest | BoostedTreesEstimator
MemberModel = MllibModel | ForestModel | BoostedModel


def load_member_model(spark: SparkSession, folder: str, name: str) -> MemberModel:
    """Load a fitted ensemble member of the model type given by ``name``."""
    if name == BoostedTreesEstimator.name:
        return BoostedModel.load(spark, folder)
    if name == Forest.name and ForestModel.is_saved_in(spark, folder):
        return ForestModel.load(spark, folder)
    return MllibModel.load(spark, folder, name)


def _with_feature_vector(rows: DataFrame, input_cols: Sequence[str]) -> DataFrame:
    return rows.withColumn(_VECTOR, array_to_vector(F.array(*input_cols)))


def _row_weight(balanced: bool) -> Column:
    return F.col(CLASS_WEIGHT_COL) if balanced else F.lit(1.0)


def _prepare_tree_input(
    training_set: TrainingSet, balanced: bool, max_partitions: int | None = None
) -> DataFrame:
    weighted_df = training_set.tree_rows(max_partitions).withColumn(
        _WEIGHT, _row_weight(balanced)
    )
    return _with_feature_vector(weighted_df, training_set.binning().columns)


def _build_tree_params(depth: int, min_leaf: int) -> dict[str, Any]:
    return {
        "maxDepth": depth,
        "maxBins": N_BINS,
        "minInstancesPerNode": min_leaf,
        # Cache each row's node ID to avoid sending the trees to the executors at every level.
        "cacheNodeIds": True,
        **_COLUMN_PARAMS,
    }
