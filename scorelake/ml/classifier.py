"""A trained classifier: a scaler, a label encoder and a soft-voting ensemble of models."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake.errors import MissingInputError
from scorelake.functions.numbers import count_non_null
from scorelake.functions.probabilities import argmax_class, weighted_vote
from scorelake.ml.labels import LabelEncoder
from scorelake.ml.learners import Learner, MemberModel, load_member_model
from scorelake.ml.scaler import Scaler
from scorelake.ml.training_set import TrainingSet, get_input_columns
from scorelake.runtime import run_concurrently
from scorelake.sources import storage

MODEL_FILE = "model.json"
# Clip extreme inputs to this many standard deviations to prevent overflow in any model.
MAX_Z_SCORE = 1e100


@dataclass(frozen=True)
class Classifier:
    """Predicts class probabilities from raw features as the weighted mean over ``members``.

    A classifier trained on a single class has no members.
    """

    scaler: Scaler
    codes: LabelEncoder
    members: Sequence[MemberModel]
    weights: Sequence[float]

    @classmethod
    def fit(
        cls,
        training: TrainingSet,
        scaler: Scaler,
        learners: Sequence[Learner],
        weights: Sequence[float] | None,
        seed: int,
    ) -> Classifier:
        """Train the ensemble members concurrently on rows already standardised by ``scaler``."""
        encoder = LabelEncoder.of(training.sizes)
        if training.n_classes == 1:
            return cls(scaler, encoder, [], [])
        spark = training.rows.sparkSession
        members = run_concurrently(
            spark, lambda learner: learner.fit(training, seed), learners
        )
        return cls(scaler, encoder, members, list(weights or [1] * len(members)))

    def only(self, name: str) -> Classifier:
        """Return a copy that uses only the members with the given name, weighted equally."""
        members = [member for member in self.members if member.name == name]
        if self.members and not members:
            raise ValueError(f"the classifier has no {name} model")
        return replace(self, members=members, weights=[1] * len(members))

    def is_scorable(self) -> Column:
        """Return a boolean column that is true when all features are non-null."""
        return count_non_null(self.scaler.features) == len(self.scaler.features)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``probabilities``, ``predicted_class``, ``predicted_label`` and ``confidence``.

        Probabilities are in ascending label order, and ties resolve to the first label. All four
        columns are null for rows with a missing feature.
        """
        input_cols = get_input_columns(len(self.scaler.features))
        vote_cols = [f"_vote_{index}" for index in range(len(self.members))]
        scored_df = df.withColumns(
            dict(zip(input_cols, map(self._input, self.scaler.features)))
        )
        for member, vote_col in zip(self.members, vote_cols):
            scored_df = member.add_probabilities(scored_df, input_cols, vote_col)
        probabilities = F.array(F.lit(1.0))
        if vote_cols:
            n_classes = len(self.codes.labels)
            probabilities = weighted_vote(
                list(map(F.col, vote_cols)), self.weights, n_classes
            )
        return (
            scored_df.withColumn(
                "probabilities", F.when(self.is_scorable(), probabilities)
            )
            .withColumn("predicted_class", argmax_class(F.col("probabilities")))
            .withColumn("predicted_label", self.codes.decode(F.col("predicted_class")))
            .withColumn("confidence", F.array_max("probabilities"))
            .drop(*input_cols, *vote_cols)
        )

    def by_label(self) -> Column:
        """Return the predicted ``probabilities`` as a map from label to probability."""
        return F.map_from_arrays(F.lit(list(self.codes.labels)), "probabilities")

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Overwrite the model in ``model_dir``, marking it as not ready until the final write."""
        storage.write_json(spark, f"{model_dir}/{MODEL_FILE}", {"ready": False})
        self.scaler.save(spark, model_dir)
        self.codes.save(spark, model_dir)

        def save_member(index: int) -> None:
            self.members[index].save(spark, f"{model_dir}/member-{index}")

        run_concurrently(spark, save_member, range(len(self.members)))
        metadata = {
            "ready": True,
            "features": self.scaler.features,
            "members": [member.name for member in self.members],
            "weights": self.weights,
        }
        storage.write_json(spark, f"{model_dir}/{MODEL_FILE}", metadata)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Classifier:
        """Load a saved classifier, or raise an error that names the missing artifact."""
        metadata = storage.read_json(spark, f"{model_dir}/{MODEL_FILE}", "saved model")
        if not metadata["ready"]:
            raise MissingInputError(
                f"the model in {model_dir} has not been saved completely"
            )
        scaler = Scaler.load(spark, model_dir)
        encoder = LabelEncoder.load(spark, model_dir)
        members = [
            load_member_model(spark, _member_folder(model_dir, metadata, index), name)
            for index, name in enumerate(metadata["members"])
        ]
        return cls(scaler, encoder, members, metadata["weights"])

    def _input(self, feature: str) -> Column:
        z_score = F.coalesce(self.scaler.standardized(feature), F.lit(0.0))
        return F.greatest(F.least(z_score, F.lit(MAX_Z_SCORE)), F.lit(-MAX_Z_SCORE))


def copy_ensemble_members(
    spark: SparkSession, source_dir: str, target_dir: str
) -> None:
    """Copy a saved ensemble without loading it, into unique folders that no earlier model uses."""
    source_metadata = storage.read_json(
        spark, f"{source_dir}/{MODEL_FILE}", "saved model"
    )
    target_metadata = {**source_metadata, "folder_prefix": f"member-{uuid.uuid4().hex}"}
    for index in range(len(source_metadata.get("members", []))):
        source = _member_folder(source_dir, source_metadata, index)
        storage.copy(spark, source, _member_folder(target_dir, target_metadata, index))
    storage.write_json(spark, f"{target_dir}/{MODEL_FILE}", target_metadata)


def _member_folder(model_dir: str, metadata: dict, index: int) -> str:
    return f"{model_dir}/{metadata.get('folder_prefix', 'member')}-{index}"
