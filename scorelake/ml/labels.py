"""Label encoding: a label's class code is its index in the sorted training labels."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from scorelake.functions.probabilities import class_code, class_name
from scorelake.operators.classes import ClassSizes
from scorelake.sources import storage

LABELS_FILE = "label_codes.json"


@dataclass(frozen=True)
class LabelEncoder:
    """Maps between training labels and class codes. ``labels`` is ordered by code."""

    labels: tuple[str, ...]

    @classmethod
    def of(cls, class_sizes: ClassSizes) -> LabelEncoder:
        return cls(tuple(sorted(class_sizes)))

    def encode(self, label: Column) -> Column:
        """Return the label's class code. Nulls are preserved; an unknown label fails the job."""
        unknown_label_error = F.raise_error(
            F.concat(F.lit("no class code for label "), label)
        )
        return F.when(
            label.isNotNull(),
            F.coalesce(class_code(label, self.labels), unknown_label_error),
        )

    def decode(self, code: Column) -> Column:
        return class_name(code, self.labels)

    def save(self, spark: SparkSession, model_dir: str) -> None:
        storage.write_json(spark, f"{model_dir}/{LABELS_FILE}", self.labels)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> LabelEncoder:
        labels = storage.read_json(
            spark, f"{model_dir}/{LABELS_FILE}", "saved label codes"
        )
        return cls(tuple(labels))
