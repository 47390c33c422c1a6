"""Encoded training data shared by all members of an ensemble."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from threading import RLock
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelake.domain import SEED
from scorelake.errors import EmptyResultError
from scorelake.functions.draws import seeded_uniform
from scorelake.ml.binning import Binning, BinnedCounts
from scorelake.ml.labels import LabelEncoder
from scorelake.operators.classes import (
    ClassSizes,
    compute_class_weights,
    get_class_sizes,
    lookup_by_class,
)
from scorelake.operators.columns import column
from scorelake.runtime import materialize, task_count

CLASS_CODE_COL = "label"
CLASS_WEIGHT_COL = "weight"
EDGE_SAMPLE_ROWS = 20_000
MAX_TREE_ROWS = 500_000
# MLlib bootstraps per partition, so this affects the model and must not depend on cluster size.
TREE_ROWS_PER_TASK = 40_000


def get_input_columns(n_features: int) -> list[str]:
    """Return the names of the model input columns that hold the standardised features."""
    return [f"_input_{i}" for i in range(n_features)]


@dataclass
class TrainingSet:
    """Training data whose ``rows`` hold the ``inputs``, the encoded label and the class weight.

    Bin edges are fitted on a deterministic sample of about ``edge_sample_rows`` rows, and forests
    and single trees on one of about ``max_tree_rows``. Regression and boosting use all rows.
    """

    rows: DataFrame
    inputs: list[str]
    sizes: ClassSizes
    edge_sample_rows: int = EDGE_SAMPLE_ROWS
    max_tree_rows: int = MAX_TREE_ROWS
    _derived: dict[str, Any] = field(default_factory=dict, init=False)
    _lock: RLock = field(default_factory=RLock, init=False)

    @classmethod
    def build(
        cls,
        rows: DataFrame,
        key_cols: Sequence[str],
        label: str,
        features: Sequence[str],
    ) -> TrainingSet:
        """Build a training set from standardised rows uniquely identified by ``key_cols``."""
        class_sizes = get_class_sizes(rows, label)
        if not class_sizes:
            raise EmptyResultError("there are no labelled rows to train on")
        input_cols = get_input_columns(len(features))
        encoded_df = rows.select(
            *(
                column(feature).alias(name)
                for feature, name in zip(features, input_cols)
            ),
            LabelEncoder.of(class_sizes)
            .encode(F.col(label))
            .cast("double")
            .alias(CLASS_CODE_COL),
            lookup_by_class(label, compute_class_weights(class_sizes), "double").alias(
                CLASS_WEIGHT_COL
            ),
            seeded_uniform("bin edges", SEED, *key_cols).alias("_draw"),
        )
        n_partitions = task_count(
            rows.sparkSession, sum(class_sizes.values()), least=30_000, most=1_000_000
        )
        return cls(encoded_df.coalesce(n_partitions), input_cols, class_sizes)

    @property
    def n_rows(self) -> int:
        return sum(self.sizes.values())

    @property
    def n_classes(self) -> int:
        return len(self.sizes)

    def binning(self) -> Binning:
        """Return the feature binning shared by all tree models."""
        sample_df = self._sample(self.edge_sample_rows)
        return self._once("binning", lambda: Binning.fit(sample_df, self.inputs))

    def cells(self) -> BinnedCounts:
        """Return row counts over the full training set, grouped by feature bins and class."""
        binned_df = self.binning().transform(self.rows, self.inputs)
        return self._once(
            "cells",
            lambda: BinnedCounts.count(binned_df, self.binning(), [CLASS_CODE_COL]),
        )

    def tree_rows(self, max_partitions: int | None = None) -> DataFrame:
        """Return binned rows for forests and trees, deterministically partitioned and sorted."""
        binned_df = self.binning().transform(
            self._sample(self.max_tree_rows), self.inputs
        )
        output_cols = [*self.binning().columns, CLASS_CODE_COL, CLASS_WEIGHT_COL]
        n_partitions = math.ceil(
            min(self.n_rows, self.max_tree_rows) / TREE_ROWS_PER_TASK
        )
        n_partitions = min(n_partitions, max_partitions or n_partitions)
        partitioned_df = (
            binned_df.repartition(n_partitions, "_draw")
            .sortWithinPartitions(*output_cols)
            .select(*output_cols)
        )
        return self._once(
            f"tree rows in {n_partitions} tasks", lambda: materialize(partitioned_df)
        )

    def _sample(self, size: int) -> DataFrame:
        return self.rows.where(F.col("_draw") < size / self.n_rows)

    def _once(self, name: str, compute: Callable[[], Any]) -> Any:
        """Compute a value once and cache it under ``name``. Thread-safe for concurrent learners."""
        with self._lock:
            if name not in self._derived:
                self._derived[name] = compute()
            return self._derived[name]
