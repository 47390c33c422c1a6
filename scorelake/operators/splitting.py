"""Random train/test splits and cross-validation folds with exact sizes.

``randomSplit`` and ``sampleBy`` use Bernoulli sampling, so their sizes vary and their results
depend on partitioning. Here each row's unique key is hashed, and the test set is the rows up to
the hash at the target rank. Finding that threshold for each class does not shuffle the rows.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelake.domain import SEED
from scorelake.functions.draws import draw
from scorelake.operators.classes import ClassSizes, get_class_sizes, lookup_by_class
from scorelake.operators.quantiles import find_values_at_ranks
from scorelake.operators.ranking import with_random_positions

log = logging.getLogger(__name__)

TEST_FRACTION = Fraction(1, 5)


@dataclass(frozen=True)
class TrainTestSplit:
    """Rows flagged with ``is_test``, plus the total and test row counts per stratum."""

    rows: DataFrame
    sizes: ClassSizes
    quotas: Mapping[str, int]

    @property
    def n_test(self) -> int:
        return sum(self.quotas.values())

    @property
    def n_train(self) -> int:
        return sum(self.sizes.values()) - self.n_test

    @property
    def train(self) -> DataFrame:
        return self.rows.where(~F.col("is_test")).drop("is_test")

    @property
    def test(self) -> DataFrame:
        return self.rows.where("is_test").drop("is_test")


def allocate_test_counts(
    class_sizes: ClassSizes, test_share: Fraction | float = TEST_FRACTION
) -> dict[str, int]:
    """Allocate test rows to classes by the largest remainder method, breaking ties by label."""
    n_rows = sum(class_sizes.values())
    n_test = math.ceil(Fraction(str(test_share)) * n_rows)
    test_counts = {
        label: n_test * size // n_rows for label, size in class_sizes.items()
    }
    labels_by_remainder = sorted(
        class_sizes, key=lambda label: (-(n_test * class_sizes[label] % n_rows), label)
    )
    for label in labels_by_remainder[: n_test - sum(test_counts.values())]:
        test_counts[label] += 1
    return test_counts


def split_stratified(
    df: DataFrame,
    key: str,
    label_col: str,
    test_share: Fraction | float = TEST_FRACTION,
    seed: int = SEED,
) -> TrainTestSplit:
    """Hold out ``test_share`` of the labelled rows, rounded up and stratified by class."""
    class_sizes = get_class_sizes(df, label_col)
    for label in (label for label, size in class_sizes.items() if size < 2):
        log.warning(
            "%s %r has a single sample and cannot be on both sides", label_col, label
        )
    test_counts = allocate_test_counts(class_sizes, test_share)

    hashed_df = df.where(F.col(label_col).isNotNull()).withColumn(
        "_draw", draw("split", seed, key)
    )
    last_test_rank = lookup_by_class(label_col, test_counts, "bigint") - 1
    threshold_rows = find_values_at_ranks(
        hashed_df, ["_draw"], {"cut": last_test_rank}, by=[label_col]
    ).collect()
    thresholds = {
        row[label_col]: row["cut"] for row in threshold_rows if row["cut"] is not None
    }
    is_test = F.coalesce(
        F.col("_draw") <= lookup_by_class(label_col, thresholds, "bigint"), F.lit(False)
    )

    split = TrainTestSplit(
        hashed_df.withColumn("is_test", is_test).drop("_draw"), class_sizes, test_counts
    )
    log.info("split into %d training and %d test rows", split.n_train, split.n_test)
    return split


def split_random(
    df: DataFrame,
    key: str,
    test_share: Fraction | float = TEST_FRACTION,
    seed: int = SEED,
) -> TrainTestSplit:
    """Hold out ``test_share`` of the rows, rounded up, without stratification."""
    single_stratum_df = df.withColumn("_stratum", F.lit("all"))
    split = split_stratified(single_stratum_df, key, "_stratum", test_share, seed)
    return TrainTestSplit(split.rows.drop("_stratum"), split.sizes, split.quotas)


def assign_folds(
    df: DataFrame, key: str, label_col: str, n_folds: int = 5, seed: int = SEED
) -> DataFrame:
    """Add a 1-based ``fold_no``. Fold sizes differ by at most one, overall and within each class.

    Rows are randomly ordered within each class, then the classes are concatenated and the rows
    are assigned to folds round-robin.
    """
    class_sizes = get_class_sizes(df, label_col)
    offsets = dict(zip(class_sizes, accumulate(class_sizes.values(), initial=0)))
    class_offset = lookup_by_class(label_col, offsets, "bigint")
    permuted_df = with_random_positions(
        df.where(F.col(label_col).isNotNull()), key, [label_col], "fold", seed
    )
    fold_no = (class_offset + F.col("position")) % n_folds + 1
    return permuted_df.withColumn("fold_no", fold_no.cast("int")).drop("position")
