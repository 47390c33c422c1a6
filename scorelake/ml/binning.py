"""Quantile binning for all tree models, and the pre-aggregated counts used for boosting.

Distributed trees only split on bin boundaries, so they cannot distinguish rows with identical bins.
Aggregating those rows into one count per class (a *cell*) gives boosting the same information in a
table of bounded size. Each boosting pass then scans the aggregate instead of the raw rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelake.runtime import materialize

N_BINS = 64
ROW_COUNT = "n_rows"


@dataclass(frozen=True)
class Binning:
    """Ascending bin ``edges`` per feature. A value's bin is the number of edges at or below it."""

    edges: Sequence[Sequence[float]]

    @classmethod
    def fit(cls, sample_df: DataFrame, input_cols: Sequence[str]) -> Binning:
        """Compute bin edges from the exact quantiles of a small sample.

        A quantile sketch over all rows would also work, but its result depends on task order.
        """
        probabilities = [i / N_BINS for i in range(1, N_BINS)]
        quantiles = sample_df.approxQuantile(
            list(input_cols), probabilities, relativeError=0
        )
        return cls([sorted(set(values)) for values in quantiles])

    @property
    def columns(self) -> list[str]:
        return [f"_bin_{i}" for i in range(len(self.edges))]

    def transform(self, df: DataFrame, input_cols: Sequence[str]) -> DataFrame:
        """Add a bin index column for each input column, using the names in `columns`."""
        splits = [[-math.inf, *edges, math.inf] for edges in self.edges]
        bucketizer = Bucketizer(
            splitsArray=splits, inputCols=list(input_cols), outputCols=self.columns
        )
        # Replace Bucketizer's metadata so that trees treat the bins as ordinal, not categorical.
        ordinal_cols = (
            F.col(name).alias(name, metadata={"ordered": True}) for name in self.columns
        )
        return bucketizer.transform(df).select(df["*"], *ordinal_cols)

    def alike_together(self, binned_df: DataFrame) -> DataFrame:
        """Sort within partitions so that adjacent rows follow similar paths through a tree."""
        coarse_bins = (
            F.floor(F.col(name) / math.isqrt(N_BINS)) for name in self.columns
        )
        return binned_df.sortWithinPartitions(*coarse_bins, *self.columns)


@dataclass(frozen=True)
class BinnedCounts:
    """Materialized row counts for each of the ``n_cells`` combinations of bins and class columns."""

    binning: Binning
    rows: DataFrame
    n_cells: int

    @classmethod
    def count(
        cls, binned_df: DataFrame, binning: Binning, class_cols: Sequence[str]
    ) -> BinnedCounts:
        """Count rows by bins and class. The input must already be transformed by ``binning``."""
        grouped = binned_df.groupBy(*binning.columns, *class_cols)
        counts_df = materialize(grouped.agg(F.count("*").alias(ROW_COUNT)))
        return cls(binning, counts_df, counts_df.count())
