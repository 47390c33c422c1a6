"""Feature standardisation using the training set's mean and population standard deviation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake.functions.numbers import double
from scorelake.operators.columns import column, collect_column_statistics
from scorelake.sources import storage

SCALER_FILE = "scaler.json"


@dataclass(frozen=True)
class Scaler:
    """Per-feature means and standard deviations, in model input order.

    Used instead of MLlib's scaler, which divides by the sample standard deviation and cannot
    skip missing values.
    """

    means: Mapping[str, float | None]
    deviations: Mapping[str, float]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> Scaler:
        """Fit in one pass, ignoring nulls. Constant features get a standard deviation of 1."""

        def mean_and_stddev(value: Column) -> Column:
            constant_stats = F.array(F.min(value), F.lit(1.0))
            varying_stats = F.array(F.avg(value), F.stddev_pop(value))
            return F.when(F.min(value) == F.max(value), constant_stats).otherwise(
                varying_stats
            )

        stats = collect_column_statistics(df, features, mean_and_stddev)
        return cls(
            means={name: mean for name, (mean, _) in stats.items()},
            deviations={name: stddev or 1.0 for name, (_, stddev) in stats.items()},
        )

    @property
    def features(self) -> list[str]:
        return list(self.means)

    def standardized(self, feature: str) -> Column:
        """Return the feature's z-score, or null if it is missing or had no training values."""
        return (column(feature) - double(self.means[feature])) / self.deviations[
            feature
        ]

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace every feature with its z-score."""
        return df.withColumns({name: self.standardized(name) for name in self.features})

    def save(self, spark: SparkSession, model_dir: str) -> None:
        storage.write_json(spark, f"{model_dir}/{SCALER_FILE}", asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Scaler:
        return cls(
            **storage.read_json(spark, f"{model_dir}/{SCALER_FILE}", "saved scaler")
        )
