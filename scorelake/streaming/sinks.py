"""Idempotent Parquet sinks with exactly-once semantics for streaming micro-batches.

Each batch overwrites a partition directory named after its batch ID, so a batch that is retried
after a failure replaces the output of its earlier attempt.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake.errors import MissingInputError
from scorelake.operators.columns import get_columns_except
from scorelake.runtime import materialize
from scorelake.sources import storage
from scorelake.sources.tables import read_parquet

BATCH_COLUMN = "_batch"


def batch_partition(batch_id: int) -> str:
    """Return the partition directory name for a batch."""
    return f"{BATCH_COLUMN}={batch_id}"


def append_batch(batch_df: DataFrame, table_dir: str, batch_id: int) -> None:
    """Append a batch to a table idempotently by overwriting that batch's partition."""
    batch_df.write.mode("overwrite").parquet(f"{table_dir}/{batch_partition(batch_id)}")


def read_appended_batches(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read all batches appended to a table, dropping the batch partition column."""
    return read_parquet(spark, table_dir).drop(BATCH_COLUMN)


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table that supports upserts, with one current row per non-null key.

    Each batch writes only its changed rows, and readers take the latest version of each key. A full
    snapshot is written every ``snapshot_interval`` batches, so reads can skip all older batches.
    A job then deletes the batches it wrote before the previous snapshot, which gives in-flight
    readers one interval to finish. Batches written by earlier runs are never deleted.
    """

    folder: str
    keys: Sequence[str]
    snapshot_interval: int = 20
    _own_batches: set[int] = field(default_factory=set, init=False, compare=False)

    def upsert(self, changes_df: DataFrame, batch_id: int) -> None:
        """Upsert a batch of changes, which must contain one row per key."""
        if batch_id and batch_id % self.snapshot_interval == 0:
            stored_df = self._versions(changes_df.sparkSession, batch_id - 1)
            changes_df = self._newest(
                stored_df.unionByName(
                    changes_df.withColumn(BATCH_COLUMN, F.lit(batch_id))
                )
            )
        append_batch(changes_df, self.folder, batch_id)
        self._own_batches.add(batch_id)
        self._remove_superseded(changes_df.sparkSession, batch_id)

    def with_stored(self, changes_df: DataFrame, batch_id: int) -> DataFrame:
        """Union a batch with the latest rows stored for the same keys by earlier batches."""
        if not batch_id:
            return changes_df
        changes_df = materialize(changes_df)
        stored_df = self._versions(changes_df.sparkSession, batch_id - 1)
        return changes_df.unionByName(
            self._newest(stored_df.join(changes_df, list(self.keys), "semi"))
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table as of the latest committed batch."""
        names = storage.list_child_names(spark, self.folder)
        batch_ids = [
            int(name.partition("=")[2])
            for name in names
            if name.startswith(f"{BATCH_COLUMN}=")
        ]
        for batch_id in sorted(batch_ids, reverse=True):
            if storage.exists(
                spark, f"{self.folder}/{batch_partition(batch_id)}/_SUCCESS"
            ):
                return self._newest(self._versions(spark, batch_id))
        raise MissingInputError(f"no batch has been written to {self.folder}")

    def _remove_superseded(self, spark: SparkSession, batch_id: int) -> None:
        previous_snapshot_id = (
            batch_id // self.snapshot_interval - 1
        ) * self.snapshot_interval
        for expired_id in [
            own_id for own_id in self._own_batches if own_id < previous_snapshot_id
        ]:
            fs, path = storage.resolve_hadoop_path(
                spark, f"{self.folder}/{batch_partition(expired_id)}"
            )
            fs.delete(path, True)
            self._own_batches.remove(expired_id)

    def _versions(self, spark: SparkSession, last_batch_id: int) -> DataFrame:
        ids_since_snapshot = range(
            last_batch_id - last_batch_id % self.snapshot_interval, last_batch_id + 1
        )
        paths = [
            f"{self.folder}/{batch_partition(batch_id)}"
            for batch_id in ids_since_snapshot
        ]
        return spark.read.option("basePath", self.folder).parquet(*paths)

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        value_cols = get_columns_except(versions_df, [*self.keys, BATCH_COLUMN])
        latest_df = versions_df.groupBy(*self.keys).agg(
            *(F.max_by(c, BATCH_COLUMN).alias(c) for c in value_cols)
        )
        return latest_df.select(*get_columns_except(versions_df, [BATCH_COLUMN]))
