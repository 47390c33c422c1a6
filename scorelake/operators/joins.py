"""Equi-joins that handle skewed join keys."""

from __future__ import annotations

import math
import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from scorelake.functions.numbers import total
from scorelake.operators.columns import column, get_columns_of_type
from scorelake.runtime import materialize, shuffle_width

BROADCAST_BYTES = 32 * 2**20
# A key that produces more output rows than this is salted across several tasks.
HOT_KEY_ROWS = 20_000
# Number of hot key candidates examined per shuffle task. Regardless of cluster size, any other key
# accounts for less than a quarter of an average task's work and is joined without salting.
HOT_KEYS_PER_TASK = 4


def suffix_shared_columns(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    suffixes: tuple[str, str] = ("_x", "_y"),
) -> tuple[DataFrame, DataFrame]:
    """Add suffixes to disambiguate non-key columns present on both sides of a join."""
    shared_cols = (set(left.columns) & set(right.columns)) - set(on)
    return (
        left.withColumnsRenamed({name: name + suffixes[0] for name in shared_cols}),
        right.withColumnsRenamed({name: name + suffixes[1] for name in shared_cols}),
    )


def equi_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Inner or left join without duplicating key columns. With ``null_safe``, null keys match."""
    if not null_safe:
        return left.join(right, list(on), how)
    right_aliases = {name: f"_right_{name}" for name in on}
    conditions = [
        column(name).eqNullSafe(column(alias)) for name, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def count_rows_per_key(tables: Sequence[DataFrame], on: Sequence[str]) -> DataFrame:
    """Return one row per join key with ``counts``, an array of its row count in each table."""
    tagged_dfs = (
        table.select(*on, F.lit(i).alias("_table")) for i, table in enumerate(tables)
    )
    counts = (F.count_if(F.col("_table") == i) for i in range(len(tables)))
    keys_df = reduce(lambda left, right: left.unionByName(right), tagged_dfs)
    return keys_df.groupBy(*on).agg(F.array(*counts).alias("counts"))


@dataclass(frozen=True)
class SkewJoin:
    """A multi-way join on shared keys that salts hot keys across a grid of tasks.

    Adaptive query execution only splits skewed partitions in two-way joins of freshly shuffled
    inputs, and detects skew by input bytes. Here duplicate keys fan out across any number of
    tables, so the keys are counted first. Each table splits a hot key's rows into salt buckets
    and replicates them for every bucket of the other tables, so each combination of rows is
    joined exactly once.
    """

    tables: Sequence[DataFrame]
    on: Sequence[str]
    how: str
    null_safe: bool
    heaviest: Sequence[Row]

    @classmethod
    def measure(
        cls,
        tables: Sequence[DataFrame],
        on: Sequence[str],
        how: str = "inner",
        null_safe: bool = False,
    ) -> SkewJoin:
        """Find the top keys of an inner or left join by output rows, reading only key columns."""
        counts = count_rows_per_key(tables, on)
        if how == "inner" and not null_safe:
            counts = counts.dropna(subset=list(on))
        factors = [F.col("counts")[i].cast("double") for i in range(len(tables))]
        if how == "left":
            factors[1:] = [F.greatest(factor, F.lit(1.0)) for factor in factors[1:]]
        join_sizes_df = counts.withColumn("n_joined", reduce(operator.mul, factors))
        n_keys = HOT_KEYS_PER_TASK * shuffle_width(counts.sparkSession)
        top_keys_df = (
            join_sizes_df.where("n_joined > 0")
            .orderBy(F.desc("n_joined"))
            .limit(n_keys)
        )
        return cls(tables, on, how, null_safe, top_keys_df.collect())

    @property
    def is_empty(self) -> bool:
        return not self.heaviest

    def rows(self) -> DataFrame:
        """Return the joined DataFrame, using a regular join if there are no hot keys."""
        hot_keys = [key for key in self.heaviest if key["n_joined"] > HOT_KEY_ROWS]
        if not hot_keys:
            return self._join(self.tables, self.on)
        spark = self.tables[0].sparkSession
        grid_df = spark.createDataFrame(
            [(*key[: len(self.on)], self._grid(key["counts"])) for key in hot_keys],
            StructType(
                [*self.tables[0].select(*self.on).schema]
                + [StructField("_grid", ArrayType(IntegerType()))]
            ),
        )
        salt_cols = [f"_slice_{i}" for i in range(len(self.tables))]
        salted_dfs = [
            self._place(table, salt_col, salt_cols, grid_df)
            for table, salt_col in zip(self.tables, salt_cols)
        ]
        return self._join(salted_dfs, [*self.on, *salt_cols]).drop(*salt_cols)

    def _join(self, tables: Sequence[DataFrame], on: Sequence[str]) -> DataFrame:
        return reduce(
            lambda left, right: equi_join(left, right, on, self.how, self.null_safe),
            tables,
        )

    def _grid(self, counts: Sequence[int]) -> list[int]:
        """Return the number of salt buckets per table for one hot key.

        Halves the largest buckets until per-task output is small or parallelism is saturated.
        """
        n_buckets = [1] * len(counts)
        bucket_sizes = [max(count, 1) for count in counts]
        # An empty bucket on the right side of a left join would produce false unmatched rows.
        splittable = range(len(counts) if self.how == "inner" else 1)
        target_tasks = 4 * shuffle_width(self.tables[0].sparkSession)
        while (
            math.prod(bucket_sizes) > HOT_KEY_ROWS
            and math.prod(n_buckets) < target_tasks
        ):
            largest_idx = max(splittable, key=bucket_sizes.__getitem__)
            n_buckets[largest_idx] *= 2
            bucket_sizes[largest_idx] /= 2
        return n_buckets

    def _place(
        self,
        table: DataFrame,
        own_salt_col: str,
        salt_cols: Sequence[str],
        grid_df: DataFrame,
    ) -> DataFrame:
        # Hashing the partition id spreads exact duplicates across buckets. Unlike a random salt,
        # the partition id and row content stay the same when a task is retried.
        row_hash = F.xxhash64(*map(column, table.columns), "_origin")
        salted_df = table.withColumn("_origin", F.spark_partition_id())
        salted_df = equi_join(
            salted_df, F.broadcast(grid_df), self.on, "left", null_safe=True
        )
        for i, name in enumerate(salt_cols):
            n_buckets = F.coalesce(F.col("_grid")[i], F.lit(1))
            if name == own_salt_col:
                salted_df = salted_df.withColumn(
                    name, F.pmod(row_hash, n_buckets).cast("int")
                )
            else:
                salted_df = salted_df.withColumn(
                    name, F.explode(F.sequence(F.lit(0), n_buckets - 1))
                )
        # An explicit partition count stops Spark from coalescing small partitions that fan out.
        n_partitions = shuffle_width(table.sparkSession)
        return salted_df.drop("_origin", "_grid").repartition(
            n_partitions, *self.on, *salt_cols
        )


def size_in_bytes(rows: DataFrame) -> Column:
    """Return an aggregate that estimates the in-memory size of a DataFrame with a flat schema."""
    variable_width_cols = get_columns_of_type(rows, StringType, BinaryType)
    lengths = [
        F.coalesce(F.octet_length(column(name)), F.lit(0))
        for name in variable_width_cols
    ]
    fixed_bytes = F.lit(8 * (1 + len(rows.columns) + len(variable_width_cols))).cast(
        "bigint"
    )
    return F.coalesce(F.sum(total([fixed_bytes, *lengths])), F.lit(0))


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
    lookup_bytes: int | None = None,
) -> DataFrame:
    """Join a fact table to a flat lookup table with few rows per key but any number of keys.

    The lookup table is broadcast if it is small enough; otherwise a `SkewJoin` is used.
    Pass ``lookup_bytes`` if its size is already known.
    """
    if lookup_bytes is None:
        lookup_df = materialize(lookup_df)
        lookup_bytes = lookup_df.agg(size_in_bytes(lookup_df)).first()[0]
    if lookup_bytes <= BROADCAST_BYTES:
        return equi_join(fact_df, F.broadcast(lookup_df), on, how, null_safe)
    return SkewJoin.measure([fact_df, lookup_df], on, how, null_safe).rows()


def prefilter_by_keys(
    keys: DataFrame, tables: Sequence[DataFrame]
) -> Sequence[DataFrame]:
    """Filter and materialize tables ahead of an inner join with ``keys``, without a shuffle.

    If ``keys`` is too large to broadcast, return the tables unchanged for the join to filter.
    """
    if keys.agg(size_in_bytes(keys)).first()[0] > BROADCAST_BYTES:
        return tables
    return [
        materialize(table.join(F.broadcast(keys), keys.columns, "semi"))
        for table in tables
    ]
