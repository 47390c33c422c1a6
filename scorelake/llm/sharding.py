"""Deterministically shuffle rows into equal-sized shards using only DataFrame functions.

Rows are numbered in key order, and a seeded Feistel network permutes the row numbers. Shard and
slot are derived arithmetically from the permuted number, so they can be recomputed from the row
number, the row count and the seed without reading any other row.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorelake.functions.draws import draw
from scorelake.llm.frames import unique_column_name
from scorelake.operators.columns import column
from scorelake.runtime import materialize

FEISTEL_ROUNDS = 8
# monotonically_increasing_id() stores the row index in these low bits and the partition ID above.
_ROW_INDEX_BITS = 33


def assign_shards(
    df: DataFrame, n_shards: int, keys: Sequence[str] = ("doc_id",), seed: int = 0
) -> DataFrame:
    """Add ``shard`` (0 to ``n_shards - 1``) and ``slot`` (consecutive from 0 within each shard).

    Shard sizes differ by at most one row. The result depends on the ``keys`` of all rows and the
    seed, not on partitioning. Null keys sort first. Rows with duplicate keys get distinct
    positions, in arbitrary order. Empty input produces empty output. Existing ``shard`` or
    ``slot`` columns are overwritten.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    row_number_col = unique_column_name(df, "number")
    numbered_df, n_rows = add_row_numbers(df, keys, row_number_col)
    shuffled_df = numbered_df.withColumn(
        row_number_col, feistel_permutation(F.col(row_number_col), n_rows, seed)
    )
    shard = (F.col(row_number_col) % n_shards).cast("int")
    slot = F.call_function("div", F.col(row_number_col), F.lit(n_shards))
    return shuffled_df.withColumns({"shard": shard, "slot": slot}).drop(row_number_col)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet files to a new directory, partitioned by shard and sorted by slot."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def add_row_numbers(
    df: DataFrame, keys: Sequence[str], output_col: str
) -> tuple[DataFrame, int]:
    """Add zero-based row numbers ordered by ``keys``. Return the DataFrame and its row count."""
    # Use the input partition ID as the last sort key so a skewed key can span many partitions.
    sort_cols = [*map(column, keys), F.col(output_col)]
    partitioned_df = df.withColumn(
        output_col, F.spark_partition_id()
    ).repartitionByRange(*sort_cols)
    indexed_df = partitioned_df.sortWithinPartitions(*sort_cols).withColumn(
        output_col, F.monotonically_increasing_id()
    )
    # Range boundaries are sampled, so materialize the partitions before counting their rows.
    indexed_df = materialize(indexed_df)
    partition_id = F.shiftright(output_col, _ROW_INDEX_BITS).cast("int")
    partition_sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    ordered_sizes = (
        partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0) + 1)
    )
    offsets = list(accumulate(ordered_sizes, initial=0))
    partition_offset = F.from_json(F.lit(str(offsets)), "array<bigint>")[partition_id]
    row_index = F.col(output_col).bitwiseAND(2**_ROW_INDEX_BITS - 1)
    return indexed_df.withColumn(output_col, partition_offset + row_index), offsets[-1]


def feistel_permutation(index: Column, n: int, seed: int) -> Column:
    """Apply a seeded permutation of the integers from 0 to ``n - 1``.

    The network's domain size is the smallest perfect square that is at least ``n``. Results of
    ``n`` or more are re-encrypted until they are in range (cycle walking). Each out-of-range value
    is visited at most once, which bounds the number of iterations.
    """
    radix = math.isqrt(max(n, 1) - 1) + 1
    n_out_of_range = radix * radix - n

    def feistel_round(value: Column, round_index: Column) -> Column:
        left = F.call_function("div", value, F.lit(radix))
        right = value % radix
        mask = F.pmod(draw("feistel", seed, round_index, right), F.lit(radix))
        return right * radix + (left + mask) % radix

    def encrypt(value: Column) -> Column:
        return F.aggregate(F.lit(list(range(FEISTEL_ROUNDS))), value, feistel_round)

    def encrypt_if_out_of_range(value: Column, _: Column) -> Column:
        return F.when(value < n, value).otherwise(encrypt(value))

    def cycle_walk(value: Column) -> Column:
        steps = F.array_repeat(F.lit(0), F.when(value < n, 0).otherwise(n_out_of_range))
        return F.aggregate(steps, value, encrypt_if_out_of_range)

    return F.transform(F.array(encrypt(index.cast("bigint"))), cycle_walk)[0]
