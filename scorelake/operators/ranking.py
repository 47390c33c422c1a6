"""Row numbering, running totals and top-N queries that avoid sending a whole group to one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorelake.functions.draws import draw
from scorelake.operators.columns import column, get_columns_except
from scorelake.operators.quantiles import find_values_at_ranks
from scorelake.runtime import materialize, shuffle_width

COPIES_PER_RUN = 100_000


def get_top_n_per_group(
    rows: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the top ``n`` rows per group, with a 1-based row number in the ``rank`` column.

    For ``n`` up to 1,000, Spark applies the limit within each input partition before the
    shuffle, so a skewed group is already reduced when it reaches its task.
    """
    window = Window.partitionBy(*by).orderBy(*order_by)
    return rows.withColumn(rank, F.row_number().over(window)).where(F.col(rank) <= n)


def collect_latest_per_group(
    rows: DataFrame, by: Sequence[str], sequence_col: str, value_col: str, n: int
) -> DataFrame:
    """Collect each group's last ``n`` (sequence, value) pairs into ``latest``, oldest first."""
    latest_df = get_top_n_per_group(
        rows.select(*by, sequence_col, value_col), by, [F.desc(sequence_col)], n
    )
    pairs = F.sort_array(F.collect_list(F.struct(sequence_col, value_col)))
    return latest_df.groupBy(*by).agg(pairs.alias("latest"))


def with_running_totals(
    rows: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add each measure's inclusive running total as ``NAME`` and group total as ``NAME_total``.

    ``order_by`` must be unique within a group. Rows are range-partitioned into evenly sized
    blocks, regardless of group size.
    """
    # Range boundaries are sampled, so materialize the blocks before reading them twice.
    blocks_df = rows.repartitionByRange(*by, *order_by).withColumn(
        "_block", F.spark_partition_id()
    )
    return _compute_blockwise_cumsum(materialize(blocks_df), by, order_by, measures)


def with_random_positions(
    rows: DataFrame, key: str, by: Sequence[str], salt: str, seed: int
) -> DataFrame:
    """Add ``position``, the row's 0-based index in a reproducible permutation of its group."""
    # Hashes are uniformly distributed, so their leading bits split each group into even blocks.
    block_bits = (4 * shuffle_width(rows.sparkSession)).bit_length()
    hashed_df = rows.withColumn("_draw", draw(salt, seed, key))
    blocks_df = hashed_df.withColumn("_block", F.shiftright("_draw", 64 - block_bits))
    numbered_df = _compute_blockwise_cumsum(
        blocks_df, by, [F.col("_draw"), F.col(key)], {"_count": F.lit(1)}
    )
    return numbered_df.select(
        *map(column, rows.columns), (F.col("_count") - 1).alias("position")
    )


def get_rows_at_positions(
    rows: DataFrame, key: str, positions: Sequence[Column]
) -> DataFrame:
    """Return the rows at a small set of 0-based positions when ordered by a unique numeric key.

    Each position is an expression over ``n_values``, the row count. Every in-range position is
    returned once, in the ``row_position`` column.
    """
    ranks = {
        f"key_{i}": position.cast("bigint") for i, position in enumerate(positions)
    }
    position_key_pairs = (
        F.struct(rank.alias("row_position"), F.col(name).alias(key))
        for name, rank in ranks.items()
    )
    keys_df = find_values_at_ranks(rows, [key], ranks)
    lookup_df = keys_df.select(F.inline(F.array_distinct(F.array(*position_key_pairs))))
    return rows.join(F.broadcast(lookup_df), key)


def sample_random_row(rows: DataFrame, key: str, seed: int) -> DataFrame:
    """Sample one row uniformly and add ``n_candidates``. Empty input returns no rows."""
    sampled_row = F.min_by(F.struct("*"), draw("random row", seed, key))
    sample_df = rows.agg(
        F.count("*").alias("n_candidates"), sampled_row.alias("winner")
    )
    return sample_df.where("n_candidates > 0").select("n_candidates", "winner.*")


def with_surrogate_key(rows: DataFrame, key: str) -> DataFrame:
    """Add a deterministic surrogate key that does not depend on row order.

    The key is a 64-bit hash of a row's values and its index among its exact duplicates.
    Duplicates are counted and then re-expanded in chunks, so no task numbers a huge group.
    """
    value_cols = [column(name) for name in rows.columns]
    max_duplicate_index = F.col("_copies") - 1
    chunks_df = (
        rows.groupBy(*value_cols)
        .agg(F.count("*").alias("_copies"))
        .withColumn(
            "_first",
            F.explode(F.sequence(F.lit(0), max_duplicate_index, F.lit(COPIES_PER_RUN))),
        )
        .repartition(*value_cols, "_first")
    )
    chunk_indices = F.sequence(
        "_first", F.least(F.col("_first") + (COPIES_PER_RUN - 1), max_duplicate_index)
    )
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = F.xxhash64(*value_cols, *(col.isNull() for col in value_cols), "_copy")
    return chunks_df.withColumn("_copy", F.explode(chunk_indices)).select(
        row_hash.alias(key), *value_cols
    )


def _compute_blockwise_cumsum(
    blocks_df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Compute cumulative sums per block, offset by the total of the group's preceding blocks.

    Only the block subtotals go through a window over the whole group. The rows are shuffled
    once, on a key shared by the subtotal join and the per-block window.
    """
    group_window = Window.partitionBy(*(F.col("_part")[name] for name in by))
    offset_window = group_window.orderBy("_part._block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    block_window = (
        Window.partitionBy("_part")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    keyed_df = blocks_df.withColumn("_part", F.struct(*by, "_block"))
    subtotals_df = keyed_df.groupBy("_part").agg(
        *(F.sum(measure).alias(name) for name, measure in measures.items())
    )
    offsets_df = subtotals_df.select(
        "_part",
        *(
            F.sum(name).over(offset_window).alias(f"_before_{name}")
            for name in measures
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in measures),
    )
    running_totals = {
        name: F.coalesce(f"_before_{name}", F.lit(0))
        + F.sum(measure).over(block_window)
        for name, measure in measures.items()
    }
    output_cols = [
        *get_columns_except(blocks_df, ["_block"]),
        *measures,
        *(f"{name}_total" for name in measures),
    ]
    return (
        keyed_df.join(offsets_df, "_part")
        .withColumns(running_totals)
        .select(*map(column, output_cols))
    )
