"""Weighted source mixing with hierarchical token budgets, using only built-in DataFrame functions.

Documents are grouped into the leaves of a hierarchy, such as domain, language and source. The token
budget is allocated top-down in proportion to sibling weights. Budget that a node cannot fill is
redistributed to its siblings first, and to its parent's siblings only if they cannot fill it either.
Each leaf is then sampled epoch by epoch, with a seeded shuffle per epoch, until its budget is met.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorelake.functions.draws import draw
from scorelake.llm.frames import enrich_rows, materialize
from scorelake.operators.columns import column

WILDCARD = "*"


@dataclass(frozen=True)
class MixtureConfig:
    """Weights and token budget for sampling a corpus.

    ``weights`` maps a node's path from the root to its weight relative to its siblings.
    ``WILDCARD`` in a path matches any name, the pattern with the fewest wildcards takes precedence,
    and unmatched nodes default to weight 1. The budget is ``budget_tokens`` if set, otherwise
    ``budget_share`` of the corpus token count. Each document is sampled at most ``max_epochs`` times.
    """

    weights: Mapping[tuple[str | None, ...], float] = field(default_factory=dict)
    budget_tokens: int | None = None
    budget_share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        values = [*self.weights.values(), self.budget_tokens or 0, self.budget_share]
        if not all(0 <= value < math.inf for value in values) or self.max_epochs < 1:
            raise ValueError(
                "weights and budget must be finite and not negative, epochs positive"
            )

    def weight(self, path: Column, depth: int) -> Column:
        """Return the weight of the node identified by the first ``depth`` elements of ``path``."""
        weight = F.lit(1.0)
        patterns = [pattern for pattern in self.weights if len(pattern) == depth]
        for pattern in sorted(patterns, key=lambda names: -names.count(WILDCARD)):
            conditions = (
                path[i].eqNullSafe(name)
                for i, name in enumerate(pattern)
                if name != WILDCARD
            )
            matches = reduce(operator.and_, conditions, F.lit(True))
            weight = F.when(matches, float(self.weights[pattern])).otherwise(weight)
        return weight


def mix_sources(
    docs: DataFrame,
    levels: Sequence[Column],
    token_count: Column,
    config: MixtureConfig,
    keys: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Sample documents to the target weights, returning one row per document and zero-based ``epoch``.

    ``levels`` gives a document's node at each depth, with null treated as a regular value. Each
    leaf takes the shortest prefix of its shuffled documents that meets its budget, so it overshoots
    by less than one document. If the corpus cannot fill the budget, all eligible documents are used
    ``max_epochs`` times. Documents with a null or zero token count and nodes with weight 0 are never
    sampled. Within a leaf, rows with equal ``keys`` (including nulls) are included or excluded
    together. Empty input gives empty output, and an existing ``epoch`` column is overwritten.
    """
    path = F.array(*(level.cast("string") for level in levels))
    key_hash = F.xxhash64(*map(column, keys))
    doc_sizes = docs.select(
        path.alias("path"),
        key_hash.alias("identity"),
        F.greatest(token_count.cast("long"), F.lit(0)).alias("tokens"),
    )
    doc_sizes = materialize(doc_sizes, "document-sizes").where("tokens > 0")
    leaves = doc_sizes.groupBy("path").agg(
        F.sum("tokens").alias("supply"), F.count("*").alias("n")
    )
    budgets = allocate_budgets(materialize(leaves, "leaves"), len(levels), config)
    quotas = budgets.selectExpr(
        "path",
        "n",
        "int(budget div supply) AS full_epochs",
        "budget % supply AS remainder",
    )
    quotas = materialize(quotas, "quotas")
    plan = quotas.join(
        _find_sampling_cutoffs(doc_sizes, quotas, config.seed), "path", "left"
    )

    def count_epochs(leaf: Column) -> dict[str, Column]:
        in_partial_epoch = (
            _draw(config.seed, leaf["full_epochs"], key_hash) <= leaf["last_draw"]
        )
        n_epochs = leaf["full_epochs"] + F.when(in_partial_epoch, 1).otherwise(0)
        return {"epoch": F.when(token_count.cast("long") > 0, n_epochs)}

    with_epoch_counts = enrich_rows(
        docs, materialize(plan, "mixing-plan"), {"path": path}, count_epochs
    )
    epochs = F.when(F.col("epoch") > 0, F.sequence(F.lit(0), F.col("epoch") - 1))
    return with_epoch_counts.withColumn("epoch", F.explode(epochs))


def allocate_budgets(
    leaves: DataFrame, n_levels: int, config: MixtureConfig
) -> DataFrame:
    """Add an integer ``budget`` to each leaf, given its ``path`` and available tokens (``supply``)."""
    path = F.col("path")
    depths = range(1, n_levels + 1)
    is_eligible = reduce(
        operator.and_, (config.weight(path, depth) > 0 for depth in depths)
    )
    capacity = F.when(is_eligible, F.col("supply") * config.max_epochs)
    eligible_leaves = leaves.select("path", capacity.alias("capacity")).where(
        "capacity > 0"
    )
    if config.budget_tokens is None:
        total_budget = F.floor(F.sum("supply") * config.budget_share)
    else:
        total_budget = F.lit(config.budget_tokens).cast("long")
    budgets = leaves.groupBy(F.slice(path, 1, 0).alias("path")).agg(
        total_budget.alias("budget")
    )
    for depth in depths:
        nodes = (
            eligible_leaves.groupBy(F.slice(path, 1, depth).alias("path"))
            .agg(F.sum("capacity").alias("capacity"))
            .withColumn("parent", F.slice(path, 1, depth - 1))
            .withColumn("weight", config.weight(path, depth))
        )
        budgets = _allocate_among_siblings(
            nodes.join(budgets.toDF("parent", "available"), "parent")
        )
    return leaves.join(budgets, "path", "left").fillna(0, ["budget"])


def _allocate_among_siblings(nodes: DataFrame) -> DataFrame:
    """Split ``available`` by weighted water-filling: each node gets ``min(capacity, level * weight)``.

    Siblings saturate in ascending order of capacity / weight. Each node computes a candidate level
    assuming that exactly the preceding nodes are saturated, and the true level is the maximum.
    """
    parent_window = Window.partitionBy("parent")
    ordered_window = parent_window.orderBy(F.col("capacity") / F.col("weight"), "path")
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # Sum in reverse order, because Spark recomputes an unbounded-following frame for every row.
    reverse_window = parent_window.orderBy(F.desc("place"))
    preceding_capacity = F.sum("capacity").over(running_window) - F.col("capacity")
    level = (F.col("available") - F.col("exhausted")) / F.sum("weight").over(
        reverse_window
    )
    share = F.least("capacity", F.col("weight") * F.max("level").over(parent_window))
    # Round the running total rather than each share to keep the sum exact.
    allocations = (
        nodes.withColumns(
            {
                "exhausted": preceding_capacity,
                "place": F.row_number().over(ordered_window),
            }
        )
        .withColumn("level", level)
        .withColumn("share", share)
        .withColumn("spent", F.round(F.sum("share").over(running_window)).cast("long"))
    )
    budget = F.least(
        "capacity", F.col("spent") - F.lag("spent", 1, 0).over(ordered_window)
    )
    return allocations.select("path", budget.alias("budget"))


def _find_sampling_cutoffs(
    doc_sizes: DataFrame, quotas: DataFrame, seed: int
) -> DataFrame:
    """Return, per leaf, the random draw at which its partial epoch reaches ``remainder`` tokens.

    To avoid a full sort, a leaf of n documents is range-bucketed by draw into about sqrt(n) buckets
    (``strip``). Only the bucket totals and the bucket containing the cutoff are sorted.
    """
    bucketed = (
        doc_sizes.join(quotas.where("remainder > 0"), "path")
        .withColumn("draw", _draw(seed, F.col("full_epochs"), F.col("identity")))
        .withColumn("strip", F.floor(F.col("draw") / 2.0**64 * F.sqrt("n")))
    )
    cutoff_buckets = _find_cumulative_cutoff(bucketed, "strip")
    candidates = bucketed.drop("remainder").join(cutoff_buckets, ["path", "strip"])
    return _find_cumulative_cutoff(candidates, "draw").select(
        "path", F.col("draw").alias("last_draw")
    )


def _find_cumulative_cutoff(df: DataFrame, order_col: str) -> DataFrame:
    """Return, per leaf, the ``order_col`` value at which cumulative tokens reach ``remainder``.

    The returned ``remainder`` is reduced by the tokens that precede that value.
    """
    totals = df.groupBy("path", "remainder", order_col).agg(
        F.sum("tokens").alias("tokens")
    )
    prior_tokens = F.sum("tokens").over(
        Window.partitionBy("path").orderBy(order_col)
    ) - F.col("tokens")
    remainders = totals.withColumn("remainder", F.col("remainder") - prior_tokens)
    return remainders.where("remainder > 0 AND remainder <= tokens").drop("tokens")


def _draw(seed: int, epoch: Column, key_hash: Column) -> Column:
    return draw("epoch", seed, epoch, key_hash)
