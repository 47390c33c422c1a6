"""Tiled exact Jaccard verification of candidate sets, without materializing a row per pair.

Candidates are grouped into *cells*, each holding probe sets to compare against target sets. Both
sides are split into slices of bounded size, and each pair of slices (a *tile*) is verified by
matrix multiplication. A set is shuffled once per tile rather than once per candidate pair, and
each tile emits only a spanning forest or one count per probe.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from scorelake.llm import arrays
from scorelake.llm.components import local_connected_components
from scorelake.llm.frames import materialize
from scorelake.runtime import shuffle_width

SLICE_TOKENS = 2**16
# Each set counts as at least this many tokens, which bounds the number of sets per slice.
_MIN_TOKENS = 128
_TOKENS_PER_PRODUCT = 4096


def find_links_in_cells(
    members: DataFrame,
    sets: DataFrame,
    threshold: Fraction,
    slice_tokens: int = SLICE_TOKENS,
) -> DataFrame:
    """Return edges with the same connected components as the cells' similar probe-target pairs.

    ``members`` has columns ``cell``, ``doc_id``, ``size`` and ``is_probe``. ``sets`` has ``doc_id``,
    ``size`` and ``tokens``, the packed tokens that may also occur in other sets.
    """

    def build_edges(tile: pa.Table) -> pa.Table:
        ids = tile["doc_id"].to_numpy()
        roots = ids[
            local_connected_components(len(ids), *_find_similar_pairs(tile, threshold))
        ]
        return pa.table({"a": ids[ids != roots], "b": roots[ids != roots]})

    tiles = _group_into_tiles(
        members, sets.select("doc_id", "size", "tokens"), slice_tokens
    )
    return tiles.applyInArrow(build_edges, "a long, b long")


def count_matches_in_cells(
    members: DataFrame,
    sets: DataFrame,
    threshold: Fraction,
    slice_tokens: int = SLICE_TOKENS,
) -> DataFrame:
    """Return ``n_partners`` per probe ``fingerprint``: the total copies of other, similar targets.

    Inputs are the same as for `find_links_in_cells`, but ``sets`` also needs ``fingerprint`` and
    ``n_copies``. Probes with no matches are omitted.
    """

    def count_matches(tile: pa.Table) -> pa.Table:
        probes, targets = _find_similar_pairs(tile, threshold)
        set_ids = (
            tile["fingerprint"].combine_chunks().dictionary_encode().indices.to_numpy()
        )
        n_copies = tile["n_copies"].to_numpy()[targets] * (
            set_ids[probes] != set_ids[targets]
        )
        counts = np.zeros(len(tile), np.int64)
        np.add.at(counts, probes, n_copies)
        return pa.table({"fingerprint": tile["fingerprint"], "n": counts}).filter(
            counts > 0
        )

    sets = sets.select("doc_id", "size", "tokens", "fingerprint", "n_copies")
    counts = _group_into_tiles(members, sets, slice_tokens).applyInArrow(
        count_matches, "fingerprint binary, n long"
    )
    return counts.groupBy("fingerprint").agg(F.sum("n").alias("n_partners"))


def _group_into_tiles(
    members: DataFrame, sets: DataFrame, slice_tokens: int
) -> GroupedData:
    """Join members to their sets and group them so each probe-target pair of a cell is in one tile."""

    def count_slices(side_filter: Column) -> Column:
        weight = F.greatest("size", F.lit(_MIN_TOKENS))
        return F.ceil(F.sum(F.when(side_filter, weight)) / slice_tokens)

    members = materialize(members.distinct(), "cell-members")
    is_probe = F.col("is_probe")
    grids = members.groupBy("cell").agg(
        count_slices(is_probe).alias("n_rows"),
        count_slices(~is_probe).alias("n_columns"),
    )
    n_own_slices = F.when(is_probe, F.col("n_rows")).otherwise(F.col("n_columns"))
    n_other_slices = F.col("n_rows") + F.col("n_columns") - n_own_slices
    tile_coords = F.when(is_probe, F.array("own", "other")).otherwise(
        F.array("other", "own")
    )
    tiles = (
        members.join(materialize(grids.dropna(), "cell-grids"), "cell")
        .join(sets, ["doc_id", "size"])
        .withColumn("own", F.pmod(F.xxhash64("doc_id"), n_own_slices))
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_other_slices - 1)))
        .select("cell", tile_coords.alias("tile"), "is_probe", *sets.columns)
        .repartition(shuffle_width(members.sparkSession), "cell", "tile")
    )
    return tiles.groupBy("cell", "tile")


def _find_similar_pairs(
    tile: pa.Table, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the probe and target row indices of pairs whose Jaccard similarity meets ``threshold``."""
    sizes = tile["size"].to_numpy()
    is_probe = tile["is_probe"].to_numpy()
    probes = np.flatnonzero(is_probe)
    targets = np.flatnonzero(~is_probe)
    tokens, offsets = arrays.unpack(tile["tokens"], np.uint64)
    order = np.argsort(tokens)
    token_rows = arrays.row_indices(np.diff(offsets))[order]
    run_offsets = arrays.run_offsets(tokens[order])
    overlaps = np.zeros((len(probes), len(targets)), np.int64)
    for start in range(0, len(run_offsets) - 1, _TOKENS_PER_PRODUCT):
        bounds = run_offsets[start : start + _TOKENS_PER_PRODUCT + 1]
        incidence = np.zeros((len(tile), len(bounds) - 1), np.float32)
        incidence[
            token_rows[bounds[0] : bounds[-1]], arrays.row_indices(np.diff(bounds))
        ] = 1
        overlaps += (incidence[probes] @ incidence[targets].T).astype(np.int64)
    unions = np.add.outer(sizes[probes], sizes[targets]) - overlaps
    probe_idx, target_idx = np.nonzero(
        overlaps * threshold.denominator >= unions * threshold.numerator
    )
    return probes[probe_idx], targets[target_idx]
