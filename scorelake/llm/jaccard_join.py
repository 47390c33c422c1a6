"""Exact near-duplicate grouping of texts by the Jaccard similarity of their word shingles.

1. Count shingles across the corpus and prune texts with too many unique shingles to match.
2. Deduplicate identical shingle sets, and index each remaining set by its prefix signatures:
   single rare shingles, and pairs or triples of frequent ones.
3. Verify every set in a signature's posting list against one pivot set, which connects nearly all
   of a group at linear cost.
4. Where a signature still spans several groups, verify the sets outside its largest group against
   all the others. This ensures that no link that would change a group is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorelake.llm import arrays
from scorelake.llm.components import connected_components
from scorelake.llm.frames import (
    MEGABYTE,
    enrich_rows,
    materialize,
    text_or_empty,
    unique_column_name,
)
from scorelake.llm.overlap_tiles import (
    SLICE_TOKENS,
    find_links_in_cells,
    count_matches_in_cells,
)
from scorelake.llm.prefix_signatures import (
    CLASS_LIMITS,
    arities,
    min_overlap,
    prefix_signatures,
    shingle_sets,
)
from scorelake.llm.tallies import (
    BLOCK_BYTES,
    BlockKeys,
    GlobalKeyCounts,
    map_with_global_counts,
)
from scorelake.operators.columns import column
from scorelake.operators.ranking import get_top_n_per_group

_SET_SCHEMA = (
    "doc_id long, size long, fingerprint binary, tokens binary, arities binary"
)
_POSTING_SCHEMA = "signature long, doc_id long, size long, reach long"


@dataclass(frozen=True)
class JaccardJoinConfig:
    """Settings for linking texts whose ``shingle_words``-word shingle sets meet ``threshold``.

    The other settings only tune performance and never affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    class_limits: tuple[int, int] = CLASS_LIMITS
    block_bytes: int = BLOCK_BYTES
    slice_tokens: int = SLICE_TOKENS

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.fraction <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must lie in (0, 1]"
            )

    @property
    def fraction(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def is_reached(self, overlap: Column, total_size: Column) -> Column:
        """Test two sets' overlap and summed size against the threshold, in integer arithmetic."""
        union_size = total_size - overlap
        return (
            overlap * self.fraction.denominator >= union_size * self.fraction.numerator
        )


def find_near_duplicate_groups(
    docs: DataFrame,
    config: JaccardJoinConfig = JaccardJoinConfig(),
    text: str = "text",
    doc_id: str = "doc_id",
    count_links: bool = False,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its group's smallest id).

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text shorter than one
    shingle counts as a single shingle. Null texts and texts without words are never linked. Nor
    are rows with a null id, which get a null component. Rows that share an id are treated as
    versions of one document, which is linked to everything any version is linked to. Empty input
    gives empty output, and other columns are ignored. Shingles are compared by 64-bit hashes.

    ``count_links`` adds ``n_links``, the exact number of other rows directly linked to each row.
    This needs a tiled all-pairs comparison of each group's distinct sets, which grouping does not.
    """
    texts = docs.select(column(doc_id).cast("long"), text_or_empty(text)).toDF(
        "doc_id", "text"
    )
    sets = materialize(_find_shared_shingles(texts, config), "shingle-sets")
    candidates = sets.where("doc_id IS NOT NULL AND fingerprint IS NOT NULL")
    distinct_sets = candidates.groupBy("fingerprint").agg(
        F.min("doc_id").alias("doc_id"),
        F.count("*").alias("n_copies"),
        *(F.first(name).alias(name) for name in ("size", "tokens", "arities")),
    )
    distinct_sets = materialize(distinct_sets, "distinct-sets")
    postings = materialize(
        _with_pivots(materialize(_build_postings(distinct_sets, config), "postings")),
        "pivots",
    )

    def find_links(members: DataFrame) -> DataFrame:
        return find_links_in_cells(
            members, distinct_sets, config.fraction, config.slice_tokens
        )

    pivot_groups = connected_components(
        find_links(_build_pivot_cells(postings, config))
    )
    cross_group_links = find_links(
        _build_cross_group_cells(postings, pivot_groups, config)
    )
    canonical_ids = distinct_sets.select(
        "fingerprint", F.col("doc_id").alias("original")
    )
    duplicate_links = candidates.join(canonical_ids, "fingerprint").select(
        "doc_id", "original"
    )
    # Run this join as a separate job so Spark can split partitions skewed by heavily copied texts.
    components = connected_components(
        pivot_groups.union(cross_group_links).union(
            materialize(duplicate_links, "copies")
        )
    )
    result = sets.select("doc_id", F.col("size").alias("n_shingles"), "fingerprint")
    result = _with_components(result, components)
    if count_links:
        result = _with_link_counts(result, distinct_sets, components, config)
    return result.drop("fingerprint")


def drop_near_duplicates(
    docs: DataFrame,
    config: JaccardJoinConfig = JaccardJoinConfig(),
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Keep one full row per near-duplicate group, choosing the smallest id, then the smallest text.

    Null texts sort last and the other columns break any remaining ties, so the result does not
    depend on partitioning. Unlinked rows are kept, including those with no words or with a null
    id.
    """
    groups = find_near_duplicate_groups(docs, config, text, doc_id)
    temp_col = unique_column_name(docs, "work")
    duplicate_ids = materialize(
        groups.where("doc_id != component_id").select("doc_id").toDF(temp_col),
        "duplicates",
    )
    docs_with_id = docs.where(column(doc_id).isNotNull())
    canonical_docs = docs_with_id.join(
        duplicate_ids, column(doc_id) == F.col(temp_col), "left_anti"
    )
    # Cast to string so that columns of any type, including maps, can be sorted.
    tiebreakers = (
        column(name).cast("string") for name in docs.drop(doc_id, text).columns
    )
    order_by = [sort_key.asc_nulls_last() for sort_key in (column(text), *tiebreakers)]
    deduplicated = get_top_n_per_group(
        canonical_docs, [column(doc_id)], order_by, 1, temp_col
    ).drop(temp_col)
    return deduplicated.union(docs.where(column(doc_id).isNull()))


def _with_components(df: DataFrame, components: DataFrame) -> DataFrame:
    return enrich_rows(
        df,
        components,
        {"node": F.col("doc_id")},
        lambda match: {"component_id": F.coalesce(match["component"], "doc_id")},
    )


def _with_link_counts(
    df: DataFrame,
    distinct_sets: DataFrame,
    components: DataFrame,
    config: JaccardJoinConfig,
) -> DataFrame:
    """Add ``n_links``. Links never cross groups, so each group is self-joined as one cell."""
    members = _with_components(
        distinct_sets.select("doc_id", "size"), components
    ).selectExpr(
        "component_id AS cell",
        "doc_id",
        "size",
        "explode(array(true, false)) AS is_probe",
    )
    match_counts = count_matches_in_cells(
        members, distinct_sets, config.fraction, config.slice_tokens
    )
    degrees = distinct_sets.join(match_counts, "fingerprint", "left").selectExpr(
        "fingerprint", "zeroifnull(n_partners) + n_copies - 1 AS n_links"
    )
    can_link = F.col("doc_id").isNotNull() & F.col("fingerprint").isNotNull()
    with_counts = df.where(can_link).join(
        materialize(degrees, "degrees"), "fingerprint"
    )
    return (
        df.where(~can_link)
        .withColumn("n_links", F.lit(0).cast("long"))
        .unionByName(with_counts)
    )


def _find_shared_shingles(texts: DataFrame, config: JaccardJoinConfig) -> DataFrame:
    """Return each text's set size and, if it can link, the shingles it shares with other texts."""

    def iter_chunks(block: pa.Table) -> Iterator[pa.Table]:
        return arrays.iter_text_blocks(block.to_batches(), MEGABYTE // 2)

    def extract_keys(block: pa.Table) -> BlockKeys:
        shingles = [
            shingle_sets(chunk["text"], config.shingle_words)[0]
            for chunk in iter_chunks(block)
        ]
        return BlockKeys(np.concatenate(shingles))

    def build_sets(block: pa.Table, key_counts: GlobalKeyCounts) -> pa.Table:
        return pa.concat_tables(
            _order_by_frequency(chunk, key_counts, config)
            for chunk in iter_chunks(block)
        )

    return map_with_global_counts(
        texts, extract_keys, build_sets, _SET_SCHEMA, config.block_bytes
    )


def _order_by_frequency(
    texts: pa.Table, key_counts: GlobalKeyCounts, config: JaccardJoinConfig
) -> pa.Table:
    tokens, offsets = shingle_sets(texts["text"], config.shingle_words)
    sizes = np.diff(offsets)
    frequencies = key_counts.counts(tokens)
    n_shared = arrays.row_sums((frequencies > 1).astype(np.int64), offsets)
    can_link = (sizes > 0) & (n_shared >= min_overlap(sizes, config.fraction))
    rows = arrays.row_indices(sizes)
    shared_idx = np.flatnonzero(can_link[rows] & (frequencies > 1))
    # The sort is stable, so tokens of equal frequency stay in hash order.
    shared_idx = shared_idx[np.lexsort((frequencies[shared_idx], rows[shared_idx]))]
    shared_offsets = arrays.lengths_to_offsets(n_shared * can_link)
    fingerprints = [
        xxhash.xxh128_digest(tokens[start:stop]) if is_candidate else None
        for start, stop, is_candidate in zip(offsets[:-1], offsets[1:], can_link)
    ]
    return pa.table(
        {
            "doc_id": texts["doc_id"],
            "size": sizes,
            "fingerprint": pa.array(fingerprints, pa.binary()),
            "tokens": arrays.pack(tokens[shared_idx], shared_offsets),
            "arities": arrays.pack(
                arities(frequencies[shared_idx], config.class_limits), shared_offsets
            ),
        }
    )


def _build_postings(sets: DataFrame, config: JaccardJoinConfig) -> DataFrame:
    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in arrays.slice_by_size(
                arrays.byte_lengths(batch["tokens"]), MEGABYTE
            ):
                yield prefix_signatures(batch[chunk], config.fraction)

    return sets.drop("fingerprint", "n_copies").mapInArrow(
        compute_signatures, _POSTING_SCHEMA
    )


def _with_pivots(postings: DataFrame) -> DataFrame:
    """Keep postings of shared signatures and add the pivot, the set where each occurs earliest."""
    posting = F.struct("doc_id", "size", "reach")
    pivots = postings.groupBy("signature").agg(
        F.min_by(posting, F.struct(F.col("size") - F.col("reach"), "doc_id")).alias(
            "pivot"
        ),
        F.count("*").alias("n_holders"),
    )
    shared_signatures = materialize(
        pivots.where("n_holders > 1").drop("n_holders"), "signatures"
    )
    return postings.select("signature", posting.alias("holder")).join(
        shared_signatures, "signature"
    )


def _build_pivot_cells(postings: DataFrame, config: JaccardJoinConfig) -> DataFrame:
    """Build one cell per pivot, in which it probes the sets that pass the positional filter."""
    max_overlap = F.least("holder.reach", "pivot.reach")
    may_link = config.is_reached(
        max_overlap, F.col("holder.size") + F.col("pivot.size")
    )
    roles = F.array(
        _cell_member_struct("pivot", is_probe=True),
        _cell_member_struct("holder", is_probe=False),
    )
    return (
        postings.where(may_link)
        .where("holder.doc_id != pivot.doc_id")
        .select(F.inline(roles))
    )


def _build_cross_group_cells(
    postings: DataFrame, groups: DataFrame, config: JaccardJoinConfig
) -> DataFrame:
    """Build one cell per pivot of multi-group signatures. Sets outside the largest group probe all."""
    grouped_postings = enrich_rows(
        postings,
        groups,
        {"node": F.col("holder.doc_id")},
        lambda match: {"group": F.coalesce(match["component"], "holder.doc_id")},
    )
    grouped_postings = materialize(grouped_postings, "grouped-postings")
    bound_aggs = F.max("reach").alias("reach"), F.min("size").alias("size")
    largest_group = F.max(F.struct("n", "group"))["group"].alias("largest")
    multi_group_signatures = (
        grouped_postings.select("signature", "group", "holder.*")
        .groupBy("signature", "group")
        .agg(F.count("*").alias("n"), *bound_aggs)
        .groupBy("signature")
        .agg(F.count("*").alias("n_groups"), largest_group, *bound_aggs)
        .where("n_groups > 1")
    )
    max_overlap = F.least("holder.reach", "reach")
    may_link = config.is_reached(max_overlap, F.col("holder.size") + F.col("size"))
    candidates = grouped_postings.join(
        materialize(multi_group_signatures, "unsettled"), "signature"
    ).where(may_link)
    roles = F.array(
        _cell_member_struct("holder", is_probe=True),
        _cell_member_struct("holder", is_probe=False),
    )
    members = candidates.select("group", "largest", F.inline(roles))
    return members.where("group != largest OR NOT is_probe").drop("group", "largest")


def _cell_member_struct(struct_col: str, is_probe: bool) -> Column:
    role = F.lit(is_probe).alias("is_probe")
    return F.struct(
        F.col("pivot.doc_id").alias("cell"),
        f"{struct_col}.doc_id",
        f"{struct_col}.size",
        role,
    )
