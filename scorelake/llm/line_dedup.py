"""Boilerplate line removal based on distinct site counts, using only built-in DataFrame functions.

A line repeated within one site may be real content, while a line shared by many sites is a notice
or a template. The distinct site count of each line is estimated with a HyperLogLog sketch, which
has bounded size and can be merged across partitions. An exact count is computed only for lines
whose estimate is too close to the threshold to be reliable.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorelake.functions.text import ASCII_WHITE_SPACE
from scorelake.llm.frames import enrich_rows, materialize
from scorelake.operators.columns import column

MIN_SITES = 10
SKETCH_BITS = 12
# Estimates more than this many standard errors from the threshold skip the exact count.
STANDARD_ERROR_MARGIN = 8

REMOVE_BOILERPLATE_SQL = f"""
WITH lines AS (
    SELECT doc_id, source, place, line, trim(line, E' \\t\\n\\f\\r' || chr(11)) AS trimmed
    FROM (
        SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
        FROM (SELECT *, string_split(text, chr(10)) AS parts FROM documents)
    )
), judged AS (
    SELECT *,
        trimmed <> '' AND count(DISTINCT source) OVER (PARTITION BY trimmed) >= {MIN_SITES} AS goes
    FROM lines
), rebuilt AS (
    SELECT doc_id, count(*) FILTER (goes) AS n_lines_removed,
        coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT goes), '') AS text
    FROM judged GROUP BY doc_id
)
SELECT doc_id, source, rebuilt.text, coalesce(n_lines_removed, 0) AS n_lines_removed
FROM documents LEFT JOIN rebuilt USING (doc_id)
"""


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = MIN_SITES,
    site: str = "source",
    text: str = "text",
    doc_id: str = "doc_id",
    sketch_bits: int = SKETCH_BITS,
    article_bytes: int | None = None,
) -> DataFrame:
    """Remove lines that appear on at least ``min_sites`` sites and add ``n_lines_removed``.

    Text is split on line feeds, and lines are compared after trimming ASCII whitespace. Blank
    lines and all other bytes are preserved. Null text stays null, and text that is entirely
    boilerplate becomes empty. Rows with a null site are cleaned but excluded from the site counts.
    IDs may be null or duplicated, and no rows are dropped or deduplicated. An existing
    ``n_lines_removed`` column is overwritten.

    By default, this empties every copy of an article reprinted by many sites. If ``article_bytes``
    is set, a document is treated as a reprint when its frequent lines total at least that many
    bytes and at least half of its text. Reprints are excluded from the site counts, so they lose
    only lines that enough sites also use in other documents, and near-duplicate removal can keep
    one copy downstream.
    """
    join_keys = {"doc_id": column(doc_id), "text_hash": F.xxhash64(column(text))}
    text_bytes = F.octet_length(column(text))
    lines = _hash_lines(
        docs, text, site=column(site), text_bytes=text_bytes, **join_keys
    )
    boilerplate = find_boilerplate(lines, min_sites, sketch_bits)
    if article_bytes is not None:
        lines = materialize(
            lines.join(boilerplate, "line_hash", "left_semi"), "widespread-lines"
        )
        non_reprint_lines = _exclude_reprints(lines, article_bytes)
        boilerplate = find_boilerplate(non_reprint_lines, min_sites, sketch_bits)
    removals = (
        lines.join(boilerplate, "line_hash", "left_semi")
        .groupBy(*join_keys)
        .agg(F.collect_set("place").alias("places"))
    )

    def build_output_columns(removal: Column) -> dict[str, Column]:
        cleaned_text = _remove_lines(column(text), removal["places"])
        return {
            text: F.when(removal.isNull(), column(text)).otherwise(cleaned_text),
            "n_lines_removed": F.coalesce(
                F.array_size(removal["places"]), F.lit(0)
            ).cast("long"),
        }

    return enrich_rows(docs, removals, join_keys, build_output_columns)


def find_boilerplate(
    lines: DataFrame, min_sites: int, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Return each ``line_hash`` that occurs with at least ``min_sites`` distinct ``site`` values."""
    if min_sites < 1:
        raise ValueError("min_sites must be at least 1")
    margin = math.ceil(
        min_sites * STANDARD_ERROR_MARGIN * 1.04 / math.sqrt(2**sketch_bits)
    )
    lines_with_site = lines.where(F.col("site").isNotNull())
    sketch = F.hll_sketch_agg(F.xxhash64("site"), sketch_bits)
    estimates = lines_with_site.groupBy("line_hash").agg(
        F.hll_sketch_estimate(sketch).alias("n_sites")
    )
    candidates = materialize(
        estimates.where(F.col("n_sites") >= min_sites - margin), "line-spread"
    )
    is_above_margin = F.col("n_sites") > min_sites + margin
    confirmed = (
        lines_with_site.join(
            candidates.where(~is_above_margin), "line_hash", "left_semi"
        )
        .groupBy("line_hash")
        .agg(F.count_distinct("site").alias("n_sites"))
        .where(F.col("n_sites") >= min_sites)
    )
    return materialize(
        candidates.where(is_above_margin).union(confirmed).select("line_hash"),
        "boilerplate",
    )


def _exclude_reprints(frequent_lines: DataFrame, article_bytes: int) -> DataFrame:
    """Return ``line_hash`` and ``site`` for frequent lines in documents that are not reprints."""
    reprints = (
        frequent_lines.select("text_hash", "text_bytes", "place", "n_bytes")
        .distinct()
        .groupBy("text_hash", "text_bytes")
        .agg(F.sum("n_bytes").alias("shared"))
        .where(
            F.col("shared") >= F.greatest(F.lit(article_bytes), F.col("text_bytes") / 2)
        )
    )
    occurrences = frequent_lines.select("text_hash", "line_hash", "site").distinct()
    return materialize(
        occurrences.join(reprints, "text_hash", "left_anti").drop("text_hash"),
        "line-uses",
    )


def _hash_lines(docs: DataFrame, text: str, **extra_cols: Column) -> DataFrame:
    """Return ``place``, ``line_hash``, ``n_bytes`` and ``extra_cols`` for each non-blank line."""
    aliased_cols = [col.alias(name) for name, col in extra_cols.items()]
    texts = docs.select(*aliased_cols, column(text).alias("text"))
    lines = texts.select(
        *extra_cols, F.posexplode(F.split("text", "\n")).alias("place", "line")
    )
    trimmed = F.btrim("line", F.lit(ASCII_WHITE_SPACE))
    line_cols = F.xxhash64(trimmed).alias("line_hash"), F.octet_length("line").alias(
        "n_bytes"
    )
    return lines.where(trimmed != "").select(*extra_cols, "place", *line_cols)


def _remove_lines(text: Column, positions: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), positions
        )
        return F.array_join(
            F.transform(remaining_positions, lambda pos: lines[pos]), "\n"
        )

    return F.transform(F.array(F.split(text, "\n")), join_remaining_lines)[0]
