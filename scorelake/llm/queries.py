"""Queries that run each operator with its production settings on a full table in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake.llm import recipe
from scorelake.llm.embedding_dedup import find_near_duplicate_vectors
from scorelake.llm.frames import text_or_empty
from scorelake.llm.html_extraction import train_default_block_tree, extract_main_text
from scorelake.llm.jaccard_join import JaccardJoinConfig, find_near_duplicate_groups
from scorelake.llm.language_id import identify_languages
from scorelake.llm.line_dedup import remove_boilerplate
from scorelake.llm.piece_coding import encode_texts
from scorelake.llm.piece_model import PieceModel
from scorelake.llm.sharding import assign_shards
from scorelake.llm.suffix_dedup import SuffixDedupConfig, remove_duplicate_substrings
from scorelake.sources.tables import read_table


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page and its length in characters."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    extracted = extract_main_text(pages, train_default_block_tree(spark))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def similar_text_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by Jaccard similarity of at least 0.85 on four-word shingles."""
    return find_near_duplicate_groups(
        _read_documents(spark, data_dir), JaccardJoinConfig(4, 0.85)
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token IDs and decoded text."""
    encoded = encode_texts(
        _read_documents(spark, data_dir), PieceModel.load(), decode_as="decoded"
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def training_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per sampled document and epoch, with its domain, language and source."""
    docs = _read_documents(spark, data_dir, "lang", "source")
    enriched = docs.withColumns(
        {"domain": recipe.domain(), "n_tokens": recipe.word_count()}
    )
    mixed = recipe.mix_documents(enriched, F.col("n_tokens"))
    return mixed.select("doc_id", "domain", "lang", "source", "n_tokens", "epoch")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents and return removal stats and a digest."""
    deduped = remove_duplicate_substrings(
        _read_documents(spark, data_dir), SuffixDedupConfig(min_bytes=50)
    )
    n_bytes = F.octet_length(text_or_empty("text")).cast("long")
    return deduped.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag whether it was held out from training."""
    docs = _read_documents(spark, data_dir, "lang")
    predictions = identify_languages(docs, recipe.fit_language_model(docs))
    return predictions.select(
        "doc_id", recipe.is_held_out().alias("held_out"), "lang_pred", "score"
    )


def similar_vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's matches at cosine similarity >= 0.95, its group and a first-in-group flag."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.95
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines shared by ten or more sources from each document."""
    cleaned = remove_boilerplate(_read_documents(spark, data_dir, "source"))
    return cleaned.select("doc_id", "source", "text", "n_lines_removed")


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle documents into 40 shards with equal row counts and return each one's shard and slot."""
    content = text_or_empty("text").cast("binary")
    doc_stats = _read_documents(spark, data_dir).select(
        "doc_id",
        (F.octet_length(content).cast("long") + 16).alias("size"),
        F.crc32(content).alias("text_crc32"),
    )
    return assign_shards(doc_stats, recipe.N_SHARDS, keys=doc_stats.columns).select(
        *doc_stats.columns,
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def _read_documents(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select(
        "doc_id", "text", *extra_cols
    )
