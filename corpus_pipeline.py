"""Five-stage pipeline that turns raw documents into a tokenized training mixture.

Each stage takes the Spark session, the previous stage's output and the table directory.
All but the last return the columns of ``documents`` and drop any others. Every stage accepts
an empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake.llm import recipe
from scorelake.llm.frames import materialize
from scorelake.llm.jaccard_join import JaccardJoinConfig, drop_near_duplicates
from scorelake.llm.language_id import has_letter, identify_languages
from scorelake.llm.line_dedup import remove_boilerplate
from scorelake.llm.piece_coding import encode_texts
from scorelake.llm.piece_model import PieceModel
from scorelake.llm.recipe import DOCUMENT_COLUMNS
from scorelake.sources.tables import read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Set ``lang`` to the predicted language and drop documents without a confident prediction.

    Null texts and texts without letters are always dropped. If there are no labelled documents
    to train on, language identification is skipped and the remaining documents are unchanged.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    model = recipe.fit_language_model(docs)
    if not model.languages:
        return docs.where(has_letter(F.col("text")))
    accepted = identify_languages(docs, model).where(
        F.col("score") >= recipe.MIN_LANGUAGE_SCORE
    )
    return accepted.withColumn("lang", F.col("lang_pred")).select(*DOCUMENT_COLUMNS)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines repeated across many sources and drop documents left blank as a result.

    Articles syndicated across many sources are preserved here and deduplicated in the next stage.
    """
    cleaned = remove_boilerplate(
        docs.select(*DOCUMENT_COLUMNS), article_bytes=recipe.ARTICLE_BYTES
    )
    filtered = cleaned.where(
        (F.col("n_lines_removed") == 0) | F.col("text").rlike(r"\S")
    )
    return filtered.withColumn("n_chars", F.length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (Jaccard threshold 0.8 on 5-word shingles), keeping the smallest id."""
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), JaccardJoinConfig(5, 0.8)
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample the training mixture, with one row per document for each epoch that uses it."""
    mixed = recipe.mix_documents(docs.select(*DOCUMENT_COLUMNS), recipe.word_count())
    return mixed.select(*DOCUMENT_COLUMNS)


def encode_and_decode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning EOS-terminated ``ids``, decoded ``text`` and ``n_tokens``."""
    docs = docs.select("doc_id", "text", "lang", "source")
    encoded = encode_texts(docs, PieceModel.load(), decode_as="text")
    return encoded.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", keep_one_of_each_group),
    ("mixing", mix_to_target_weights),
    ("encoding", encode_and_decode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
