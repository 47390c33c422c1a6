"""Production settings for preparing a training corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorelake.llm.language_id import LanguageModel, train_language_model
from scorelake.llm.mixing import WILDCARD, MixtureConfig, mix_sources
from scorelake.llm.piece_model import PieceModel

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
MIN_LANGUAGE_SCORE = 0.5
# Shared text of about 50 words or more is treated as a reprinted article rather than boilerplate.
ARTICLE_BYTES = 300
N_SHARDS = 40

# Sources in each curated domain. All other sources default to the web domain.
DOMAIN_SOURCES = {
    "news": ("src10", "src11", "src12", "src13"),
    "books": ("src14", "src15", "src16"),
    "science": ("src17", "src18", "src19"),
}
MIXTURE = MixtureConfig(
    weights={
        ("web",): 4,
        ("news",): 2,
        ("books",): 2,
        ("science",): 2,
        (WILDCARD, "en"): 3,
    },
    budget_share=0.8,
    max_epochs=2,
)


def is_held_out() -> Column:
    """Return whether a document is in the 25% holdout set excluded from language ID training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Train the language ID model on labelled documents outside the holdout set."""
    return train_language_model(docs.where(~is_held_out()), PieceModel.load())


def domain() -> Column:
    """Map a document's source to its domain."""
    cases = (
        F.when(F.col("source").isin(*sources), name)
        for name, sources in DOMAIN_SOURCES.items()
    )
    return F.coalesce(*cases, F.lit("web"))


def word_count() -> Column:
    """Count the words in a document's text, as a proxy for its token count before tokenization."""
    return F.zeroifnull(F.regexp_count("text", F.lit(r"\S+"))).cast("long")


def mix_documents(docs: DataFrame, token_count: Column) -> DataFrame:
    """Sample documents by domain, language and source according to ``MIXTURE``."""
    return mix_sources(
        docs, [domain(), F.col("lang"), F.col("source")], token_count, MIXTURE
    )
