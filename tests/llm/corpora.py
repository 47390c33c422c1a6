"""Helpers for building small synthetic test corpora."""

from random import Random

import pyarrow as pa

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = {
    "en": "th er on an re he in ed nd ing wh ly".split(),
    "de": "sch ung keit ge ver ei ü ä tz ch lich pf".split(),
    "fr": "é è eau ou oi ment elle aux que ç ier ê".split(),
}
# Synthetic texts that deliberately exercise edge cases.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t \r\n",
    "x",
    "12 + 30 = 42",
    "  two  spaces   and more    ",
    "tab\tnew\nline\r\nnul\x00end",
    "▁marker▁▁ inside ▁",
    "<s> </s> <unk> <0x0A>",
    "日本語の文章には空白がない 😀 ﬁ İ ß    �",
    "a" * 3_000,
    "ab " * 2_000,
]


def words(rng: Random, n_words: int, language: str = "en") -> list[str]:
    syllables = SYLLABLES[language]
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def generate_text(rng: Random, n_words: int, language: str = "en") -> str:
    return " ".join(words(rng, n_words, language))


def apply_random_edits(rng: Random, text: str, n_edits: int) -> str:
    """Return the text with words randomly replaced, inserted or deleted."""
    tokens = text.split(" ")
    for _ in range(n_edits):
        position = rng.randrange(len(tokens) + 1)
        tokens[position : position + rng.randint(0, 1)] = words(rng, rng.randint(0, 1))
    return " ".join(tokens)


def documents(spark, rows, n_partitions=3):
    """Create a documents DataFrame from tuples, filling omitted trailing columns with nulls."""
    records = [dict(zip(DOCUMENTS.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, DOCUMENTS)).repartition(
        n_partitions
    )


def with_conflicting_columns(df, *names):
    """Add a string column for each name, with that name as its literal value."""
    return df.selectExpr("*", *(f"'{name}' AS `{name}`" for name in names))
