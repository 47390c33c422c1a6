"""Test tokenization of deduplicated chunks against SentencePiece's encoding of full texts."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from scorelake.errors import MissingInputError, ScorelakeError
from scorelake.llm import piece_coding
from scorelake.llm.piece_coding import decode_ids, encode_texts
from scorelake.llm.piece_model import WHITESPACE_MARKER, PieceModel
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_dicts, collect_tuples


@pytest.fixture(scope="module")
def model():
    return PieceModel.load()


@pytest.mark.parametrize("n_tasks", [piece_coding.MAX_TASKS, 2])
def test_token_ids_match_sentencepiece_across_blocks_and_buckets(
    spark, model, monkeypatch, n_tasks
):
    monkeypatch.setattr(piece_coding, "MAX_TASKS", n_tasks)
    rng = Random(1)
    fragments = [
        " ",
        " ",
        " " * 17,
        WHITESPACE_MARKER,
        "\n",
        "\r",
        "the",
        "ing",
        "é",
        ";",
        "{",
        "7",
        "語",
        "😀",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 30_000),
        *[generate_text(rng, 40, "fr")] * 200,
    ]
    texts += [
        "".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(1_500)
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, "same id"), (3, "same id")]
    docs = with_conflicting_columns(
        documents(spark, rows), "IDS", "block", "column_0", "a.b"
    )
    encoded_df = encode_texts(docs, model, block_bytes=30_000)
    actual = collect_dicts(
        encoded_df.withColumn("decoded", decode_ids(F.col("ids"), model))
    )
    processor = model.processor()
    assert Counter(
        (row["doc_id"], tuple(row["ids"]), row["decoded"]) for row in actual
    ) == Counter(
        (
            doc_id,
            tuple(processor.encode(text or "", add_eos=True)),
            (text or "").replace(WHITESPACE_MARKER, " "),
        )
        for doc_id, text in rows
    )
    assert all(
        row[name] == name for row in actual for name in ("block", "column_0", "a.b")
    )


def test_encodes_blank_texts_and_empty_tables(spark, model):
    blank_df = documents(spark, [(1, None), (2, "")]).select("text")
    assert collect_tuples(encode_texts(blank_df, model)) == [([2],), ([2],)]
    assert collect_tuples(encode_texts(blank_df, model, add_end=False)) == [
        ([],),
        ([],),
    ]
    assert encode_texts(documents(spark, []), model).count() == 0


def test_decodes_null_and_empty_ids(spark, model):
    ids_df = spark.createDataFrame(
        [(None,), ([],), ([None, 2],)], "ids array<int>"
    ).coalesce(1)
    assert collect_tuples(ids_df.select(decode_ids(F.col("ids"), model))) == [
        (None,),
        ("",),
        ("",),
    ]


def test_rejects_incompatible_or_missing_models(spark, model, tmp_path):
    # Replace a real piece with an invalid one that spans a whitespace marker.
    valid_piece = f"{WHITESPACE_MARKER}information"
    invalid_piece = f"inform{WHITESPACE_MARKER}ation"
    invalid_model_bytes = model.content.replace(
        valid_piece.encode(), invalid_piece.encode()
    )
    with pytest.raises(ScorelakeError, match="crosses"):
        encode_texts(documents(spark, []), PieceModel(invalid_model_bytes))
    with pytest.raises(MissingInputError):
        PieceModel.load(str(tmp_path / "absent.model"))
