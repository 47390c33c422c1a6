"""End-to-end tests for the five pipeline stages, on a synthetic corpus with a case for each."""

from collections import Counter
from random import Random

import corpus_pipeline
from scorelake.llm.frames import materialize
from scorelake.llm.piece_model import PieceModel
from tests.llm.corpora import (
    DOCUMENTS,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_dicts, collect_tuples


def test_each_stage_applies_its_transform_and_preserves_other_data(spark):
    rng = Random(11)
    boilerplate = "there in the hereon"
    languages = ["en", "en", "de", "fr"] * 40
    clean_texts = {
        i: generate_text(rng, 120, language) for i, language in enumerate(languages)
    }
    rows = [
        (i, f"{clean_texts[i]}\n{boilerplate}", languages[i], f"src{i % 19}")
        for i in clean_texts
    ]
    rows += [
        (200, None),
        (201, "12 34"),
        (202, boilerplate, "en", "src1"),
        (203, f"{clean_texts[2]} ung"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*rows, rows[0]]), "score", "epoch", "ids"
    )
    outputs = []
    for name, stage in corpus_pipeline.STAGES:
        assert not outputs or docs_df.columns == DOCUMENTS.names
        docs_df = materialize(stage(spark, docs_df, ""), name)
        outputs.append(sorted(collect_dicts(docs_df), key=lambda row: row["doc_id"]))
    identified, stripped, deduplicated, mixed, encoded = outputs

    expected_languages = {**dict(enumerate(languages)), 202: "en", 203: "de"}
    assert {row["doc_id"]: row["lang"] for row in identified} == expected_languages
    assert {row["doc_id"]: row["text"] for row in stripped} == {
        **clean_texts,
        203: f"{clean_texts[2]} ung",
    }
    assert all(row["n_chars"] == len(row["text"]) for row in stripped)
    assert [row["doc_id"] for row in deduplicated] == list(clean_texts)
    sample_counts = Counter(row["doc_id"] for row in mixed)
    assert set(sample_counts) < set(clean_texts) and set(sample_counts.values()) == {
        1,
        2,
    }
    decoded = PieceModel.load().processor().decode([row["ids"] for row in encoded])
    assert decoded == [row["text"] for row in mixed] == [row["text"] for row in encoded]


def test_keeps_one_copy_of_article_duplicated_across_sources(spark):
    rng = Random(12)
    boilerplate = "there in the hereon"
    article = generate_text(rng, 120)
    unique_texts = {i: generate_text(rng, 120) for i in range(12)}
    texts = unique_texts | {100 + i: article for i in unique_texts}
    rows = [
        (doc_id, f"{text}\n{boilerplate}", "en", f"src{doc_id % 100}")
        for doc_id, text in texts.items()
    ]
    stripped_df = corpus_pipeline.strip_boilerplate(spark, documents(spark, rows), "")
    deduplicated_df = corpus_pipeline.keep_one_of_each_group(
        spark, materialize(stripped_df, "stripped"), ""
    )
    assert sorted(collect_tuples(deduplicated_df.select("doc_id", "text"))) == [
        *unique_texts.items(),
        (100, article),
    ]


def test_every_stage_handles_edge_case_rows(spark):
    docs_df = documents(spark, [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (4, "x")])
    output_dfs = [
        stage(spark, docs_df, "").select("doc_id")
        for _, stage in corpus_pipeline.STAGES
    ]
    identified, stripped, deduplicated, mixed, encoded = (
        Counter(collect_tuples(df)) for df in output_dfs
    )
    input_ids = Counter(collect_tuples(docs_df.select("doc_id")))
    assert input_ids - identified == Counter([(0,), (1,), (2,), (3,), (5,)])
    assert stripped == encoded == input_ids and input_ids - deduplicated == Counter(
        [(4,)]
    )
    assert mixed and not mixed.keys() & {(0,), (1,), (2,), (3,)}


def test_pipeline_handles_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.columns == ["doc_id", "lang", "source", "ids", "text", "n_tokens"]
    assert result_df.count() == 0
