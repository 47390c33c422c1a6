"""Test the forward algorithm against brute force, and language identification on held-out texts."""

import math
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from scorelake.llm.language_id import identify_languages, train_language_model
from scorelake.llm.lattice import MAX_SEGMENT_BYTES, Lattice, Vocabulary
from scorelake.llm.piece_model import PieceModel
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_dicts, collect_tuples

VOCABULARY = Vocabulary(
    [" a", " ab", "ab", "ba", "aba", "bab", "aa", "abab", "é", "aé", "b a"]
)
WORDS = [" a", " ababab", "b", "", " aaaaab", " baébab", "ab", "abxab"]


def enumerate_segmentations(word):
    """Yield every segmentation of the word's bytes as a list of vocabulary piece IDs."""
    if not word:
        yield []
    for piece_id, piece in enumerate(VOCABULARY.pieces):
        if word.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(word[len(piece) :])
            )


def generate_labelled_rows(seed, count, n_words):
    rng = Random(seed)
    languages = rng.choices(list(SYLLABLES), [6, 2, 1], k=count)
    return [
        (doc_id, generate_text(rng, n_words, lang), lang)
        for doc_id, lang in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *generate_labelled_rows(1, 300, 40),
        (None, "no label", None),
        (1, None, "xx"),
        (2, "42", "xx"),
    ]
    return train_language_model(
        documents(spark, rows), PieceModel.load(), texts_per_language=50
    )


def test_likelihoods_and_counts_sum_over_all_segmentations():
    log_probs = -5 * np.random.default_rng(0).random((len(VOCABULARY), 2))
    lattice = Lattice(VOCABULARY, pa.array(WORDS))
    frequencies = np.arange(1, len(WORDS) + 1)
    counts = np.zeros(len(VOCABULARY))
    for word, frequency, actual in zip(
        WORDS, frequencies, lattice.log_likelihoods(log_probs)
    ):
        segmentations = list(enumerate_segmentations(word.encode()))
        weights = np.array(
            [np.exp(log_probs[piece_ids].sum(axis=0)) for piece_ids in segmentations]
        )
        assert actual == pytest.approx(np.log(weights.sum(axis=0)))
        for piece_ids, weight in zip(segmentations, weights[:, 0]):
            np.add.at(counts, piece_ids, frequency * weight / weights[:, 0].sum())
    assert lattice.expected_counts(log_probs[:, 0], frequencies) == pytest.approx(
        counts
    )


def test_long_words_are_not_truncated():
    length = 5 * MAX_SEGMENT_BYTES + 3
    lattice = Lattice(VOCABULARY, pa.array(["x" * length]))
    assert (
        lattice.log_likelihoods(np.full((len(VOCABULARY), 1), -2.0))[0, 0]
        == -2 * length
    )


def test_identifies_language_of_short_held_out_texts(spark, model):
    assert model.languages == ["de", "en", "fr"]
    assert np.exp(model.log_probs).sum(axis=0) == pytest.approx(1)
    predictions = collect_dicts(
        identify_languages(documents(spark, generate_labelled_rows(2, 400, 3)), model)
    )
    assert sum(row["lang_pred"] == row["lang"] for row in predictions) >= 396


def test_prediction_uses_full_text(spark, model):
    rng = Random(3)
    text = f"{generate_text(rng, 10_000)} {generate_text(rng, 40_000, 'de').upper()}"
    predictions_df = identify_languages(documents(spark, [(1, text, "en")]), model)
    assert collect_tuples(predictions_df.select("lang_pred")) == [("de",)]


def test_score_separates_monolingual_mixed_and_unknown_language_texts(model):
    rng = Random(4)
    german = generate_text(rng, 200, "de")
    french = generate_text(rng, 200, "fr")
    _, scores = model.predict(
        pa.array([german, f"{german} {french}", "совсем другой язык " * 3])
    )
    assert scores[0] > 0.98 and 0.35 < scores[1] < 0.65 and scores[2] < 0.1


def test_handles_edge_case_rows(spark, model):
    docs = documents(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2])
    predictions = collect_dicts(
        identify_languages(with_conflicting_columns(docs, "score", "_verdict"), model)
    )
    assert len(predictions) == 2 * len(EDGE_CASE_TEXTS)
    for row in predictions:
        assert row["_verdict"] == "_verdict"
        if any(map(str.isalpha, row["text"] or "")):
            assert row["lang_pred"] in model.languages and 0 < row["score"] <= 1
        else:
            assert (row["lang_pred"], row["score"]) == ("und", 0)
    assert identify_languages(documents(spark, []), model).collect() == []


def test_ties_resolve_to_first_language(spark):
    docs = documents(spark, [(1, "same", "b"), (2, "same", "a")])
    tied_model = train_language_model(docs, PieceModel.load(), iterations=1)
    for row in collect_dicts(identify_languages(docs, tied_model)):
        assert row["lang_pred"] == "a" and math.isclose(row["score"], 0.5)


def test_duplicates_change_priors_but_not_piece_probabilities(spark):
    rows = [*generate_labelled_rows(5, 30, 40), (30, "solo un texto pequeño", "es")]
    baseline, with_duplicates = (
        train_language_model(
            documents(spark, training_rows), PieceModel.load(), texts_per_language=2
        )
        for training_rows in (rows, rows + rows[-1:] * 2_969)
    )
    assert np.isfinite(with_duplicates.log_probs).all() and np.allclose(
        with_duplicates.log_probs, baseline.log_probs
    )
    assert math.exp(
        with_duplicates.log_priors[with_duplicates.languages.index("es")]
    ) == pytest.approx(0.99)


def test_model_trained_without_labels_predicts_undetermined(spark):
    docs = documents(spark, [(1, "some words")])
    predictions_df = identify_languages(
        docs, train_language_model(docs, PieceModel.load())
    )
    assert collect_tuples(predictions_df.select("lang_pred", "score")) == [("und", 0.0)]
