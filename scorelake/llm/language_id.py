"""Language identification with unigram models that marginalize over all segmentations.

Each language is a probability distribution over one fixed subword vocabulary, trained by
expectation maximization (EM). A text's likelihood is the sum over all its segmentations. Pieces
never cross word boundaries, so the forward algorithm runs once per distinct word in a batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorelake.functions.draws import seeded_uniform
from scorelake.llm import arrays
from scorelake.llm.frames import MEGABYTE, BoundedBroadcast, unique_column_name
from scorelake.llm.lattice import Lattice, Vocabulary
from scorelake.llm.piece_model import PieceModel
from scorelake.operators.columns import column, with_columns_no_pushdown
from scorelake.operators.ranking import get_top_n_per_group
from scorelake.runtime import collect_at_most, materialize, task_count

UNDETERMINED = "und"
MAX_LANGUAGES = 500
TEXTS_PER_LANGUAGE = 2_000
# Smoothing weights for the distribution pooled over all languages and for the uniform one.
POOLED_SHARE, UNIFORM_SHARE = 0.02, 0.001
_SLICE_BYTES = 6 * MEGABYTE
_LATTICE_CELLS = 600_000
# Extra texts to draw on top of twice the sample size, so that no sample falls short.
_OVERSAMPLE_TEXTS = 100


@dataclass(frozen=True)
class LanguageModel:
    """A log prior and a column of piece log-probabilities for each language."""

    vocabulary: Vocabulary
    languages: list[str]
    log_priors: np.ndarray
    log_probs: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each text's most probable language and a confidence score.

        The posterior is close to 1 even for a text that is half in another language, so the score
        is a weighted vote share instead. Each word votes for its most likely model, weighted by the
        log-likelihood margin over the runner-up. A uniform model represents unknown languages, and
        one pseudo-count is split evenly among the known ones.
        """
        words, word_ids, offsets = _tokenize_words(texts)
        uniform_log_probs = np.full(len(self.vocabulary), -np.log(len(self.vocabulary)))
        log_probs = np.column_stack([self.log_probs, uniform_log_probs])
        word_scores = np.empty((log_probs.shape[1], len(words)))
        for chunk in arrays.slice_by_size(
            arrays.byte_lengths(words), _LATTICE_CELLS // len(word_scores)
        ):
            word_scores[:, chunk] = (
                Lattice(self.vocabulary, words[chunk]).log_likelihoods(log_probs).T
            )
        text_scores = [
            arrays.row_sums(scores[word_ids], offsets) for scores in word_scores[:-1]
        ]
        language_ids = (np.column_stack(text_scores) + self.log_priors).argmax(axis=1)
        margins = np.ptp(np.sort(word_scores, axis=0)[-2:], axis=0)[word_ids]
        matches_prediction = word_scores.argmax(axis=0)[word_ids] == np.repeat(
            language_ids, np.diff(offsets)
        )
        votes = arrays.row_sums(margins * matches_prediction, offsets) + 1 / len(
            self.languages
        )
        return language_ids, votes / (arrays.row_sums(margins, offsets) + 1)


def has_letter(text: Column) -> Column:
    """Return whether the text contains a letter in any script, or false if it is null."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def train_language_model(
    labelled_docs: DataFrame,
    piece_model: PieceModel,
    text: str = "text",
    label: str = "lang",
    texts_per_language: int = TEXTS_PER_LANGUAGE,
    iterations: int = 3,
) -> LanguageModel:
    """Train on a deterministic sample of at most ``texts_per_language`` distinct texts per label.

    Duplicates do not affect the sample, but priors count all labelled rows. Rows with a null label
    or no letters are ignored. If no rows remain, the model has no languages.
    """
    spark = labelled_docs.sparkSession
    vocabulary = Vocabulary(piece_model.text_pieces())
    examples = labelled_docs.where(
        column(label).isNotNull() & has_letter(column(text))
    ).select(column(label).cast("string").alias("label"), column(text).alias("text"))
    examples = examples.withColumn(
        "ticket", seeded_uniform("language-sample", 0, "text")
    )
    text_counts = examples.groupBy("label", "ticket").count()
    label_counts = text_counts.groupBy("label").agg(F.sum("count"), F.count("*"))
    label_stats = sorted(collect_at_most(label_counts, MAX_LANGUAGES, "languages"))
    languages, n_rows, n_distinct = ([row[i] for row in label_stats] for i in range(3))
    log_priors = np.log(np.array(n_rows) / sum(n_rows))
    log_probs = np.full((len(vocabulary), len(languages)), -np.log(len(vocabulary)))
    if languages:
        n_texts = sum(min(count, texts_per_language) for count in n_distinct)
        n_tasks = task_count(spark, n_texts, 200, 2_000)
        word_counts = (
            _sample(examples, n_distinct, languages, texts_per_language)
            .repartition(n_tasks)
            .mapInArrow(_count_words, "language int, word string, n long")
            .groupBy("language", "word")
            .agg(F.sum("n").alias("n"))
        )
        word_counts = materialize(word_counts.repartition(n_tasks))
        for _ in range(iterations):
            model = LanguageModel(vocabulary, languages, log_priors, log_probs)
            log_probs = _smoothed_log_probs(_expected_counts(word_counts, model))
    return LanguageModel(vocabulary, languages, log_priors, log_probs)


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the whole text, and a ``score`` from 0 to 1.

    The score is low for mixed-language texts and unknown scripts. Null texts and texts without
    letters get ``und`` with score 0, as do all texts if the model has no languages. Ties are broken
    alphabetically. Case and the type of whitespace are ignored. All rows are preserved, including
    duplicates, and empty input gives empty output. Other columns do not affect the result, and
    existing ``lang_pred`` or ``score`` columns are overwritten.
    """
    if not model.languages:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    broadcast_model = BoundedBroadcast(docs.sparkSession, model)
    slice_bytes = _SLICE_BYTES // -(-len(model.languages) // 16)

    @F.arrow_udf("lang_pred string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        local_model = broadcast_model.load()
        sizes = arrays.byte_lengths(texts)
        language_ids = np.zeros(len(texts), int)
        scores = np.zeros(len(texts))
        for chunk in arrays.slice_by_size(sizes, slice_bytes):
            language_ids[chunk], scores[chunk] = local_model.predict(texts[chunk])
            arrays.release_memory()
        language_ids[sizes == 0], scores[sizes == 0] = len(local_model.languages), 0
        labels = pa.array([*local_model.languages, UNDETERMINED]).take(language_ids)
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores)], ["lang_pred", "score"]
        )

    clean_text = F.when(
        has_letter(column(text)), F.make_valid_utf8(column(text))
    ).otherwise("")
    temp_col = unique_column_name(docs, "verdict")
    outputs = {field: F.col(temp_col)[field] for field in ("lang_pred", "score")}
    return (
        with_columns_no_pushdown(docs, **{temp_col: identify(clean_text)})
        .withColumns(outputs)
        .drop(temp_col)
    )


def _tokenize_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct words, space-prefixed, and the texts as a ragged array of word ids."""
    word_lists = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(pc.utf8_lower(texts)))
    encoded = word_lists.flatten().dictionary_encode()
    prefixed_words = pc.utf8_replace_slice(encoded.dictionary, 0, 0, " ")
    return prefixed_words, encoded.indices.to_numpy(), word_lists.offsets.to_numpy()


def _sample(
    examples: DataFrame, n_distinct: list[int], languages: list[str], limit: int
) -> DataFrame:
    """Sample the ``limit`` distinct texts with the lowest ``ticket`` for each language index."""
    language_id = (F.array_position(F.lit(languages), F.col("label")) - 1).cast("int")
    oversampled = examples.where(
        F.col("ticket") * F.lit(n_distinct)[language_id] < 2 * limit + _OVERSAMPLE_TEXTS
    )
    deduplicated = oversampled.select(
        language_id.alias("language"), "ticket", "text"
    ).distinct()
    sampled = get_top_n_per_group(deduplicated, ["language"], [F.col("ticket")], limit)
    return sampled.select("language", F.make_valid_utf8("text").alias("text"))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language_id, rows in _split_by_language(batch):
            words, word_ids, _ = _tokenize_words(rows["text"])
            columns = [
                np.full(len(words), language_id, np.int32),
                words,
                np.bincount(word_ids),
            ]
            yield pa.record_batch(columns, names=["language", "word", "n"])
    arrays.release_memory()


def _expected_counts(word_counts: DataFrame, model: LanguageModel) -> np.ndarray:
    """Compute the expected count of each piece per language (the E-step)."""
    broadcast_model = BoundedBroadcast(word_counts.sparkSession, model)

    def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_model = broadcast_model.load()
        partial_counts = np.zeros(local_model.log_probs.shape)
        for batch in batches:
            for language_id, rows in _split_by_language(batch):
                log_probs = np.ascontiguousarray(local_model.log_probs[:, language_id])
                lattice = Lattice(local_model.vocabulary, rows["word"])
                partial_counts[:, language_id] += lattice.expected_counts(
                    log_probs, rows["n"].to_numpy()
                )
        nonzero_idx = np.flatnonzero(partial_counts)
        yield pa.record_batch(
            {"cell": nonzero_idx, "uses": partial_counts.ravel()[nonzero_idx]}
        )

    totals = (
        word_counts.mapInArrow(count_pieces, "cell long, uses double")
        .groupBy("cell")
        .sum("uses")
        .toArrow()
    )
    broadcast_model.destroy()
    counts = np.zeros(model.log_probs.shape)
    counts.ravel()[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts


def _smoothed_log_probs(counts: np.ndarray) -> np.ndarray:
    """Return log-probabilities smoothed equally across languages, so unseen pieces favour none."""
    mle_probs = counts / counts.sum(axis=0)
    smoothing = POOLED_SHARE * mle_probs.mean(
        axis=1, keepdims=True
    ) + UNIFORM_SHARE / len(counts)
    return np.log((1 - POOLED_SHARE - UNIFORM_SHARE) * mle_probs + smoothing)


def _split_by_language(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    for language_id in batch["language"].unique():
        yield language_id.as_py(), batch.filter(
            pc.equal(batch["language"], language_id)
        )
