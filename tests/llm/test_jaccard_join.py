"""Tests for the Jaccard similarity join, checked against brute-force pairwise comparison."""

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from scorelake.llm import arrays
from scorelake.llm.jaccard_join import (
    JaccardJoinConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from scorelake.llm.prefix_signatures import prefix_signatures
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_components import expected_component_ids
from tests.support import collect_dicts, collect_tuples


def shingles(text, shingle_size):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - shingle_size + 1, bool(words)))
    return {tuple(words[start : start + shingle_size]) for start in starts}


def are_similar(left, right, threshold):
    overlap = len(left & right)
    return (
        overlap > 0 and Fraction(overlap, len(left) + len(right) - overlap) >= threshold
    )


def expected_groups(rows, config):
    shingle_sets = [(row[0], shingles(row[1], config.shingle_words)) for row in rows]
    sets_with_id = [item for item in shingle_sets if item[0] is not None]
    threshold = config.fraction
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(sets_with_id, 2)
        if are_similar(x, y, threshold)
    ]
    component_ids = expected_component_ids(
        {doc_id for doc_id, _ in sets_with_id}, edges
    )
    return Counter(
        (doc_id, len(members), component_ids.get(doc_id))
        for doc_id, members in shingle_sets
    )


@pytest.mark.parametrize(
    "threshold", [Fraction(percent, 100) for percent in (30, 80, 85, 100)]
)
def test_similar_sets_share_a_signature_with_sufficient_overlap_bound(threshold):
    rng = Random(2)
    hashes = arrays.mix64(np.arange(1, 200, dtype=np.uint64))
    for _ in range(60):
        size, keep_prob = rng.choice([2, 5, 9, 18, 35, 70, 140]), rng.choice(
            [0.6, 0.9, 0.97]
        )
        arities = np.sort(
            rng.choices(rng.choice([[1, 2, 3], [2, 3], [2], [3]]), k=size)
        )
        token_sets = [
            [i for i in range(size) if rng.random() < keep_prob] or [0]
            for _ in range(12)
        ]
        columns = {
            "doc_id": range(len(token_sets)),
            "size": [len(members) for members in token_sets],
            "tokens": [hashes[members].tobytes() for members in token_sets],
            "arities": [
                arities[members].astype(np.uint8).tobytes() for members in token_sets
            ],
        }
        overlap_bounds = defaultdict(dict)
        for row in prefix_signatures(pa.record_batch(columns), threshold).to_pylist():
            overlap_bounds[row["doc_id"]][row["signature"]] = row["reach"]
        for (a, left), (b, right) in combinations(enumerate(map(set, token_sets)), 2):
            if are_similar(left, right, threshold):
                shared = overlap_bounds[a].keys() & overlap_bounds[b].keys()
                assert max(
                    min(overlap_bounds[a][s], overlap_bounds[b][s]) for s in shared
                ) >= len(left & right)


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoinConfig(4, 0.85),
        JaccardJoinConfig(
            5, 0.8, class_limits=(2, 12), block_bytes=20_000, slice_tokens=700
        ),
    ],
)
def test_groups_match_brute_force(spark, join):
    rng = Random(4)
    shared_passage = generate_text(rng, 60)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "One Two", "one\ttwo", "É", "é"]
    for n_words in (3, 8, 20, 40, 66, 130, 260, 5_000):
        variants = [f"{generate_text(rng, n_words)} {rng.choice([shared_passage, ''])}"]
        for _ in range(40 if n_words < 1_000 else 3):
            variants.append(
                apply_random_edits(
                    rng, rng.choice(variants), rng.randint(0, 2 + n_words // 30)
                )
            )
        texts += variants
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    rows += [rows[30], (None, texts[40]), (rows[50][0], texts[200])]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "size", "block", "component_id"
    )
    assert Counter(
        collect_tuples(find_near_duplicate_groups(docs_df, join))
    ) == expected_groups(rows, join)


def test_link_counts_match_brute_force(spark):
    rng = Random(6)
    config = JaccardJoinConfig(slice_tokens=700)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    for n_words in (10, 60, 200):
        variants = [generate_text(rng, n_words)]
        for _ in range(40):
            variants.append(
                apply_random_edits(rng, rng.choice(variants), rng.randint(0, 2))
            )
        texts += variants
    rows = [*enumerate(texts), (70, texts[70]), (None, texts[80]), (90, texts[120])]
    shingle_sets = [
        shingles(None if doc_id is None else text, 5) for doc_id, text in rows
    ]
    degrees = [
        sum(are_similar(x, y, config.fraction) for y in shingle_sets) - bool(x)
        for x in shingle_sets
    ]
    actual = collect_tuples(
        find_near_duplicate_groups(documents(spark, rows), config, count_links=True)
    )
    assert Counter(row[:3] for row in actual) == expected_groups(rows, config)
    assert Counter((row[0], row[3]) for row in actual) == Counter(
        (row[0], degree) for row, degree in zip(rows, degrees)
    )


def test_keeps_one_row_per_group_with_inclusive_threshold(spark):
    def make_text(prefix, n_words):
        return " ".join(f"{prefix}{i}" for i in range(n_words))

    expected = [
        (1, make_text("a", 100)),
        (3, make_text("b", 100)),
        (4, make_text("b", 79)),
        (5, None),
        (6, None),
    ]
    expected += [(None, make_text("a", 100)), (7, "twice")]
    rows = [*expected, (2, make_text("a", 80)), (7, "twice"), (7, "two versions")]
    docs_df = with_conflicting_columns(documents(spark, rows), "_work", "component_id")
    result_df = drop_near_duplicates(docs_df, JaccardJoinConfig(1, 0.8))
    assert result_df.columns == docs_df.columns
    assert Counter(
        (row["doc_id"], row["text"]) for row in collect_dicts(result_df)
    ) == Counter(expected)


@pytest.mark.parametrize("step", [1, -1])
def test_tie_breaking_is_independent_of_row_order(spark, step):
    expected = (1, "some words", "a", {"k": 1})
    tied_rows = [
        (1, "some words", *rest) for rest in (("b", {}), (None, {}), ("a", {"k": 2}))
    ]
    rows = [(1, None, "a", {}), tied_rows[0], expected, *tied_rows[1:]][::step]
    schema = "doc_id long, text string, `web.site` string, tags map<string, int>"
    assert drop_near_duplicates(
        spark.createDataFrame(rows, schema).coalesce(1)
    ).collect() == [expected]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(documents(spark, [])).count() == 0
