"""Test hierarchical budgets against hand-computed values, and sampling against a reference sort."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from scorelake.functions.draws import draw
from scorelake.llm.mixing import WILDCARD, MixtureConfig, allocate_budgets, mix_sources
from tests.llm.corpora import documents, with_conflicting_columns
from tests.support import collect_dicts, collect_tuples

SIZES_BY_SOURCE_AND_LANG = {
    ("web", "en"): 1_000,
    ("web", "de"): 20,
    ("web", None): 1_000,
    ("books", "en"): 100,
    ("books", "de"): 30,
}


def apply_mixture(docs, mixture):
    return mix_sources(
        docs, [F.col("lang"), F.col("source")], F.col("n_chars"), mixture
    )


@pytest.mark.parametrize(
    ("mixture", "expected"),
    [
        # German has too few tokens in both domains. Siblings cover the shortfall, so domain totals hold.
        (MixtureConfig(budget_tokens=240), [50, 20, 50, 90, 30]),
        # Web gets more than half of the budget only once the entire books domain is exhausted.
        (
            MixtureConfig({(WILDCARD, "en"): 3}, budget_tokens=950),
            [600, 20, 200, 100, 30],
        ),
        (
            MixtureConfig({(WILDCARD, "en"): 9, ("web", "en"): 0, ("web",): 3}, 400),
            [0, 20, 280, 90, 10],
        ),
        (
            MixtureConfig({("books",): 0}, budget_share=5, max_epochs=2),
            [2_000, 40, 2_000, 0, 0],
        ),
    ],
)
def test_unused_budget_is_reallocated_to_siblings_before_ancestors(
    spark, mixture, expected
):
    rows = [
        (list(path), n_tokens) for path, n_tokens in SIZES_BY_SOURCE_AND_LANG.items()
    ]
    leaves_df = (
        spark.createDataFrame(rows, "path array<string>, supply long")
        .coalesce(1)
        .cache()
    )
    budgets = collect_dicts(allocate_budgets(leaves_df, 2, mixture))
    budget_by_path = {tuple(row["path"]): row["budget"] for row in budgets}
    assert [budget_by_path[path] for path in SIZES_BY_SOURCE_AND_LANG] == expected


def test_each_leaf_selects_shortest_prefix_that_meets_its_budget(spark):
    rng = Random(5)
    sources = ["hot"] * 900 + ["small"] * 40 + [None] * 60
    rows = [
        (doc_id, None, "en", source, rng.randint(1, 99))
        for doc_id, source in enumerate(sources)
    ]
    docs = documents(spark, rows)
    sort_key_cols = [
        draw("epoch", 8, F.lit(epoch), F.xxhash64("doc_id")) for epoch in range(4)
    ]
    sort_keys = dict(collect_tuples(docs.select("doc_id", F.array(*sort_key_cols))))
    expected = []
    for source in set(sources):
        candidates = [
            (epoch, sort_keys[row[0]][epoch], row) for row in rows for epoch in range(4)
        ]
        remaining_tokens = 5_000
        for epoch, _, (doc_id, _, _, doc_source, n_tokens) in sorted(candidates):
            if doc_source == source and remaining_tokens > 0:
                expected.append((doc_id, epoch))
                remaining_tokens -= n_tokens
    mixed_df = apply_mixture(
        docs, MixtureConfig(budget_tokens=15_000, max_epochs=4, seed=8)
    )
    assert sorted(collect_tuples(mixed_df.select("doc_id", "epoch"))) == sorted(
        expected
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "", None, None, 5),
        *[(2, None, "en", "a", 7)] * 2,
        (None, "x", "en", "a", 10**12),
    ]
    rows += [(3, "x", "en", "a", 0), (4, "x", "en", "b", None), (5, "x", "en", "a", -4)]
    docs = with_conflicting_columns(
        documents(spark, rows), "epoch", "path", "tokens", "n"
    )
    actual = collect_dicts(
        apply_mixture(docs, MixtureConfig(budget_share=9, max_epochs=2))
    )
    expected = [
        (doc_id, epoch, "path") for doc_id in (1, 2, 2, None) for epoch in (0, 1)
    ]
    assert Counter(
        (row["doc_id"], row["epoch"], row["path"]) for row in actual
    ) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert apply_mixture(documents(spark, []), MixtureConfig()).count() == 0


def test_rejects_negative_weights():
    with pytest.raises(ValueError):
        MixtureConfig({("web",): -1})
