"""Test boilerplate removal based on the number of distinct sites that contain each line."""

from collections import Counter

from scorelake.llm.line_dedup import find_boilerplate, remove_boilerplate
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import collect_dicts, collect_tuples


def test_removes_lines_by_distinct_site_count(spark):
    cases = [
        (1, "a", "menu\nfirst\n\npair\nmenu", "first\n\npair", 2),
        (2, "b", "  menu\r\nsecond\r\n\npair\n", "second\r\n\npair\n", 1),
        (3, "c", "menu", "", 1),
        (3, "c", "menu", "", 1),
        (3, "c", "third\n\nmenu", "third\n", 1),
        (None, "a", "own\nMenu\npair", "own\nMenu\npair", 0),
        (None, None, "pair\nmenu\nown", "pair\nown", 1),
        (4, "a", "own\nown\nown", "own\nown\nown", 0),
        (5, "a", "menu\nlong\n" * 20_000, "long\n" * 20_000, 20_000),
        *((10 + i, "d", text, text, 0) for i, text in enumerate(EDGE_CASE_TEXTS)),
    ]
    docs = documents(
        spark, [(doc_id, text, None, site) for doc_id, site, text, _, _ in cases]
    )
    docs = with_conflicting_columns(
        docs, "n_lines_removed", "line", "site", "places", "_finding"
    )
    cleaned = collect_dicts(remove_boilerplate(docs, min_sites=3))
    actual = Counter(
        (row["doc_id"], row["text"], row["n_lines_removed"]) for row in cleaned
    )
    assert actual == Counter((doc_id, text, n) for doc_id, _, _, text, n in cases)
    assert {(row["site"], row["_finding"]) for row in cleaned} == {("site", "_finding")}


def test_syndicated_article_drops_only_lines_shared_with_other_texts(spark):
    article = "a" * 30 + "\n" + "b" * 30
    quote = "q" * 50
    cases = [
        (None, None, f"{article}\nmenu", article),
        *((9, "d", t, t) for t in EDGE_CASE_TEXTS),
    ]
    for site in "abc":
        cases += [
            (1, site, f"menu\n{article}\nby {site}", f"{article}\nby {site}"),
            (2, site, article, article),
            (3, site, "a short notice", ""),
            *[(4, site, f"menu\n{site * 70}\n{quote}", site * 70)] * 3,
        ]
    docs = documents(
        spark, [(doc_id, text, None, site) for doc_id, site, text, _ in cases]
    )
    docs = with_conflicting_columns(docs, "text_bytes", "n_bytes", "shared")
    cleaned_df = remove_boilerplate(docs, min_sites=3, article_bytes=40).select(
        "doc_id", "text"
    )
    assert Counter(collect_tuples(cleaned_df)) == Counter(
        (doc_id, text) for doc_id, _, _, text in cases
    )


def test_site_threshold_is_exact_despite_sketch_error(spark):
    site_counts_df = (
        spark.range(290, 310).union(spark.range(50, 1_000, 100)).toDF("line_hash")
    )
    site_expr = "explode(sequence(1000 * line_hash, 1001 * line_hash - 1)) AS site"
    lines_df = site_counts_df.selectExpr("line_hash", site_expr)
    actual = collect_tuples(
        find_boilerplate(lines_df.union(lines_df).repartition(4), 300, sketch_bits=8)
    )
    assert sorted(actual) == sorted(
        row for row in collect_tuples(site_counts_df) if row[0] >= 300
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_boilerplate(documents(spark, [])).count() == 0
