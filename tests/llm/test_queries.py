"""Test each query on the stored tables against an independently computed result."""

import hashlib
import html
import re
import zlib
from collections import Counter

import pytest

from scorelake.llm import queries, recipe
from scorelake.llm.jaccard_join import JaccardJoinConfig
from scorelake.llm.line_dedup import REMOVE_BOILERPLATE_SQL
from scorelake.llm.piece_model import PieceModel
from tests.llm.test_jaccard_join import expected_groups
from tests.llm.test_suffix_dedup import expected_span_removals
from tests.support import (
    assert_matches_sql,
    collect_dicts,
    stored_records,
    collect_tuples,
)


@pytest.fixture(scope="module")
def rows(medium_dir):
    return sorted(
        tuple(row.values()) for row in stored_records(medium_dir, "documents")
    )


def sha256(content):
    return hashlib.sha256(
        content if isinstance(content, bytes) else content.encode()
    ).hexdigest()


def test_page_texts(spark, medium_dir):
    expected = []
    for page in stored_records(medium_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split()) for part in re.split("<.*?>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert sorted(collect_tuples(queries.page_texts(spark, medium_dir))) == sorted(
        expected
    )


def test_similar_text_groups(spark, medium_dir, rows):
    actual = collect_tuples(queries.similar_text_groups(spark, medium_dir))
    assert Counter(actual) == expected_groups(rows, JaccardJoinConfig(4, 0.85))


def test_token_digests(spark, medium_dir, rows):
    processor = PieceModel.load().processor()
    encoded = ((row[0], processor.encode(row[1], add_eos=True)) for row in rows)
    assert sorted(collect_tuples(queries.token_digests(spark, medium_dir))) == [
        (
            doc_id,
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(processor.decode(ids)),
        )
        for doc_id, ids in encoded
    ]


def test_training_mixture(spark, medium_dir, rows):
    budget = recipe.MIXTURE.budget_share * sum(len(row[1].split()) for row in rows)
    sampled = collect_dicts(
        queries.training_mixture(spark, medium_dir).orderBy("n_tokens")
    )
    assert len({(row["doc_id"], row["epoch"]) for row in sampled}) == len(sampled)
    for domain, share in {
        "web": 0.4,
        "news": 0.2,
        "books": 0.2,
        "science": 0.2,
    }.items():
        domain_rows = [row for row in sampled if row["domain"] == domain]
        max_tokens_by_leaf = {
            (row["lang"], row["source"]): row["n_tokens"] for row in domain_rows
        }
        assert (
            -1
            <= sum(row["n_tokens"] for row in domain_rows) - share * budget
            < sum(max_tokens_by_leaf.values())
        )


def test_repeated_passages(spark, medium_dir, rows):
    assert sorted(collect_tuples(queries.repeated_passages(spark, medium_dir))) == [
        (
            doc_id,
            len(row[1].encode()),
            len(row[1].encode()) - len(retained),
            len(spans),
            sha256(retained),
        )
        for row, (doc_id, spans, retained) in zip(
            rows, expected_span_removals(rows, 50)
        )
    ]


def test_document_languages(spark, medium_dir, rows):
    actual = sorted(collect_tuples(queries.document_languages(spark, medium_dir)))
    assert [row[:2] for row in actual] == [
        (doc_id, zlib.crc32(b"%d" % doc_id) % 4 == 2) for doc_id, *_ in rows
    ]
    is_correct = [result[2] == row[2] for result, row in zip(actual, rows) if result[1]]
    assert sum(is_correct) >= 0.97 * len(is_correct)


def test_similar_vector_groups(spark, medium_dir):
    actual = collect_dicts(queries.similar_vector_groups(spark, medium_dir))
    ids = [row["vec_id"] for row in stored_records(medium_dir, "embeddings")]
    assert sorted(row["vec_id"] for row in actual) == sorted(ids)
    assert all(row["kept"] == (row["vec_id"] == row["component_id"]) for row in actual)


def test_texts_without_boilerplate(spark, medium_dir):
    cleaned_df = queries.texts_without_boilerplate(spark, medium_dir)
    assert_matches_sql(cleaned_df, medium_dir, REMOVE_BOILERPLATE_SQL)
    assert not cleaned_df.where("n_lines_removed > 0").isEmpty()


def test_shard_assignments(spark, medium_dir, rows):
    actual = sorted(collect_tuples(queries.shard_assignments(spark, medium_dir)))
    contents = [(row[0], row[1].encode()) for row in rows]
    assert [row[:4] for row in actual] == [
        (doc_id, len(content) + 16, zlib.crc32(content), "rows")
        for doc_id, content in contents
    ]
    assert sorted(40 * slot + shard for *_, shard, slot, _ in actual) == list(
        range(len(rows))
    )
