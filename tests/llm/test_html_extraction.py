"""Tests for HTML block parsing and for main-text extraction on layouts unseen in training."""

import re
import time
from collections import Counter
from random import Random

import pytest

from scorelake.errors import EmptyResultError
from scorelake.llm.html_blocks import text_blocks
from scorelake.llm.html_examples import generate_labelled_pages
from scorelake.llm.html_extraction import (
    SplitNode,
    train_default_block_tree,
    extract_main_text,
    train_block_tree,
)
from tests.llm.corpora import documents, generate_text, with_conflicting_columns
from tests.support import collect_dicts

# All pages, notices and comments here are synthetic test data.
MENU = "".join(
    f'<li><a href="/{name}">{name}</a></li>' for name in ("Home", "World news", "Sport")
)
UNSEEN_LAYOUTS = [
    '<header><h1>Daily</h1><ul>{menu}</ul></header><div role="dialog"><p>{other}</p></div><main>'
    "<article><header><h1>{title}</h1></header>{story}<aside>{other}</aside><footer>{other}"
    '</footer></article><section class="comments"><article><p>{other}</p><p>{other}</p></article>'
    "</section></main><footer><p>{other}</p></footer>",
    '<form id="page"><div class="topNav"><ul>{menu}</ul></div><div class="layout has-sidebar">'
    '<div class="entry-content"><h1>{title}</h1>{story}<div class="share-bar">Share it</div></div>'
    '<div id="sidebar"><p>{other}</p></div></div><div class="site-footer">{other}</div></form>',
    '<div class="x1"><ul>{menu}</ul></div><div class="x2">{other}</div><div class="x3">'
    '<div class="x4"><h1>{title}</h1>{story}</div><div class="x5"><ul>{menu}</ul></div></div>'
    '<div class="x6"><div><b>Reader</b><p>{other}</p></div></div><div class="x7">© Daily</div>',
    "<TABLE><TR><TD COLSPAN=2><UL>{menu}</UL><TR><TD><UL>{menu}</UL><TD><H2>{title}</H2>{story}"
    "<TR><TD>© Daily</TABLE>",
    "<title>{title} | Daily</title><div><ul>{menu}</ul></div><div><h2><a href=/>{title}</a></h2>"
    '{story}<span class="sponsored">{other}</span></div><div><h3>Readers say</h3>'
    + "<p>{other}</p>" * 8,
]
# Pages with misleading or missing semantic markup. Uppercase placeholders are main text: a title,
# a paragraph and a short line. Lowercase ones are boilerplate: a paragraph and a short line.
SLOT_WORDS = {"T": (3, 9), "P": (30, 90), "S": (1, 6), "p": (15, 50), "s": (1, 5)}
STORY = "<p>{P}</p>" * 3
ENTRIES = "<div><b>{s}</b><p>{p}</p></div>" * 3
EDGE_CASE_PAGES = {
    "state in a class": f'<article class="post comments-open"><h1>{{T}}</h1>{STORY}</article>'
    f"<div id=comments>{ENTRIES * 3}</div>",
    "layout in a class": f'<div class="sidebar-left"><article><h2>{{T}}</h2>{STORY}</article>'
    "<aside>{p}</aside></div>",
    "form around the text": f"<form><div><h2>{{T}}</h2>{STORY * 2}</div></form><div>{{p}}</div>",
    "late end of a style": f"<b><article><h1>{{T}}</h1></b>{STORY}<p>{{S}}</article><div>{{p}}",
    "lead beside the body": f"<div><h1>{{T}}</h1><p>{{P}}<div class=story>{STORY * 3}</div></div>",
    "uneven chapters": "<main><h1>{T}</h1><section id=a><h2>{S}</h2><p>{P}</section>"
    f"<section id=b><h2>{{S}}</h2>{STORY * 3}</section><section><h2>{{S}}</h2><p>{{P}}</main>",
    "anchor as an id": f"<main><h1>{{T}}</h1>{STORY}<section id=how-to-search-lists><p>{{P}}",
    "comments by heading": f"<div><h1>{{T}}</h1>{STORY}<h3>3 Kommentare</h3>{ENTRIES}</div>",
    "comments as articles": f"<article><h1>{{T}}</h1>{STORY}<article><p>{{p}}</article></article>",
    "joined names": f"<div id=maincontent><h1>{{T}}</h1>{STORY}<div class=adbox>{{p}}</div>"
    "<p>{P}<div class=relatedposts>{p}</div></div>",
    "other attributes": f"<article><h1>{{T}}</h1>{STORY}<div aria-label=Advertisement>{{p}}</div>"
    "<p>{P}<div data-ad-slot=1>{p}</div></article>",
    "site header inside": f"<div id=main><header><p>{{s}}<ul>{MENU}</ul></header><h1>{{T}}</h1>"
    f"{STORY}</div>",
    "title in a header": f"<div><header><h1>{{T}}</h1></header><div>{STORY}</div></div>",
    "site name in a header": f"<header><h1>{{s}}</h1></header><article><h1>{{T}}</h1>{STORY}",
    "no article": "<div class=cookie>{p}</div><article></article>",
}


@pytest.fixture(scope="module")
def tree(spark):
    return train_default_block_tree(spark)


def extract_texts(spark, tree, pages):
    pages_df = documents(spark, enumerate(pages)).withColumnRenamed("text", "html")
    return [
        row["text"]
        for row in collect_dicts(extract_main_text(pages_df, tree).orderBy("doc_id"))
    ]


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (None, []),
        ("plain  text\n only", ["plain text only"]),
        (
            "<p>one<b>t</b>wo<p>three<br>four</div>five",
            ["onetwo", "three", "four", "five"],
        ),
        (
            "<p>&lt;p&gt; &amp;amp; &#233;&#xE9;&eacute;&nbsp;&am</p>",
            ["<p> &amp; ééé &am"],
        ),
        (
            '<title>t</title><script>a="</p>"</script><style>p{}</STYLE>x<!-- <p>y -->z',
            ["xz"],
        ),
        ("<p title=\"a > b\" data-x='<p>'>1 < 2 <3</p>", ["1 < 2 <3"]),
        ("<p>a<span hidden>b</span><svg><path/><text>c</text></svg>d</p>", ["ad"]),
        ('<div style="display: none"><p>a</p></div><select><option>b</select>c', ["c"]),
        ("<p>cut <a href=", ["cut"]),
        ("<p>cut<script>never closed<p>more", ["cut"]),
        ("&#" + "9" * 5_000 + ";", ["�"]),
    ],
)
def test_parses_html_into_text_blocks(html, expected):
    assert [block.text for block in text_blocks(html)] == expected


def test_computes_word_count_and_link_density():
    blocks = text_blocks(
        "<p>abc <a href=x>def ghi</a> jkl<li><a href=x>unclosed<li><a id=y>anchor"
    )
    assert [(block.words, block.link_density) for block in blocks] == [
        (4, 0.5),
        (1, 1),
        (1, 0),
    ]


@pytest.mark.parametrize(
    "scrap", ["<div>a", "<b>", "</b>", '<a x="', "<!--", "<", "&", "<p id=a-"]
)
def test_parses_pathological_markup_in_linear_time(scrap):
    start_time = time.process_time()
    text_blocks(scrap * 50_000)
    assert time.process_time() - start_time < 5


def test_extracts_exact_article_from_unseen_layouts(spark, tree):
    rng, pages, expected = Random(9), [], []
    for layout in UNSEEN_LAYOUTS * 10:
        word_counts = [rng.choice([1, 4, 25, 90]) for _ in range(rng.randint(1, 8))]
        title, *paragraphs = (
            generate_text(rng, n_words) for n_words in (6, 60, *word_counts)
        )
        body_html = "".join(f"\n<p>{paragraph}</p>" for paragraph in paragraphs)
        boilerplate = generate_text(rng, 35)
        pages.append(
            layout.format(menu=MENU, other=boilerplate, title=title, story=body_html)
        )
        expected.append("\n".join([title, *paragraphs]))
    assert extract_texts(spark, tree, pages) == expected


@pytest.mark.parametrize("name", EDGE_CASE_PAGES)
def test_handles_misleading_or_missing_semantic_markup(spark, tree, name):
    rng, pages, expected = Random(10), [], []

    def fill_placeholder(match):
        text = generate_text(rng, rng.randint(*SLOT_WORDS[match[1]]))
        if match[1].isupper():
            expected[-1].append(text)
        return text

    for _ in range(10):
        expected.append([])
        layout = (
            f"<nav><ul>{MENU}</ul></nav>{EDGE_CASE_PAGES[name]}<footer>{{p}}</footer>"
        )
        pages.append(re.sub(r"\{(\w)\}", fill_placeholder, layout))
    assert extract_texts(spark, tree, pages) == [
        "\n".join(blocks) for blocks in expected
    ]


def test_article_section_titled_comments_is_not_boilerplate():
    blocks = text_blocks(
        "<h1>Syntax</h1><h2>Comments</h2><p>They start with #.<ul><li>a<li>b</ul>"
    )
    assert not any(block.in_furniture for block in blocks)


def test_labelled_page_boilerplate_never_matches_a_main_text_line():
    for html, text in generate_labelled_pages(200):
        lines = text.splitlines()
        assert [
            block.text for block in text_blocks(html) if block.text in lines
        ] == lines


def test_error_rate_is_low_on_held_out_pages(spark, tree):
    pages, expected_texts = zip(*generate_labelled_pages(220, seed=1))
    n_errors = n_expected = 0
    for actual, expected in zip(extract_texts(spark, tree, pages), expected_texts):
        actual = Counter(actual.splitlines())
        expected = Counter(expected.splitlines())
        n_errors += (actual - expected).total() + (expected - actual).total()
        n_expected += expected.total()
    assert n_errors < 0.015 * n_expected


def test_handles_edge_case_rows(spark, tree):
    long_page = "<article>" + "<p>Yes, again and again.</p>" * 20_000
    rows = [
        (None, None),
        (1, ""),
        (1, ""),
        (2, f"<nav>{MENU}</nav>"),
        (3, "<p>Hi</p>"),
        (4, long_page),
    ]
    pages_df = documents(spark, rows).withColumnRenamed("text", "html")
    pages_df = with_conflicting_columns(pages_df, "text", "_blocks", "place")
    actual = collect_dicts(extract_main_text(pages_df, tree))
    expected_texts = [
        "",
        "",
        "",
        "",
        "Hi",
        "\n".join(["Yes, again and again."] * 20_000),
    ]
    assert Counter(
        (row["doc_id"], row["text"], row["_blocks"]) for row in actual
    ) == Counter((row[0], text, "_blocks") for row, text in zip(rows, expected_texts))
    assert extract_main_text(pages_df.where("false"), tree).collect() == []


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    pages_df = spark.createDataFrame(
        generate_labelled_pages(120), "html string, text string"
    )
    sampled_tree = train_block_tree(pages_df, max_pages=30)
    assert isinstance(sampled_tree, SplitNode)
    assert sampled_tree == train_block_tree(pages_df.repartition(3), max_pages=30)
    assert sampled_tree != train_block_tree(pages_df)


def test_training_ignores_pages_with_null_label_or_html(spark):
    page = "<p>Some words</p>"
    schema = "html string, text string"
    invalid_rows = [(page, None)] * 20 + [(None, "Some words")]
    training_df = spark.createDataFrame([(page, "Some words"), *invalid_rows], schema)
    assert train_block_tree(training_df) is True
    with pytest.raises(EmptyResultError):
        train_block_tree(spark.createDataFrame(invalid_rows, schema))
