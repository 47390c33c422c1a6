"""Parse HTML into a flat list of text blocks with features for boilerplate classification.

The parser runs in linear time and accepts any input, including unclosed, unmatched or truncated
tags.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# HTML tags, grouped by how they affect text extraction.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big button cite code data del dfn em font i img input ins kbd "
    "label mark nobr q rp rt ruby s samp select small span strike strong sub sup svg time tt u "
    "var wbr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset("iframe noscript script style textarea title".split())
NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset("article body center div form main section td".split())
# Maps each start tag to the open elements it implicitly closes.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Tags and class, id or role keywords that identify the sections of a page.
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
COMMENT_WORDS = frozenset(
    "comment comments discussion disqus replies reply respond responses".split()
)
BOILERPLATE_WORDS = COMMENT_WORDS | frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog aside banner "
    "breadcrumb breadcrumbs complementary consent contentinfo cookie cookies copyright crumbs "
    "dialog foot footer gdpr login masthead menu modal nav navigation newsletter notice overlay "
    "pager pagination popup promo recommended related search share sharing side sidebar signup "
    "social sponsor sponsored subscribe tags toolbar topbar widget".split()
)
HEADER_WORDS = frozenset("head header".split())
ARTICLE_WORDS = frozenset("article content entry main post story".split())
# Minimum link blocks for a header to count as a menu, and minimum words for text to count as prose.
MIN_MENU_LINKS = 3
PROSE_WORDS = 30

_MARKUP_PATTERN = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*+>?",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_LABEL_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Position prefixes and layout suffixes in names like "topnav" or "commentbox".
_AFFIX_PATTERN = re.compile(
    r"^(?:bottom|global|main|page|site|top)"
    r"|(?:area|banner|bar|block|box|container|form|links|list|posts|slot|unit|wrap|wrapper)$"
)
# Modifier classes like "has-sidebar" or "comments-open" describe an element's state, not its role.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"\b(?:category|has|no|tag|with|without)[-_]\S*|\b[a-z]++[-_](?:closed|disabled|enabled|open)\b"
)
# Comment section headings in English, German, French and Spanish, with an optional count.
_COMMENTS_HEADING_PATTERN = re.compile(
    r"[\d\W]*+(?:(?:readers?'? |leave a )?(?:comments?|repl(?:y|ies))|(?:leser)?kommentare?"
    r"|commentaires?|comentarios?)[\d\W]*+",
    re.IGNORECASE,
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*+>?|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
_LONG_CHAR_REF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
# Kana and Han characters, which are written without spaces and count as half a word each.
_CJK_PATTERN = re.compile(r"[\u3040-\u30ff\u3400-\u9fff]")


class Block(NamedTuple):
    """A run of text between block-level tags, with its classification features.

    ``in_furniture`` is true for blocks inside boilerplate elements. The *body* is the container
    with the highest concentration of non-link text. ``body_is_named`` is true if the markup labels
    it as an article, and ``body_link_share`` is the fraction of its blocks that are mostly links.
    """

    text: str
    words: int
    link_density: float
    is_heading: bool
    in_furniture: bool
    in_body: bool
    body_is_named: bool
    body_link_share: float


BLOCK_SCHEMA = (
    "struct<text: string, words: int, link_density: double, is_heading: boolean, in_furniture: "
    "boolean, in_body: boolean, body_is_named: boolean, body_link_share: double>"
)


@dataclass(eq=False)
class _Element:
    tag: str
    parent: _Element | None = None
    label: str = ""
    is_silent: bool = False
    is_link: bool = False
    is_furniture: bool = False
    is_comments: bool = False
    is_header: bool = False
    is_named: bool = False
    in_body: bool = False
    has_main: bool = False
    # The outermost enclosing <article>, which may be the element itself.
    article: _Element | None = None
    n_blocks: int = 0
    n_link_blocks: int = 0
    n_titles: int = 0
    n_openings: int = 0
    plain_words: float = 0.0

    @property
    def has_title(self) -> bool:
        return self.n_titles > 0


class _TextRun(NamedTuple):
    text: str
    words: int
    link_density: float
    element: _Element


def text_blocks(html: str | None) -> list[Block]:
    """Return the visible text blocks in order, with entities decoded and whitespace collapsed."""
    scanner = _HtmlScanner(html or "")
    _aggregate_subtree_stats(scanner.elements, scanner.texts)
    _mark_comments(scanner.elements, scanner.texts)
    _mark_boilerplate(scanner.elements)
    body = _mark_body(scanner.elements, scanner.texts, scanner.title)
    _mark_lead(body, scanner.texts)
    body_runs = [
        run
        for run in scanner.texts
        if run.element.in_body and not run.element.is_furniture
    ]
    link_share = sum(run.link_density > 0.5 for run in body_runs) / max(
        len(body_runs), 1
    )
    return [
        Block(
            *run_fields,
            element.tag in HEADING_TAGS,
            element.is_furniture,
            element.in_body,
            body.is_named,
            link_share,
        )
        for *run_fields, element in scanner.texts
    ]


class _HtmlScanner:
    """Single-pass HTML scanner that collects block-level ``elements`` and their ``texts``."""

    def __init__(self, html: str):
        self.elements = [_Element("body")]
        self.texts = []
        self.title = ""
        self._open, self._blocks = self.elements[:], self.elements[:]
        self._by_tag = defaultdict(list)
        self._parts, self._link_characters = [], 0
        position = 0
        while match := _MARKUP_PATTERN.search(html, position):
            self._add_text(html[position : match.start()])
            closing_slash, tag, raw_attributes = match.groups()
            position, tag = match.end(), tag and tag.lower()
            if closing_slash:
                self._end(tag)
            elif tag in RAW_TEXT_TAGS:
                if not raw_attributes.endswith("/"):
                    end_match = _RAW_TEXT_END_PATTERNS[tag].search(html, position)
                    if tag == "title" and not self.title:
                        self.title = _decode_entities(
                            html[position : end_match.start()]
                        )
                    position = end_match.end()
            elif tag:
                self._start(tag, raw_attributes)
        self._add_text(html[position:])
        self._flush()

    def _add_text(self, text: str) -> None:
        element = self._open[-1]
        if not text or element.is_silent:
            return
        self._parts.append(_decode_entities(text))
        if element.is_link:
            self._link_characters += sum(map(len, self._parts[-1].split()))

    def _flush(self) -> None:
        if words := "".join(self._parts).split():
            text = " ".join(words)
            n_words = len(words) + (
                0 if text.isascii() else len(_CJK_PATTERN.findall(text)) // 2
            )
            link_density = self._link_characters / (len(text) + 1 - len(words))
            self.texts.append(_TextRun(text, n_words, link_density, self._blocks[-1]))
        self._parts, self._link_characters = [], 0

    def _start(self, tag: str, raw_attributes: str) -> None:
        is_block = tag not in INLINE_TAGS
        if is_block and not self._by_tag["svg"] and not self._by_tag["select"]:
            self._flush()
            while (
                self._blocks[-1].tag in ("p", *IMPLIED_END_TAGS.get(tag, ()))
                and tag != "br"
            ):
                self._close(self._blocks[-1].tag)
        elif tag == "a":
            self._end(tag)
        if (
            tag in VOID_TAGS
            or raw_attributes.endswith("/")
            and (tag == "svg" or self._by_tag["svg"])
        ):
            return
        element = _build_element(tag, raw_attributes, self._open[-1], self._blocks[-1])
        self._open.append(element)
        self._by_tag[tag].append(element)
        if is_block:
            self._blocks.append(element)
            self.elements.append(element)

    def _end(self, tag: str) -> None:
        if tag not in INLINE_TAGS and not self._blocks[-1].is_silent:
            self._flush()
        if self._by_tag[tag]:
            element = self._by_tag[tag][-1]
            is_formatting = tag in INLINE_TAGS and not (
                element.is_link or element.is_silent
            )
            # A misnested formatting end tag must not close the blocks opened inside its element.
            if not is_formatting or element.parent is self._blocks[-1]:
                self._close(tag)

    def _close(self, tag: str) -> None:
        while True:
            element = self._open.pop()
            self._by_tag[element.tag].pop()
            if element is self._blocks[-1]:
                if not element.is_silent:
                    self._flush()
                self._blocks.pop()
            if element.tag == tag:
                return


def _decode_entities(text: str) -> str:
    return unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", text)) if "&" in text else text


def _build_element(
    tag: str, raw_attributes: str, enclosing: _Element, parent_block: _Element
) -> _Element:
    """Build an element from its start tag, inheriting from ``enclosing`` and ``parent_block``."""
    attributes = {
        name.lower(): value
        for name, value in _ATTRIBUTE_PATTERN.findall(raw_attributes)
    }
    label, words = "", set()
    if attributes and tag not in ("html", "body"):
        label = _extract_label(tag, attributes)
        words = {
            word.lower()
            for word in _LABEL_WORD_PATTERN.findall(
                _MODIFIER_CLASS_PATTERN.sub("", label)
            )
        }
        words |= {_AFFIX_PATTERN.sub("", word) for word in words}
    has_article_label = (
        parent_block.is_named
        or tag in ("article", "main")
        or bool(words & ARTICLE_WORDS)
    )
    is_header = tag == "header" or bool(words & HEADER_WORDS)
    is_boilerplate = tag in BOILERPLATE_TAGS or bool(words & BOILERPLATE_WORDS)
    is_hidden = "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )
    # Treat inline boilerplate as link text, so a block is dropped only if boilerplate dominates it.
    is_link = (tag == "a" and "href" in attributes) or (
        is_boilerplate and tag in INLINE_TAGS
    )
    return _Element(
        tag,
        parent_block,
        label,
        is_silent=enclosing.is_silent or is_hidden or tag in NON_TEXT_TAGS,
        is_link=enclosing.is_link or is_link,
        is_furniture=is_boilerplate,
        is_comments=bool(words & COMMENT_WORDS),
        is_header=is_header,
        is_named=has_article_label,
        has_main=tag == "main",
        n_titles=int(tag == "h1"),
        n_openings=int(tag in ("article", "h1", "h2")),
    )


def _extract_label(tag: str, attributes: dict[str, str]) -> str:
    """Join the attribute values that describe an element's role.

    Anchor ids and ARIA labels that appear to be derived from the element's text are skipped.
    """
    names = ["class", "role"]
    if tag not in HEADING_TAGS:
        names.append("itemprop")
        if tag != "section" or attributes.get("id", "").count("-") < 3:
            names.append("id")
        if tag not in INLINE_TAGS and attributes.get("aria-label", "").count(" ") < 2:
            names.append("aria-label")
    label = " ".join(attributes[name] for name in names if name in attributes)
    is_advert = any(f"{name}-".startswith("data-ad-") for name in attributes)
    return f"{label} ad" if is_advert else label


def _aggregate_subtree_stats(elements: list[_Element], runs: list[_TextRun]) -> None:
    """Compute each element's subtree totals and record its outermost enclosing article."""
    for run in runs:
        run.element.n_blocks += 1
        run.element.n_link_blocks += run.link_density > 0.5
        run.element.plain_words += run.words * (1 - run.link_density)
    for element in elements[:0:-1]:
        element.parent.n_blocks += element.n_blocks
        element.parent.n_link_blocks += element.n_link_blocks
        element.parent.n_openings += element.n_openings
        element.parent.plain_words += element.plain_words
        element.parent.has_main |= element.has_main
        element.parent.n_titles += element.n_titles
    for element in elements[1:]:
        element.article = element.parent.article or (
            element if element.tag == "article" else None
        )


def _mark_comments(elements: list[_Element], runs: list[_TextRun]) -> None:
    """Flag unlabelled reader comments: entries under a comments heading, and nested articles.

    A nested article counts as a comment only if the outer article has prose of its own. A heading
    followed by plain paragraphs is treated as an article section, regardless of its text.
    """
    comment_headings = {
        run.element
        for run in runs
        if run.element.tag in HEADING_TAGS
        and _COMMENTS_HEADING_PATTERN.fullmatch(run.text)
    }
    article_word_counts = Counter()
    nested_elements = set()
    last_heading = {}
    for element in elements[1:]:
        if element.parent in nested_elements or (
            element.tag == "article" and element.parent.article
        ):
            nested_elements.add(element)
        heading = last_heading.get(element.parent)
        if element.tag in HEADING_TAGS:
            last_heading[element.parent] = None if element.has_title else element
        elif (
            heading in comment_headings and element.n_blocks > 1 and element.tag != "p"
        ):
            heading.is_comments = element.is_comments = True
        elif (
            heading in comment_headings and element.n_blocks and not heading.is_comments
        ):
            del last_heading[element.parent]
    for run in runs:
        if run.element not in nested_elements:
            article_word_counts[run.element.article] += run.words
        elif article_word_counts[run.element.article] >= PROSE_WORDS:
            run.element.is_comments = True


def _mark_boilerplate(elements: list[_Element]) -> None:
    """Propagate boilerplate flags to descendants, except from elements that wrap the whole page."""
    root = elements[0]
    for element in elements[1:]:
        word_share = element.plain_words / max(root.plain_words, 1)
        is_page_form = (
            element.tag == "form" and word_share > 0.9 and element.plain_words > 50
        )
        is_wrapper = element.tag in ("div", "form") and not element.is_comments
        has_article_start = element.has_title or (
            is_wrapper and element.n_openings == root.n_openings > 0
        )
        wraps_page = (
            element.has_main or (has_article_start and word_share > 0.6) or is_page_form
        )
        element.is_furniture |= element.is_comments or _is_site_header(element, root)
        element.is_furniture &= not wraps_page
        element.is_furniture |= element.parent.is_furniture


def _is_site_header(element: _Element, root: _Element) -> bool:
    """Return whether the element is a site-wide header rather than an article header."""
    if not element.is_header or element.article:
        return False
    if element.is_named:
        return element.n_link_blocks >= MIN_MENU_LINKS and not element.has_title
    is_headline = element.n_titles == root.n_titles == element.n_blocks == 1
    return (
        not is_headline
        or element.n_link_blocks > 0
        or element.parent.tag in ("body", "html")
    )


def _mark_body(elements: list[_Element], runs: list[_TextRun], title: str) -> _Element:
    """Return the container with the highest non-link text score and mark its subtree as body."""
    root = elements[0]
    containers = {root: root}
    for element in elements[1:]:
        groups_content = element.n_blocks > 1 or (
            element.is_named and not element.parent.is_named
        )
        is_container = element.tag == "article" or (
            element.tag in CONTAINER_TAGS and groups_content
        )
        containers[element] = element if is_container else containers[element.parent]
    direct_words = Counter()
    child_words = Counter()
    titled_containers = set()
    title_words = set(title.split())
    for run in runs:
        if not run.element.is_furniture:
            container = containers[run.element]
            plain_words = run.words * (1 - run.link_density)
            direct_words[container] += plain_words
            if container.parent:
                child_words[containers[container.parent]] += plain_words / 2
            tag = run.element.tag
            if tag == "h1" or (
                tag in HEADING_TAGS and title_words.issuperset(run.text.split())
            ):
                titled_containers.add(container)

    def score_container(element: _Element) -> float:
        """Score by word count, boosted for the page title, an article label or an article tag."""
        weights = (6, 1.5) if element in titled_containers else (1, 1)
        weighted_words = (
            weights[0] * direct_words[element] + weights[1] * child_words[element]
        )
        return (
            weighted_words
            * (2 if element.is_named else 1)
            * (3 if element.article else 1)
        )

    body = max([root, *direct_words, *child_words], key=score_container)
    body = body.article or body
    body.in_body = True
    is_subsection = (
        body.tag == "section"
        and body not in titled_containers
        and containers[body.parent] in titled_containers
    )
    for element in elements[1:]:
        is_same_tag_sibling = element.parent is body.parent and element.tag == body.tag
        continues_body = element.label == body.label != "" or (
            is_subsection and element.n_openings > 0
        )
        element.in_body |= element.parent.in_body or (
            is_same_tag_sibling and continues_body
        )
    return body


def _mark_lead(body: _Element, runs: list[_TextRun]) -> None:
    """Extend an untitled body to include the preceding title and the non-link text in between."""
    parent = body.parent
    if (
        body.has_title
        or not parent
        or parent.tag in ("body", "html")
        or not parent.has_title
    ):
        return
    body_start = next((i for i, run in enumerate(runs) if run.element.in_body), 0)
    if (
        body_start
        and runs[body_start].element.tag in HEADING_TAGS
        and body.tag != "section"
    ):
        return
    for i in reversed(range(body_start)):
        element = runs[i].element
        if element.tag == "h1" and not element.is_furniture:
            for run in runs[i:body_start]:
                run.element.in_body = True
        if element.tag == "h1" or runs[i].link_density > 0.5:
            return
