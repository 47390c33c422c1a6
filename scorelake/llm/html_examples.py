"""Synthetic HTML pages labelled with their main text, used to train the default classifier.

The pages combine common layouts, from semantic markup to none at all, with randomly sized articles
and boilerplate. The words are placeholders, since the classifier uses no lexical features.
"""

from __future__ import annotations

from random import Random

N_PAGES = 900
LAYOUTS = (
    "<header>{brand}<nav>{menu}</nav></header><div class=cookie>{notice}</div><main><article>"
    "{title}{story}</article><section id=comments>{comments}</section></main>"
    "<aside>{sidebar}</aside><footer>{footer}</footer>",
    "<nav>{menu}</nav><div class=ad>{notice}</div><article>{title}{story}</article>"
    "<footer>{footer}</footer>",
    "<div>{brand}{menu}</div><div>{notice}</div><article>{title}{story}</article>"
    "<div>{comments}</div><div>{footer}</div>",
    "<div id=header>{brand}{menu}</div><div><div class=post>{title}{story}</div>"
    "<div class=sidebar>{sidebar}</div></div><form>{notice}</form><div id=footer>{footer}</div>",
    "<div class=menu>{menu}</div><div>{title}<div class=story>{story}</div></div>"
    "<div>{sidebar}</div><div>{footer}</div>",
    "<div>{brand}{menu}</div><div>{notice}</div><div><div>{title}{story}</div>"
    "<div>{sidebar}</div></div><div>{comments}</div><div>{footer}</div>",
    "<div>{brand}{menu}</div>{title}<div>{story}</div><div>{sidebar}</div><div>{footer}</div>",
    "<table><tr><td>{brand}<tr><td>{menu}<td>{title}{story}<td>{sidebar}<tr><td>{footer}</table>",
    "<nav>{menu}</nav><div class=content>{title}{story}</div><div>{teasers}</div>{notice}",
    "<div>{logo}{menu}</div><div>{title}{story}</div><div>{comments}</div>{notice}",
    "<header>{menu}<h1>site</h1></header><article>{title}{story}</article>",
    "<nav>{menu}</nav><article>{story}</article>",
    "<article>{story}</article><footer>{footer}</footer>",
    "<nav>{menu}</nav>{title}{story}<footer>{footer}</footer>",
    "<div class=cookie>{notice}</div>{title}{story}<footer>{notice}</footer>",
    "<nav>{menu}</nav><div class=notice>{notice}</div><main></main><footer>{notice}</footer>",
    "{brand}{menu}{title}{story}{footer}",
    "{story}",
)


def generate_labelled_pages(
    n_pages: int = N_PAGES, seed: int = 0
) -> list[tuple[str, str]]:
    """Return ``n_pages`` synthetic ``(html, main_text)`` pairs."""
    rng = Random(seed)
    return [_PageGenerator(rng).fill(LAYOUTS[i % len(LAYOUTS)]) for i in range(n_pages)]


class _PageGenerator:
    def __init__(self, rng: Random):
        self._random, self._main = rng, []

    def fill(self, layout: str) -> tuple[str, str]:
        # A very short article is only identifiable if it is tagged or is the page's only content.
        allow_short = "<article>" in layout or layout == "{story}"
        n_parts = self._random.randint(1, self._random.choice([2, 12, 12]))
        parts = {
            "title": self._title() if "{title}" in layout else "",
            "story": self._story(n_parts, allow_short) if "{story}" in layout else "",
            "brand": f"<div>{self._words(1, 6)}</div>",
            "logo": f"<h1>{self._words(1, 5)}</h1><p>{self._words(1, 8)}</p>",
            "menu": self._links(1, 2),
            "notice": f"<p>{self._aside()} {self._link(0, self._random.choice([0, 3]))}</p>",
            "sidebar": f"<h3>{self._words(1, 3)}</h3>{self._links(2, 9)}<p>{self._aside()}",
            "teasers": "".join(
                self._teaser() for _ in range(self._random.randint(1, 4))
            ),
            "comments": "".join(map(self._comment, range(self._random.randint(0, 3)))),
            "footer": f"{self._links(1, 2)}<p>{self._words(2, 14)}</p>",
        }
        return f"<html><body>{layout.format(**parts)}</body></html>", "\n".join(
            self._main
        )

    def _title(self) -> str:
        template = (
            "<h1><a href=x>{}</a></h1>"
            if self._random.random() < 0.15
            else "<h1>{}</h1>"
        )
        return template.format(self._content(1, 14))

    def _story(self, n_parts: int, allow_short: bool) -> str:
        builder_weights = {
            self._paragraph: 12,
            self._remark: 5,
            self._linked_paragraph: 4,
            self._section: 2,
            self._list: 1,
            self._interruption: 2,
        }
        builders = self._random.choices(
            list(builder_weights), list(builder_weights.values()), k=n_parts
        )
        if not allow_short:
            builders += [self._section, self._section]
            self._random.shuffle(builders)
        return "".join(builder() for builder in builders)

    def _paragraph(self) -> str:
        return f"<p>{self._content(8, self._random.choice([30, 80, 300]))}</p>"

    def _remark(self) -> str:
        return f"<p>{self._content(1, 7)}</p>"

    def _linked_paragraph(self) -> str:
        before, link_text, after = (
            self._words(*bounds, "story") for bounds in ((2, 14), (1, 8), (1, 14))
        )
        self._main.append(f"{before} {link_text} {after}")
        return f"<p>{before} <a href=x>{link_text}</a> {after}</p>"

    def _section(self) -> str:
        return f"<h2>{self._content(1, 8)}</h2><p>{self._content(40, 120)}</p>"

    def _list(self) -> str:
        items = (
            f"<li>{self._content(1, 12)}" for _ in range(self._random.randint(2, 5))
        )
        return f"<ul>{''.join(items)}</ul>"

    def _interruption(self) -> str:
        advert = f"<div class=advert>{self._words(1, 60)}</div>"
        buttons = f"<p>{' '.join(self._link(1, 2) for _ in range(3))}</p>"
        return self._random.choice([advert, buttons, self._links(3, 10)])

    def _comment(self, number: int) -> str:
        return (
            f"<div><div>{self._link(1, 2)} #{number}</div><p>{self._aside()}</p></div>"
        )

    def _teaser(self) -> str:
        return f"<div><h3>{self._link(2, 9)}</h3><p>{self._aside()}</p></div>"

    def _aside(self) -> str:
        """Generate boilerplate up to paragraph length, so the model cannot rely on length alone."""
        return self._words(2, self._random.choice([20, 50, 110]))

    def _links(self, min_words: int, max_words: int) -> str:
        items = (
            f"<li>{self._link(min_words, max_words)}"
            for _ in range(self._random.randint(2, 6))
        )
        return f"<ul>{''.join(items)}</ul>"

    def _link(self, min_words: int, max_words: int) -> str:
        return f"<a href=x>{self._words(min_words, max_words)}</a>"

    def _content(self, min_words: int, max_words: int) -> str:
        self._main.append(self._words(min_words, max_words, "story"))
        return self._main[-1]

    def _words(self, min_words: int, max_words: int, word: str = "other") -> str:
        return " ".join([word] * self._random.randint(min_words, max_words))
