"""Generate synthetic web pages in varied layouts, each paired with its ground-truth article text."""

import html
import random

from tests.llm.helpers import random_text

# How page sections are marked up: with semantic elements, descriptive class names, or neither.
STYLES = ("elements", "classes", "neither")


class PageGenerator:
    def __init__(self, seed: int, style: str):
        self._draw = random.Random(seed)
        self._style = style
        self._lines: list[str] = []

    def make(self) -> tuple[str, str]:
        """Return the page HTML and its expected article text."""
        rng = self._draw
        comments = "".join(self._comment() for _ in range(rng.randint(0, 5)))
        top = [
            self._part("header", "site-header", f'<a href="/">{self._words(1, 3)}</a>'),
            self._part("nav", "menu", self._links()),
            self._part(
                "dialog",
                "cookie-notice",
                f"<p>{self._words(10, 40)}</p><button>OK</button>",
            ),
            self._part("aside", "promo", self._words(10, 40)),
        ]
        columns = [
            self._part("article", "post has-sidebar", self._article())
            + self._part("aside", "comments", comments),
            self._part(
                "aside",
                "sidebar",
                f"<h3>{self._words(1, 3)}</h3><p>{self._words(10, 50)}</p>{self._links()}",
            ),
        ]
        bottom = [
            f"<form><label>{self._words(3, 12)}</label><input></form>",
            self._part(
                "footer", "footer", f"<p>&copy; {self._words(5, 40)}</p>{self._links()}"
            ),
        ]
        sections = [
            *rng.sample(top, rng.randint(2, 4)),
            *rng.sample(columns, 2),
            *bottom[rng.randint(0, 1) :],
        ]
        return (
            f"<html><head><title>Site</title></head><body>{''.join(sections)}</body></html>",
            "\n".join(self._lines),
        )

    def _article(self) -> str:
        blocks = [self._kept(self._draw.choice(["h1", "h1", "h2"]), 3, 10)]
        for _ in range(self._draw.choice([0, 0, 1, 2, 4, 8])):
            blocks.append(self._kept("p", 5, 120))
            blocks.append(
                self._draw.choice(
                    [str, str, self._subheading, self._list, self._table, self._advert]
                )()
            )
        return "\n".join([*blocks, self._kept("p", 20, 120)])

    def _subheading(self) -> str:
        return self._kept("h2", 1, 6)

    def _list(self) -> str:
        return f"<ul>{''.join(self._kept('li', 1, 12) for _ in range(4))}</ul>"

    def _table(self) -> str:
        cells = (self._kept("td", 1, 3) for _ in range(4))
        return f"<table><tr>{'</tr><tr>'.join(cells)}</tr></table>"

    def _advert(self) -> str:
        return self._part("aside", "advert", f'<a href="/buy">{self._words(4, 15)}</a>')

    def _comment(self) -> str:
        return f'<div><a href="/reader">{self._words(1, 2)}</a><p>{self._words(5, 60)}</p></div>'

    def _links(self) -> str:
        return f"<ul>{''.join(f'<li><a href=/{n}>{self._words(1, 4)}</a></li>' for n in range(6))}</ul>"

    def _kept(self, tag: str, min_words: int, max_words: int) -> str:
        first, *rest = f"{self._words(min_words, max_words)} <&>".split()
        self._lines.append(" ".join([first, *rest]))
        wrapped = self._draw.choice(
            ["{}", "<b>{}</b>", '<a href="/more">{}</a>']
        ).format(first)
        return f"<{tag}> {wrapped}\n  {html.escape(' '.join(rest))}</{tag}>"

    def _part(self, tag: str, css_class: str, content: str) -> str:
        if self._style == "elements":
            return f"<{tag}>{content}</{tag}>"
        return f'<div class="{css_class if self._style == "classes" else f"c{self._draw.randrange(999)}"}">{content}</div>'

    def _words(self, min_words: int, max_words: int) -> str:
        return random_text(
            self._draw.randint(min_words, max_words), self._draw.getrandbits(32)
        )
