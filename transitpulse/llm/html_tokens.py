"""Tokenize an HTML page into a flat list of tags and text runs, each with the features used to score it."""

import html
import re
from collections import Counter
from typing import NamedTuple

# HTML tag names, grouped by their role in text extraction.
_PARAGRAPH_TAGS = frozenset(
    "address blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre summary".split()
)
_CONTAINER_TAGS = frozenset(
    """article aside body center details dialog div dl fieldset figure footer form header hgroup html main menu nav ol
    section table tbody td tfoot th thead tr ul""".split()
)
_BLOCK_TAGS = _PARAGRAPH_TAGS | _CONTAINER_TAGS | {"br", "hr"}
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select svg template".split()
)
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "a": {"a"},
}

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</\1\s*>|\Z)
      | <[!?][^>]*>?
      | <(?P<closing>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_NAME_ATTR_PATTERN = re.compile(
    r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_HIDDEN_PATTERN = re.compile(r"\shidden(?:[\s=]|$)|display\s*:\s*none", re.IGNORECASE)
# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_NAME_PATTERN = re.compile(
    r"""(?<![a-z])(?:ads?|nav|side|tags)(?![a-z])
      | advert|banner|breadcrumb|comment(?!ary)|complementary|consent|contentinfo|cookie|footer|header|masthead|menu
      | navbar|navigation|newsletter|notice|pagination|popup|promo|related|repl(?:y|ies)|share|sidebar|signup|social
      | sponsor|subscribe|widget""",
    re.VERBOSE,
)
# A name such as `has-sidebar` describes the surrounding layout, not the element itself.
_LAYOUT_NAME_PATTERN = re.compile(r"(?<![a-z])(?:has|no|with|without)[-_][a-z]+")
# Density multipliers for an element that contains the headline, or whose paragraphs follow the headline.
_HEADLINE_BONUS = 1.5
_OPENING_BONUS = 4
_LEAD_WORDS = 10


class Token(NamedTuple):
    """An HTML tag (`text` is None), or the text between two tags."""

    # On a page with semantic article markup, "marked" inside the article and "beside" outside it. On other pages,
    # "dense" inside the element with the most prose and "margin" outside it. An <h1> outside is always "headline".
    place: str
    # "furniture" for boilerplate (menus, ads, link boxes), "links" for any other link-only block, otherwise "prose".
    zone: str
    # The tag name, with a leading slash for closing tags; for text, the tag name of the enclosing block.
    name: str
    text: str | None
    words: int

    @property
    def ends_block(self) -> bool:
        return self.text is None and self.name != "inline"


class _Element:
    def __init__(self, name: str, attributes: str, parent: "_Element | None"):
        self.name, self.parent = name, parent
        self.naming = (
            _LAYOUT_NAME_PATTERN.sub(
                "", " ".join(_NAME_ATTR_PATTERN.findall(attributes)).lower()
            )
            if attributes
            else ""
        )
        self.hidden = bool(attributes and _HIDDEN_PATTERN.search(attributes))
        self.block = self if parent is None or name in _BLOCK_TAGS else parent.block
        self.in_link = name == "a" or bool(parent and parent.in_link)
        self.in_article = name in ("article", "main") or bool(
            parent and parent.in_article
        )
        self.has_headline = name == "h1"
        self.has_main = name == "main"
        self.has_blocks = False
        self.own_words = self.words = self.link_words = self.prose_words = (
            self.density
        ) = 0
        self.zone = "prose"

    @property
    def holder(self) -> "_Element":
        """The container that has this element's text as one of its paragraphs."""
        block = self.block
        return (
            block.parent.block
            if block.parent and (block.name in _PARAGRAPH_TAGS or not block.has_blocks)
            else block
        )


class Page:
    """A leniently parsed HTML page. Strips scripts, styles and comments, and tolerates unclosed or unmatched tags."""

    def __init__(self, markup: str):
        self._elements = [_Element("html", "", None)]
        self._open = self._elements[:]
        self._open_names = Counter()
        self._pieces: list[tuple[_Element, str, str | None, int]] = []
        position = 0
        for match in _MARKUP_PATTERN.finditer(markup):
            self._add_text(markup[position : match.start()])
            position = match.end()
            if match["name"]:
                self._add_tag(
                    match["name"].lower(), match["closing"], match["attributes"]
                )
        self._add_text(markup[position:])
        self._find_zones()
        self._densest = self._find_densest()
        self._marked = self._find_marked("article") or self._find_marked("main")

    @property
    def marks_article(self) -> bool:
        return self._marked is not None

    def tokens(self, heed_marks: bool = True) -> list[Token]:
        """Return the page's tokens. If `heed_marks` is false, locate the article by density instead of semantic markup."""
        if heed_marks and self._marked:
            regions = {None: "beside", self._marked: "marked"}
        else:
            regions = {None: "margin"} | {
                el: "dense"
                for el in self._elements
                if _is_article_continuation(el, self._densest)
            }
        for element in self._elements:
            inherited = regions[element.parent]
            regions.setdefault(
                element,
                (
                    "headline"
                    if element.name == "h1" and inherited == regions[None]
                    else inherited
                ),
            )
        return [
            Token(regions[element], element.zone, *rest)
            for element, *rest in self._pieces
        ]

    def _add_text(self, raw_text: str) -> None:
        if raw_text:
            text = html.unescape(raw_text)
            element = self._open[-1]
            n_words = len(text.split())
            element.own_words += n_words
            self._pieces.append((element, element.block.name, text, n_words))

    def _add_tag(self, name: str, closing: str, attributes: str) -> None:
        if closing:
            element = self._close(name) if self._open_names[name] else self._open[-1]
        else:
            if (
                name in _BLOCK_TAGS
                and name != "br"
                and self._open[-1].block.name == "p"
            ):
                self._close("p")
            for unclosed in (self._open[-1], self._open[-1].block):
                if unclosed.name in _IMPLIED_END_TAGS.get(name, ()):
                    self._close(unclosed.name)
                    break
            element = _Element(name, attributes, self._open[-1])
            self._elements.append(element)
            if (
                name not in _VOID_TAGS
                and not attributes.endswith(('"/', "'/", " /"))
                and attributes != "/"
            ):
                self._open.append(element)
                self._open_names[name] += 1
        self._pieces.append(
            (element, closing + name if name in _BLOCK_TAGS else "inline", None, 0)
        )

    def _close(self, name: str) -> _Element:
        while True:
            element = self._open.pop()
            self._open_names[element.name] -= 1
            if element.name == name:
                return element

    def _find_zones(self) -> None:
        root, *descendants = self._elements
        for element in reversed(self._elements):
            element.words += element.own_words
            element.link_words += element.own_words * element.in_link
            if parent := element.parent:
                parent.words += element.words
                parent.link_words += element.link_words
                parent.has_headline |= element.has_headline
                parent.has_main |= element.has_main
                parent.has_blocks |= element.has_blocks or element.name in _BLOCK_TAGS
        for element in descendants:
            if element.parent.zone == "furniture" or _is_boilerplate(
                element, root.words
            ):
                element.zone = "furniture"
            elif (
                element.block is element
                and 0 < element.words == element.link_words
                and not element.has_headline
            ):
                element.zone = "furniture" if element.name == "div" else "links"
            else:
                element.zone = element.parent.zone

    def _find_densest(self) -> _Element:
        """Return the element whose paragraphs contain the most prose."""
        for element in reversed(self._elements):
            prose_words = element.own_words * (element.zone == "prose")
            element.prose_words += prose_words
            if element.parent:
                element.parent.prose_words += element.prose_words
            container = element.holder
            container.density += prose_words
            if container.parent:
                container.parent.block.density += prose_words / 2
        bonuses = {el: _HEADLINE_BONUS for el in self._elements if el.has_headline}
        bonuses[self._find_opening()] = _OPENING_BONUS
        return max(self._elements, key=lambda el: el.density * bonuses.get(el, 1))

    def _find_opening(self) -> _Element | None:
        """Return the container where a lead paragraph, not just a byline, follows the longest <h1> (or else <h2>)."""
        prose_elements = [
            element
            for element, _, _, n_words in self._pieces
            if n_words and element.zone == "prose"
        ]
        headings = [
            element for element in prose_elements if element.block.name in ("h1", "h2")
        ]
        if not headings:
            return None
        heading = max(headings, key=lambda el: (el.block.has_headline, el.block.words))
        following = (
            el
            for el in prose_elements[prose_elements.index(heading) :]
            if el.block is not heading.block
        )
        lead = next((el for el in following if el.block.words >= _LEAD_WORDS), None)
        return lead.holder if lead and lead.holder is heading.holder else None

    def _find_marked(self, name: str) -> _Element | None:
        """Return the best `name` element by headline, then prose count. Skip teasers (no headline and little prose)."""
        matching = (el for el in self._elements if el.name == name and el.prose_words)
        candidates = (
            el
            for el in matching
            if el.has_headline or 2 * el.prose_words >= self._densest.density
        )
        return max(
            candidates, key=lambda el: (el.has_headline, el.prose_words), default=None
        )


def _is_boilerplate(element: _Element, page_words: int) -> bool:
    """Return whether the tag or attributes indicate boilerplate, exempting page wrappers and the article's header."""
    if element.name in ("html", "body") or element.has_main:
        return False
    if element.has_headline and (element.in_article or 2 * element.words > page_words):
        return False
    return (
        element.hidden
        or element.name in _BOILERPLATE_TAGS
        or bool(_BOILERPLATE_NAME_PATTERN.search(element.naming))
    )


def _is_article_continuation(element: _Element, densest: _Element) -> bool:
    """Return whether `element` is `densest` or a matching sibling; articles can span sections or same-class siblings."""
    is_matching_sibling = element.parent is densest.parent and (
        element.name,
        element.naming,
    ) == (densest.name, densest.naming)
    return element is densest or (
        is_matching_sibling and (densest.name == "section" or bool(densest.naming))
    )
