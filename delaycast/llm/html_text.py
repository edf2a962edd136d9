"""Main text of web pages by tree scoring.

The page is read into a tree of elements with the text blocks they hold.
Every paragraph earns points for its length and its commas and passes them to
its ancestors, fewer with each level.  An element's points are discounted by
the share of its text that is link text.  The best element is the article's
container.  Inside an article or main element, that whole element is kept.
Elsewhere the container is kept together with the siblings that score well and
with headings and texts beside it that are not mostly links.

Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and
reader comments are left out by element, role or class name.  A layout may
use the same names around the whole page (a form, or a wrapper called
``has-sidebar``), or never close its menu.  So an element that holds every article
of the page, or most of its text where there is no article, is not left out.

The time taken grows with the page's length, however deep its elements nest.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Elements whose text is never shown as text of the page.
_HIDDEN = frozenset("script style noscript template head title select textarea iframe object svg canvas".split())
# Elements that hold page furniture, unless they hold the article.
_FURNITURE_TAGS = frozenset("nav footer aside form button dialog menu".split())
_IN_HEAD = frozenset("base link meta noscript script style template title".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
_PARAGRAPHS = frozenset("p pre td blockquote".split())
# Elements whose text is kept beside the article's container whatever its length.
_TEXTS = _PARAGRAPHS | frozenset("h1 h2 h3 h4 h5 h6 li dt dd th figcaption".split())
_ARTICLE = frozenset("article main".split())
# An open element of the second kind ends when one of the first kind begins.
_ENDS = {"li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th", "option": "option"}
_ENDS = {tag: frozenset(ended.split()) for tag, ended in _ENDS.items()}
_PARAGRAPH_ENDS = frozenset("p")
_ITEMS = frozenset("p td th li dd dt".split())
_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert form menu menubar".split())
# Words in class names and ids of page furniture.
_FURNITURE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|gdpr|masthead|menu|modal|nav"
    r"|navbar|navigation|newsletter|notice|overlay|pagination|pager|popup|promo\w*|related|share|sharing|sidebar|social|sponsor\w*"
    r"|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.IGNORECASE,
)
_COMMENTS = re.compile(r"(?:^|[\s_-])(?:comments?|disqus)(?:$|[\s_-])", re.IGNORECASE)
_SHORTEST_PARAGRAPH = 25
_ARTICLE_BONUS = 25.0
_SIBLING_SHARE = 0.2
# Ancestors a paragraph gives points to; further ones would get next to nothing.
_LEVELS = 12
# Share of a page's text from which on an element around it is no furniture: by its
# kind (a menu never closed, a form around the page) and by its names.  Others never hold the article.
_HOLDING_TEXT = {"nav": 0.5, "form": 0.5, "header": 0.5, "div": 0.9, "section": 0.9, "td": 0.9, "table": 0.9}


class _Element:
    """An element; ``block`` is the nearest element around text that is no mere inline mark-up."""

    __slots__ = ("tag", "parent", "block", "hidden", "furniture", "in_article", "in_comments", "points", "chars", "link_chars", "articles")

    def __init__(self, tag: str, parent: _Element | None, hidden: bool = False, furniture: bool = False, comments: bool = False) -> None:
        self.tag, self.parent, self.furniture = tag, parent, furniture
        self.block = parent.block if parent and tag in _INLINE else self
        self.hidden = hidden or bool(parent and parent.hidden)
        self.in_article = tag in _ARTICLE or bool(parent and parent.in_article)
        self.in_comments = comments or bool(parent and parent.in_comments)
        self.points, self.chars, self.link_chars = 0.0, 0, 0
        self.articles = int(tag in _ARTICLE and not self.in_comments)


class _Page(HTMLParser):
    """Builds the element tree and the list of text blocks with the element each belongs to."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.here = _Element("html", None)
        self.elements = [self.root]
        self.blocks: list[tuple[_Element, str, int]] = []
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._holder = self.root
        self._link_chars = 0

    def _end_block(self) -> None:
        if self._pieces:
            text = " ".join("".join(self._pieces).split())
            if text:
                self.blocks.append((self._holder, text, min(self._link_chars, len(text))))
            self._pieces = []
        self._link_chars = 0

    def _close(self, element: _Element) -> None:
        """Close ``element`` and all that is open inside it."""
        while True:
            last = self.here
            if last.tag not in _INLINE:
                self._end_block()
            self._open[last.tag] -= 1
            self.here = last.parent or self.root
            if last is element:
                return

    def _close_head(self) -> None:
        """The head ends where the first content of the page begins, with or without its end tag."""
        if self._open["head"] and self.here.tag == "head":
            self._close(self.here)

    def _close_ended(self, tag: str) -> None:
        """Close the element that ends because one of kind ``tag`` begins."""
        ended = _ENDS.get(tag, _PARAGRAPH_ENDS)
        if not any(self._open[t] for t in ended):
            return
        element = self.here.block
        while element is not None and element.tag not in ended:
            if element.tag not in _ITEMS:
                return
            element = element.parent and element.parent.block
        if element is not None:
            self._close(element)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in _IN_HEAD:
            self._close_head()
        if tag in _VOID:
            if tag in ("br", "hr"):
                self._pieces.append(" ")
            return
        if tag in ("html", "body"):
            return
        if tag not in _INLINE:
            self._close_ended(tag)
            self._end_block()
        names = " ".join(value for name, value in attrs if value and name in ("class", "id"))
        role = next((value for name, value in attrs if name == "role"), None)
        furniture = tag in _FURNITURE_TAGS or role in _ROLES or (tag == "header" and not self.here.in_article)
        furniture = furniture or bool(names and tag not in _ARTICLE and _FURNITURE.search(names))
        comments = bool(names and _COMMENTS.search(names)) and tag not in _ARTICLE
        self.here = _Element(tag, self.here, tag in _HIDDEN, furniture, comments)
        self.elements.append(self.here)
        self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._open[tag]:
            element = self.here
            while element.tag != tag:
                element = element.parent
            self._close(element)

    def handle_data(self, data: str) -> None:
        if self.here.tag == "head" and data.strip():
            self._close_head()
        if self.here.hidden:
            return
        if not self._pieces:
            self._holder = self.here.block
        self._pieces.append(data)
        if self._open["a"]:
            self._link_chars += len(data)

    def close(self) -> None:
        super().close()
        self._end_block()


def _measure(page: _Page) -> None:
    """Give every element the amounts of text and link text in it and the number of articles."""
    for holder, text, link_chars in page.blocks:
        holder.chars += len(text)
        holder.link_chars += link_chars
    for element in reversed(page.elements[1:]):
        element.parent.chars += element.chars
        element.parent.link_chars += element.link_chars
        element.parent.articles += element.articles


def _drop_furniture(page: _Page) -> None:
    """Hide page furniture and its text, and leave only link texts out of what merely looks like it."""
    whole = page.root
    text = max(whole.chars - whole.link_chars, 1)
    holds_article = set()
    for element in page.elements[1:]:
        if element.furniture and not element.hidden:
            if whole.articles:
                spared = element.articles == whole.articles
            else:
                least = _HOLDING_TEXT.get(element.tag, 1.0) * text
                spared = text >= _SHORTEST_PARAGRAPH and element.chars - element.link_chars > least
            if spared:
                holds_article.add(element)
            else:
                element.hidden = True
        element.hidden = element.hidden or element.parent.hidden
        if element.parent in holds_article and element.tag not in _ARTICLE:
            holds_article.add(element)
    page.blocks = [
        (holder, text, link_chars)
        for holder, text, link_chars in page.blocks
        if not holder.hidden and not (holder in holds_article and link_chars == len(text))
    ]
    for element in page.elements:
        element.chars = element.link_chars = 0


def _score(page: _Page) -> None:
    """Give every element its points."""
    for holder, text, _ in page.blocks:
        if len(text) < _SHORTEST_PARAGRAPH or holder.tag in ("li", "h1", "h2", "h3"):
            continue
        points = 1.0 + text.count(",") + min(len(text) / 100, 3.0)
        element = holder.parent if holder.tag in _PARAGRAPHS and holder.parent else holder
        for level in range(1, _LEVELS + 1):
            element.points += points / level
            element = element.parent
            if element is None:
                break
    for element in page.elements:
        if element.tag in _ARTICLE:
            element.points += _ARTICLE_BONUS
        element.points *= 1 - element.link_chars / max(element.chars, 1)


def main_text(html: str | None) -> str:
    """The article text of one page: its blocks in page order, joined by line breaks.

    White space inside a block is one space.  A null or empty page, and one
    without text outside its furniture, gives the empty text.
    """
    page = _Page()
    page.feed(html or "")
    page.close()
    _measure(page)
    _drop_furniture(page)
    if not page.blocks:
        return ""
    _measure(page)
    _score(page)
    best = max((e for e in page.elements if e.chars and e.tag not in _PARAGRAPHS), key=lambda e: e.points)
    if best.in_article:
        while best.tag not in _ARTICLE:
            best = best.parent

    # For each element the container or the sibling of it that it lies in.
    within: dict[_Element, _Element | None] = {}
    for element in page.elements:
        beside = element is best or (element.parent is best.parent and best.parent is not None)
        within[element] = element if beside else within.get(element.parent)

    def kept(holder: _Element) -> bool:
        part = within[holder]
        if part is None or part is best:
            return part is best
        if holder.tag in _TEXTS and part.link_chars * 4 < part.chars:
            return True
        return part.tag not in _PARAGRAPHS and part.points >= max(10.0, _SIBLING_SHARE * best.points)

    return "\n".join(text for holder, text, _ in page.blocks if kept(holder))


def main_text_column(html: str) -> Column:
    """The main text of a column of pages."""

    @F.arrow_udf("string")
    def extracted(pages: pa.Array) -> pa.Array:
        return pa.array((main_text(page.as_py()) for page in pages), pa.string())

    return extracted.asNondeterministic()(F.col(html))
