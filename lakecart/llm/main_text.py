"""Main text of web pages by tree scoring.

Paragraphs earn points for their length and commas and pass them to their
ancestors, half as much with every level; the share of a paragraph's text that
is links takes its points away.  The element with the most points holds the
article.  Where it lies inside an ``article`` or ``main`` element that element
is taken whole; otherwise its siblings are kept as well, unless they are mostly
links.  Parts that say by tag, role, class or id that they are menus, notices,
adverts, forms or reader comments do not count.  Two kinds only seem to be such
parts: frames, which are named after a part beside the article but hold most of
the page's text, and headers inside the article, which hold its title.

Pages are parsed one at a time inside Arrow batches, without any shuffle.  What an
element holds is added up in one pass over all elements, so time grows with the
page's length, however deep it is nested.

Defined results: a NULL or empty page, and one without running text, gives an
empty text; where all text is links, only an ``article`` or ``main`` element counts; broken and cut-off markup is read as far as it goes; repeated rows
are extracted once each.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

_SKIP_TAGS = frozenset(
    "nav footer aside form script style noscript template iframe svg button select textarea head menu dialog".split()
)
_SKIP_ROLES = frozenset("navigation banner contentinfo complementary search alert dialog menu form".split())
# Words of class and id values that mark parts outside the article.
_SKIP_NAMES = frozenset(
    "ad ads advert advertisement adverts adsense sponsored sponsor promo banner sidebar comment comments disqus cookie "
    "cookies consent gdpr notice nav navbar navigation menu footer header masthead breadcrumb breadcrumbs share sharing "
    "social related newsletter subscribe popup modal widget login signup pagination pager".split()
)
# Those of them that frames round the article are named after as well, and those for headers.
_FRAME_NAMES = frozenset(
    "ad ads banner sidebar nav navbar navigation menu footer header masthead breadcrumb breadcrumbs share sharing social "
    "widget pagination pager".split()
)
_HEADER_NAMES = frozenset(("header", "masthead"))
# A class such as has-sidebar tells what is beside or inside an element, not what it is.
_ABOUT_OTHERS = frozenset("has with no without".split())
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr img br input".split()
)
_VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_WHOLE_TAGS = ("article", "main")
_HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
# Elements that a new one of the same kind ends, and the elements that keep them apart.
_ENDS = {
    "li": (("li",), ("ul", "ol")), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)),
    "tr": (("tr",), ("table",)), "td": (("td", "th"), ("tr", "table")), "th": (("td", "th"), ("tr", "table")),
    "option": (("option",), ("select",)),
}

# Siblings of the best element stay if they earned this share of its points, or if no more than this share is links.
SIBLING_SHARE = 0.2
LINK_SHARE = 0.5


def _clutter_names(value: str) -> set[str]:
    """The words of a class or id value that name a part outside the article."""
    parts = [re.split("[_-]+", name) for name in value.lower().split()]
    return {word for words in parts if words[0] not in _ABOUT_OTHERS for word in words if word in _SKIP_NAMES}


class _Node:
    __slots__ = (
        "tag", "parent", "skip", "names", "points", "held", "titled", "chars", "linked", "block", "whole", "clutter", "top"
    )

    def __init__(self, tag: str, parent: _Node | None, skip: bool, names: set[str] = frozenset()):
        self.tag, self.parent, self.skip, self.names, self.points = tag, parent, skip, names, 0.0
        # Of all text inside: its points, whether a page title is among it, its length and that of its links.
        self.held, self.titled, self.chars, self.linked = 0.0, False, 0, 0
        # The innermost element round its text that is no part of a line, and the outermost article.
        self.block = parent.block if parent and tag in _INLINE_TAGS else self
        self.whole = parent and parent.whole or (self if tag in _WHOLE_TAGS else None)
        # Names of the parts outside the article that it is in, and the best element or sibling of it that it is in.
        self.clutter, self.top = frozenset(), None

    def ancestors(self):
        node = self
        while node is not None:
            yield node
            node = node.parent


class _Page(HTMLParser):
    """Blocks of text in page order: (element, pieces, characters inside links)."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [_Node("", None, False)]
        self.nodes = self.open[:]
        self.count: dict[str, int] = {}
        self.blocks: list[list] = []
        self.fresh = True
        self.links = 0

    def _close(self, tags: tuple[str, ...], until: tuple[str, ...] = ()) -> None:
        if not any(map(self.count.get, tags)):
            return
        for at in range(len(self.open) - 1, 0, -1):
            tag = self.open[at].tag
            if tag in tags:
                for node in self.open[at:]:
                    self.count[node.tag] -= 1
                    self.links -= node.tag == "a"
                del self.open[at:]
                return
            if tag in until:
                return

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.handle_data(" ")
        if tag not in _INLINE_TAGS:
            self.fresh = True
            self._close(("p", *_HEADINGS), ("article", "main", "section", "div", "td", "li", "button", "blockquote"))
        if tag in _ENDS:
            self._close(*_ENDS[tag])
        if tag in _VOID_TAGS:
            return
        parent = self.open[-1]
        skip = parent.skip or tag in _SKIP_TAGS
        names = {"header"} if tag == "header" else set()
        if not skip and attrs and tag not in ("html", "body", "main"):
            for name, value in attrs:
                if name in ("class", "id") and value:
                    names |= _clutter_names(value)
                elif name == "role":
                    skip = skip or (value or "").lower() in _SKIP_ROLES
        if names and names <= _HEADER_NAMES and parent.whole:
            names = set()
        # Elements inside a line are too small to be frames.
        skip = skip or bool(names) and tag in _INLINE_TAGS
        self.open.append(_Node(tag, parent, skip, names))
        self.nodes.append(self.open[-1])
        self.count[tag] = self.count.get(tag, 0) + 1
        self.links += tag == "a"

    def handle_endtag(self, tag):
        if tag not in _INLINE_TAGS:
            self.fresh = True
        self._close((tag,))

    def handle_data(self, data):
        node = self.open[-1]
        if node.skip:
            return
        if self.fresh or not self.blocks:
            if not data.strip():
                return
            self.blocks.append([node.block, [], 0])
            self.fresh = False
        block = self.blocks[-1]
        block[1].append(data)
        if self.links:
            block[2] += len(data)


def main_text(html: str | None) -> str:
    """The article of one page, its blocks joined by blank lines."""
    html = html or ""
    cut = html.rfind("<")
    if cut > html.rfind(">") and re.match("[A-Za-z/!]", html[cut + 1 :]):
        html = html[:cut]  # a tag that the page breaks off in
    page = _Page()
    page.feed(html)
    page.close()
    blocks = []
    for node, pieces, linked in page.blocks:
        text = " ".join("".join(pieces).split())
        if not text:
            continue
        points = (1 + text.count(",") + min(len(text) / 100, 3)) * max(0.0, 1 - linked / len(text))
        blocks.append((node, text, points))
        node.held += points
        node.titled = node.titled or node.tag == "h1"
        node.chars += len(text)
        node.linked += linked
    # Elements are listed after those round them, so sums go up in one pass and names down in another.
    for node in reversed(page.nodes[1:]):
        up = node.parent
        up.held += node.held
        up.titled = up.titled or node.titled
        up.chars += node.chars
        up.linked += node.linked
    most = page.nodes[0].held / 2
    for node in page.nodes[1:]:
        node.clutter = node.parent.clutter
        if node.names and not (node.held > most and (node.titled or node.names <= _FRAME_NAMES)):
            node.clutter = node.clutter | node.names

    blocks = [(node, text, points, node.clutter) for node, text, points in blocks]
    scored = []
    for node, _, points, names in blocks:
        if names:
            continue
        # A paragraph passes its points on; text that stands in a container directly counts for it.
        holder = node.parent if node.tag in ("p", "pre", "blockquote", *_HEADINGS) and node.parent else node
        for up in holder.ancestors():
            up.points += points
            points /= 2
            scored.append(up)
            if points < 0.01:
                break
    best = max(scored, key=lambda n: n.points, default=None)
    if best is None or best.points <= 0:
        # All text is links: they are the article where the page says so.
        whole = next((n.whole for n, _, _, names in blocks if n.whole and not names), None)
        if whole is None:
            return ""
    else:
        whole = best.whole
    if whole:
        return "\n\n".join(t for n, t, _, names in blocks if not names and n.whole is whole)
    least = SIBLING_SHARE * best.points

    for node in page.nodes:
        beside = node.parent is not None and node.parent is best.parent
        node.top = node if node is best or beside else node.parent and node.parent.top

    def stays(node: _Node, names: set[str]) -> bool:
        a = node.top
        if a is best:
            # A header inside the article has its title; one of the whole page does not.
            return not names or names <= _HEADER_NAMES and best.tag not in ("", "html", "body")
        few_links = a is not None and a.linked <= LINK_SHARE * a.chars
        return a is not None and not names and (a.points >= least or few_links or a.tag in ("p", *_HEADINGS))

    return "\n\n".join(t for n, t, _, names in blocks if stays(n, names))


@F.pandas_udf(StringType())
def _main_text(html: pd.Series) -> pd.Series:
    return html.map(main_text)


def extract_main_text(pages: DataFrame, *, html_col: str = "html") -> DataFrame:
    """Replace the page source in ``html_col`` by ``text`` (the article) and ``n_chars`` (its code points)."""
    others = [c for c in pages.columns if c not in (html_col, "text", "n_chars")]
    return pages.select(*others, _main_text(F.col(html_col)).alias("text")).withColumn(
        "n_chars", F.length("text").cast("long")
    )
