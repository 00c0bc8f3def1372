"""The main text of web pages, by composite text density.

Every block of a page has a density: its characters for each tag, lowered by the share of its text
that lies in links. Prose is dense, menus are not. The block whose children have the greatest sum of
densities holds the article. What stands beside the way from it up to the page's body joins it when it
is a heading or a block of blocks, and at least as dense as the least dense block on that way. That
keeps titles and further sections that lie outside the densest part.

Elements that say themselves that they are no content (scripts, menus, forms, adverts, comments of
readers and the like) are left out before densities are compared. Bold text, spans, breaks and
the like belong to the block around them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegrid.llm.words import slices

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that are part of the text line around them.
PHRASES = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var".split()
)
HEAD_ONLY = frozenset("base basefont link meta noscript script style template title".split())
# Elements whose content is text for programs, up to their end tag.
RAW = frozenset("script style textarea title noscript iframe noembed noframes xmp".split())
NO_CONTENT = frozenset(
    "head nav footer aside form script style template noscript iframe object noembed noframes button select textarea title svg math canvas audio video menu dialog".split()
)
NO_CONTENT_ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog alert menu menubar toolbar form".split())
# Words in an element's class or id that mark it as no part of the article.
NO_CONTENT_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer gdpr masthead"
    " menu modal nav navbar navigation newsletter notice pager pagination popup promo related share sharing sidebar signup social sponsor sponsored"
    " subscribe toolbar widget".split()
)
ARTICLE = frozenset(("html", "body", "main", "article"))
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
# An open element of the first kind ends where one of its second kind starts, unless a third one lies between.
ENDED_BY = {
    "li": (frozenset(("li",)), frozenset(("ul", "ol", "menu"))),
    "dt": (frozenset(("dt", "dd")), frozenset(("dl",))),
    "dd": (frozenset(("dt", "dd")), frozenset(("dl",))),
    "tr": (frozenset(("tr", "td", "th")), frozenset(("table",))),
    "td": (frozenset(("td", "th")), frozenset(("table", "tr"))),
    "th": (frozenset(("td", "th")), frozenset(("table", "tr"))),
    "option": (frozenset(("option",)), frozenset(("select",))),
}

_TAG = re.compile(
    r"<(?:!--(?:-?>|.*?(?:--!?>|\Z))|[!?][^>]*+>?|/([a-zA-Z][^\s/>]*+)[^>]*+>?"
    r"""|([a-zA-Z][^\s/>]*+)((?:[^>"'<]++|"[^"<]*+"|'[^'<]*+')*+(?=>|\Z)|[^>]*+)>?)""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""\b(class|id|role|hidden|aria-hidden)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""", re.IGNORECASE)
_WORD = re.compile(r"[a-z]+")
_END_OF = {name: re.compile(rf"</{name}(?=[\s/>]|\Z)", re.IGNORECASE) for name in RAW}


class Page:
    """The elements of one page in page order, with the text that each holds directly."""

    def __init__(self, html: str):
        self.parents, self.names, self.left_out = [-1], ["page"], [False]
        self.texts: list[tuple[int, str]] = []
        self._open, self._counts = [0], {}
        end = 0
        for start, stop, name, attributes, closes in self._tags(html):
            if start > end:
                self._text(html[end:start])
            end = stop
            if closes:
                self._close(name)
            elif name:
                self._start(name, attributes)
        self._text(html[end:])

    @staticmethod
    def _tags(html: str) -> Iterator[tuple[int, int, str, str, bool]]:
        at = 0
        while found := _TAG.search(html, at):
            closing, name, attributes = found.groups()
            at = found.end()
            yield found.start(), at, (closing or name or "").lower(), attributes or "", closing is not None
            if name and name.lower() in RAW:
                after = _END_OF[name.lower()].search(html, at)
                # Without an end tag, everything that follows is the element's.
                end = after.start() if after else len(html)
                yield end, end, "", "", False
                at = end

    def _text(self, text: str) -> None:
        node = self._open[-1]
        if text and not self.left_out[node]:
            self.texts.append((node, unescape(text)))

    def _break(self) -> None:
        self.texts.append((self._open[-1], " "))

    def _pop_to(self, depth: int) -> None:
        for node in self._open[depth:]:
            self._counts[self.names[node]] -= 1
        del self._open[depth:]

    def _close(self, name: str, within: frozenset[str] | None = None) -> None:
        """End the innermost open element of this name; an inline one or a paragraph only within its block."""
        if name not in PHRASES:
            self._break()
        if not self._counts.get(name):
            return
        for depth in range(len(self._open) - 1, 0, -1):
            held = self.names[self._open[depth]]
            if held == name:
                self._pop_to(depth)
                break
            if (within and held in within) or (name in PHRASES or name == "p") and held not in PHRASES:
                return
        if name not in PHRASES:
            self._break()

    def _start(self, name: str, attributes: str) -> None:
        if name == "br":
            self._break()
        if name in VOID and name != "hr":
            return
        if name not in PHRASES:
            if self._counts.get("head") and name not in HEAD_ONLY and name != "head":
                self._close("head")
            self._close("p")
            ended, scope = ENDED_BY.get(name, ((), None))
            for other in ended:
                self._close(other, scope)
            self._break()
        if name == "hr":
            return
        self.parents.append(self._open[-1])
        self.names.append(name)
        self.left_out.append(self.left_out[self._open[-1]] or self._is_no_content(name, attributes))
        self._open.append(len(self.names) - 1)
        self._counts[name] = self._counts.get(name, 0) + 1

    def _is_no_content(self, name: str, attributes: str) -> bool:
        if name in NO_CONTENT:
            return True
        if name == "header" and not (self._counts.get("article") or self._counts.get("main")):
            return True
        if name in ARTICLE or not attributes:
            return False
        for key, value in _ATTRIBUTE.findall(attributes):
            key, value = key.lower(), value.strip("\"'").lower()
            if key == "hidden" or key == "aria-hidden" and value == "true" or key == "role" and value in NO_CONTENT_ROLES:
                return True
            if key in ("class", "id") and not NO_CONTENT_WORDS.isdisjoint(_WORD.findall(value)):
                return True
        return False

    def densities(self) -> tuple[list[int], list[float], list[float]]:
        """For each element: the block that it belongs to, that block's density and the sum over its children.

        Text that a block holds directly counts as one more child.
        """
        n = len(self.names)
        block = list(range(n))
        in_link = [False] * n
        # Characters, tags, characters in links and link tags: first of a block's own text, then of all it holds.
        held = [[0, 0, 0, 0] for _ in range(n)]
        for i in range(1, n):
            up = self.parents[i]
            in_link[i] = in_link[up] or self.names[i] == "a"
            if self.names[i] in PHRASES:
                block[i] = block[up]
                if self.names[i] == "a" and not self.left_out[i]:
                    held[block[i]][1] += 1
                    held[block[i]][3] += 1
        for node, text in self.texts:
            size = len(text.strip())
            held[block[node]][0] += size
            if in_link[node]:
                held[block[node]][2] += size
        own = [tuple(counts) for counts in held]
        for i in range(n - 1, 0, -1):
            if block[i] == i and not self.left_out[i]:
                above = held[block[self.parents[i]]]
                for k, count in enumerate(held[i]):
                    above[k] += count
                above[1] += 1
        in_links = max(held[0][2], 1) / max(held[0][0], 1)

        def density(chars: int, tags: int, link_chars: int, link_tags: int) -> float:
            if not chars:
                return 0.0
            tags, linked, link_tags = max(tags, 1), max(link_chars, 1), max(link_tags, 1)
            base = log(chars * linked / max(chars - link_chars, 1) + in_links * chars + e)
            return chars / tags * max(log(chars / linked * tags / link_tags), 0.0) / log(base)

        densities, sums = [0.0] * n, [density(*counts) for counts in own]
        for i in range(n - 1, -1, -1):
            if block[i] == i:
                densities[i] = density(*held[i])
                if i:
                    sums[block[self.parents[i]]] += densities[i]
        return block, densities, sums

    def main_text(self) -> str:
        """The text of the article, white space as single blanks."""
        if not self.texts:
            return ""
        block, density, sums = self.densities()
        best = max(range(len(sums)), key=sums.__getitem__)
        way, node = {best}, best
        least = density[best]
        while node:
            node = block[self.parents[node]]
            way.add(node)
            least = min(least, density[node] or least)
        has_blocks = {block[self.parents[i]] for i in range(1, len(block)) if block[i] == i}
        chosen = [False] * len(block)
        chosen[best] = True
        for i in range(1, len(block)):
            up = self.parents[i]
            beside = block[i] == i and block[up] in way and i not in way and density[i] >= least
            chosen[i] = chosen[i] or chosen[up] or beside and (self.names[i] in HEADINGS or i in has_blocks)
        return " ".join("".join(text if chosen[node] else " " for node, text in self.texts).split())


def main_text(html: str | None) -> str:
    """The article of one page; an empty text if it has none."""
    return Page(html).main_text() if html else ""


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "_html"):
            texts = [main_text(html) for html in part.column("_html").to_pylist()]
            at = part.schema.get_field_index("_html")
            columns = [pa.array(texts, pa.string()) if i == at else part.column(i) for i in range(part.num_columns)]
            yield pa.RecordBatch.from_arrays(columns, part.schema.names)


def extract_text(pages: DataFrame, html_column: str = "html", text_column: str = "text") -> DataFrame:
    """``pages`` with ``text_column``, the main text of each page, in place of its HTML.

    Character references are decoded and white space becomes single blanks. Nothing of the article is cut.

    Defined cases: a null or empty page, and one without any text, gives an empty text; tags that are
    never closed or never opened are read as browsers do; a page without a body is its own body;
    of equally dense blocks the first is taken. Repeated rows stay; other columns are carried along,
    except that an existing ``text_column`` is replaced.
    """
    others = [name for name in pages.columns if name not in (html_column, text_column)]
    named = pages.select(*[F.col(f"`{name}`") for name in others], F.col(html_column).alias("_html"))
    schema = ", ".join(f"`{name}` {kind}" for name, kind in named.dtypes)
    return named.mapInArrow(_extract, schema).withColumnRenamed("_html", text_column)
