"""Main text of web pages.

Parser events give a page's blocks of text. Prose has much text per tag and
menus have little, so each block's ratio of text to tags is smoothed over its
neighbours with a Gaussian, and the logarithms of the ratios are split into two
clusters. The blocks of the upper cluster show where the article is: in the
innermost element around all of them and the page's title, or the ``article`` or
``main`` around that. Every block of that element belongs to it, short ones too,
except for parts marked as something else.

A mark, such as ``sidebar`` in a class, is evidence only. It doesn't hide an
element around the title, around all ``article`` and ``main`` elements or around
most of the prose, and a word that would hide most of a page's prose in several
elements says nothing on that page.

Only where no ``article`` or ``main``
bounds the text, blocks of nothing but links are taken for menus if they are
outside the element that holds most of the prose.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.batches import id_and_text, text_parts

#: Elements whose edges end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements that never hold article text.
ASIDE = frozenset(
    "aside button dialog footer form head iframe nav noscript object script select style svg template textarea title".split()
)
#: Words in a class, id or role that mark a part as no article text.
MARKS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary "
    "contentinfo cookie cookies disqus footer header menu nav navbar navigation newsletter notice notices popup promo "
    "promotion related replies share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: Marks of parts that can well have more prose than the article.
DISCUSSION = frozenset("comment comments disqus replies".split())
#: Words after one of these in a class say what the page has, not what the element is.
MODIFIERS = frozenset("has hide no show with without".split())
#: Before ``header``, these name a part of the text.
PARTS = frozenset("article chapter content entry post section story".split())
#: Elements that no class, id or role hides.
UNMARKED = frozenset("body article main header p h1 h2 h3 h4 h5 h6".split())
# HTML lets these end without an end tag when the next one starts: for each start
# tag, the open elements that it ends and those that it doesn't look beyond.
_ITEMS = [("li", "li", ""), ("dt dd", "dt dd", ""), ("td th", "td th", "tr table")]
_ITEMS += [("tr", "tr td th caption", "table"), ("thead tbody tfoot", "thead tbody tfoot tr td th caption", "table")]
_ENDS = {
    tag: (frozenset(ended.split()), frozenset(bounds.split()) or (BLOCKS | ASIDE) - {"address", "div", *ended.split()})
    for tags, ended, bounds in _ITEMS
    for tag in tags.split()
}
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_NAMES = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_KERNEL = np.exp(-0.5 * (np.arange(-3, 4) / 1.5) ** 2)


@dataclass
class Block:
    text: str
    tags: int
    elements: tuple[int, ...]
    only_links: bool


def _marks(attrs: list[tuple[str, str | None]]) -> frozenset[str]:
    """Words in MARKS among an element's classes, id and role."""
    found: set[str] = set()
    for key, value in attrs:
        if key in ("class", "id", "role"):
            for name in (value or "").split():
                words = list(takewhile(lambda w: w not in MODIFIERS, map(str.lower, _NAMES.findall(name))))
                found.update(w for k, w in enumerate(words) if w != "header" or PARTS.isdisjoint(words[:k]))
    return MARKS & found


class _Blocks(HTMLParser):
    """Collects a page's blocks, each with its number of tags and the elements
    around it. ``names`` has the tag of every element by its number, and
    ``marks`` the marks of those that have any."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.names = [""]
        self.marks: dict[int, frozenset[str]] = {}
        self._open: list[tuple[str, int, bool]] = []
        self._tags = self._hidden = 0
        self._in_link = False
        self._only_links = True
        self._text: list[str] = []

    def _end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            self.blocks.append(Block(text, self._tags, tuple(n for _, n, _ in self._open), self._only_links))
            self._tags = 0
        self._text.clear()
        self._only_links = True

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._tags += 1
        if tag in BLOCKS:
            self._end_block()
            self._close("head")
            if tag in _ENDS:
                self._end_items(*_ENDS[tag])
        elif tag == "br":
            self._text.append(" ")
        elif tag == "a":
            self._in_link = any(key == "href" for key, _ in attrs)
        if tag in _VOID or tag == "p" or not (tag in BLOCKS or tag in ASIDE):
            return
        in_article = any(name in ("article", "main") for name, _, _ in self._open)
        apart = tag in ASIDE or (tag == "header" and not in_article)
        marks = frozenset() if tag in UNMARKED else _marks(attrs) - ({"header"} if in_article else set())
        if marks:
            self.marks[len(self.names)] = marks
        self._open.append((tag, len(self.names), apart))
        self.names.append(tag)
        self._hidden += apart

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if tag in BLOCKS:
            self._end_block()
        elif tag == "a":
            self._in_link = False
        self._close(tag)

    def _end_items(self, ended: frozenset[str], bounds: frozenset[str]) -> None:
        first = len(self._open)
        for place in range(len(self._open) - 1, -1, -1):
            name = self._open[place][0]
            if name in ended:
                first = place
            elif name in bounds:
                break
        self._cut_back(first)

    def _close(self, tag: str) -> None:
        places = [place for place, (name, _, _) in enumerate(self._open) if name == tag]
        if places:
            self._cut_back(places[-1])

    def _cut_back(self, size: int) -> None:
        """Close all open elements but the outermost ``size``."""
        self._hidden -= sum(apart for _, _, apart in self._open[size:])
        del self._open[size:]

    def handle_data(self, data: str) -> None:
        if not self._hidden:
            self._text.append(data)
            self._only_links &= self._in_link or not any(map(str.isalnum, data))

    def close(self) -> None:
        super().close()
        self._end_block()


def _dense(blocks: list[Block]) -> np.ndarray:
    """Which blocks are prose: in the upper of two clusters of smoothed ratios,
    and not only for their neighbours' sake, or dense enough on their own."""
    ratio = np.log([len(b.text) / max(1, b.tags) for b in blocks])
    weights = np.convolve(np.ones(len(ratio)), _KERNEL)[3:-3]
    smooth = np.convolve(ratio, _KERNEL)[3:-3] / weights
    low, high = smooth.min(), smooth.max()
    upper = np.ones(len(smooth), bool)
    while low < high:
        now = smooth >= (low + high) / 2
        if (now == upper).all():
            break
        upper = now
        low, high = smooth[~upper].mean(), smooth[upper].mean()
    own = upper & (ratio >= (low + high) / 2) | (ratio >= high)
    return own if own.any() else upper


def _unmarked(page: _Blocks) -> list[Block]:
    """The blocks outside marked elements, as far as the marks can be right."""
    if not page.marks:
        return page.blocks
    marks = page.marks
    prose = [b for b, dense in zip(page.blocks, _dense(page.blocks)) if dense]
    total = sum(len(b.text) for b in prose)
    too_much = lambda words, chars: chars > total * (0.5 if DISCUSSION.isdisjoint(words) else 0.9)

    held: Counter[int] = Counter()
    for block in prose:
        held.update(dict.fromkeys(marks.keys() & set(block.elements), len(block.text)))
    shown = {element for element, chars in held.items() if too_much(marks[element], chars)}
    articles = []
    for block in page.blocks:
        for k, element in enumerate(block.elements):
            around = block.elements[:k]
            if page.names[element] == "h1":
                shown.update(around)
            elif page.names[element] in ("article", "main"):
                # Comments and teasers of other pages are often articles too.
                if all(marks[e].isdisjoint(DISCUSSION | {"related"}) for e in around if e in marks):
                    articles.append(around)
                break
    shown.update(_around(articles))

    hidden: Counter[str] = Counter()
    for block in prose:
        words = frozenset().union(*(marks[e] for e in block.elements if e in marks and e not in shown))
        hidden.update(dict.fromkeys(words, len(block.text)))
    void = {word for word, chars in hidden.items() if too_much({word}, chars)}
    hiding = {element for element, words in marks.items() if element not in shown and words - void}
    return [b for b in page.blocks if hiding.isdisjoint(b.elements)]


def _around(paths: Iterable[tuple[int, ...]]) -> tuple[int, ...]:
    """The elements that all paths have in common, from the outermost."""
    return tuple(os.path.commonprefix(list(paths)))


def _article(blocks: list[Block], names: list[str], most: float) -> list[Block]:
    """The blocks of the article among all blocks of a page."""
    prose = [b for b, dense in zip(blocks, _dense(blocks)) if dense]
    region = _around(b.elements for b in prose)
    bounds = [k for k, element in enumerate(region) if names[element] in ("article", "main")]
    region = region[: bounds[0] + 1] if bounds else region
    inside = lambda b: b.elements[: len(region)] == region
    titles = [b for b in blocks if any(names[element] == "h1" for element in b.elements)]
    if titles and not any(map(inside, titles)):
        region = _around([region, *(b.elements[:-1] for b in titles)])
    kept = [b for b in blocks if inside(b)]
    if any(names[element] in ("article", "main") for element in region):
        return kept
    size: Counter[int] = Counter()
    for block in prose:
        size.update(dict.fromkeys((0, *block.elements), len(block.text)))
    # Elements are numbered in page order, so an inner one has a larger number.
    core = max(element for element, chars in size.items() if chars >= most * size[0])
    bounded = lambda b: any(names[element] in ("article", "main", "h1") for element in b.elements)
    return [b for b in kept if not b.only_links or core in (0, *b.elements) or bounded(b)]


def extract(html: str | None, most: float = 0.7) -> str:
    """The article of a page, one line per block; empty if there is none."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    blocks = _unmarked(parser) if parser.blocks else []
    return "\n".join(b.text for b in _article(blocks, parser.names, most)) if blocks else ""


def extract_main_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """(id, text) for every page.

    White space inside a block becomes one space, and blocks are joined by one
    line break in page order. A null or empty page, and one without text
    outside elements such as ``nav``, gives an empty text. Broken markup is read as
    far as it goes. Repeated rows stay.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_parts(batches):
            yield pa.RecordBatch.from_arrays([ids, pa.array([extract(t) for t in texts], pa.string())], ["id", "text"])

    rows = id_and_text(pages, id_col, html_col)
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(read, f"id {kind}, text string").select(F.col("id").alias(id_col), "text")
