"""Main text of web pages.

A page is read as a flat list of text blocks. For each block a small decision tree looks at
its number of words and share of linked words, the same for its neighbours, and the kind of
page region it stands in. The tree is learned from the table of labelled blocks below.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements that begin and end a block of text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol optgroup option p pre section select "
    "summary table tbody td tfoot th thead title tr ul".split())
# Elements whose content is not page text.
SILENT_TAGS = frozenset("script style noscript template title svg math iframe object canvas audio video button textarea".split())
# Those of them that may hold others of their name.
NESTED_TAGS = frozenset("template svg object".split())
# Elements that hold running text, wherever they stand.
PROSE_TAGS = frozenset("blockquote dd dt h1 h2 h3 h4 h5 h6 li p pre".split())
# Elements that may hold a region of the page.
REGION_TAGS = frozenset("article aside details dialog div footer form header main menu nav ol section select table ul".split())
SIDE_TAGS = frozenset("aside dialog footer form menu nav select".split())
# Words in class, id or role that name side regions.
SIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent notice "
    "alert popup modal menu nav navbar navigation breadcrumb breadcrumbs sidebar aside widget footer header masthead comment "
    "comments reply replies discussion disqus related recommended share sharing social subscribe subscription newsletter "
    "login signup search pagination pager toolbar complementary contentinfo".split())
# Those of them that name what readers wrote about the text.
COMMENT_NAMES = frozenset("comment comments reply replies discussion disqus".split())

# Kinds of region. Text outside any named region is PLAIN, but a paragraph, heading or list item there is PROSE if the
# page names no main text.
SIDE, PLAIN, PROSE, ARTICLE = -1, 0, 0.5, 1

# Labelled blocks: region, words, share of linked words; words and linked share of the block before
# and of the block after; 1 if the block is main text.
LABELLED_BLOCKS = [
    (ARTICLE, 9, 0.0, 6, 1.0, 40, 0.0, 1), (ARTICLE, 1, 0.0, 40, 0.0, 55, 0.1, 1), (ARTICLE, 120, 0.05, 9, 0.0, 3, 0.0, 1),
    (ARTICLE, 3, 1.0, 80, 0.0, 60, 0.0, 1), (ARTICLE, 25, 0.4, 3, 0.0, 0, 0.0, 1), (ARTICLE, 2, 0.0, 1, 0.0, 1, 0.0, 1),
    (ARTICLE, 14, 0.0, 0, 0.0, 12, 0.0, 1), (ARTICLE, 60, 0.0, 70, 0.0, 12, 0.3, 1), (ARTICLE, 5, 0.0, 1, 1.0, 2, 1.0, 1),
    (SIDE, 1, 1.0, 0, 0.0, 1, 1.0, 0), (SIDE, 1, 1.0, 1, 1.0, 12, 0.0, 0), (SIDE, 18, 0.0, 1, 1.0, 9, 0.0, 0),
    (SIDE, 45, 0.0, 90, 0.0, 30, 0.0, 0), (SIDE, 120, 0.0, 60, 0.0, 0, 0.0, 0), (SIDE, 12, 0.1, 70, 0.0, 0, 0.0, 0),
    (SIDE, 30, 0.0, 45, 0.0, 25, 0.0, 0), (SIDE, 4, 0.0, 10, 0.0, 2, 0.5, 0), (SIDE, 8, 0.0, 0, 0.0, 60, 0.0, 0),
    (PLAIN, 80, 0.0, 8, 0.0, 65, 0.0, 1), (PLAIN, 45, 0.1, 30, 0.0, 50, 0.0, 1), (PLAIN, 22, 0.0, 60, 0.0, 4, 1.0, 1),
    (PLAIN, 16, 0.0, 2, 1.0, 35, 0.0, 1), (PLAIN, 35, 0.2, 0, 0.0, 0, 0.0, 1), (PLAIN, 8, 0.0, 3, 1.0, 70, 0.0, 1),
    (PLAIN, 5, 0.0, 55, 0.0, 45, 0.0, 1), (PLAIN, 6, 0.0, 40, 0.0, 90, 0.1, 1), (PLAIN, 3, 0.0, 2, 1.0, 30, 0.0, 1),
    (PLAIN, 2, 1.0, 0, 0.0, 2, 1.0, 0), (PLAIN, 1, 1.0, 2, 1.0, 60, 0.0, 0), (PLAIN, 3, 0.0, 2, 1.0, 2, 1.0, 0),
    (PLAIN, 15, 0.9, 60, 0.0, 12, 1.0, 0), (PLAIN, 40, 0.8, 2, 1.0, 30, 0.9, 0), (PLAIN, 4, 0.5, 70, 0.0, 3, 0.7, 0),
    (PLAIN, 6, 0.0, 4, 1.0, 0, 0.0, 0), (PLAIN, 5, 0.0, 3, 0.0, 4, 0.0, 0), (PLAIN, 4, 0.0, 50, 0.0, 2, 0.0, 0),
    (PLAIN, 7, 0.0, 25, 0.0, 0, 0.0, 0), (PLAIN, 12, 0.6, 40, 0.0, 45, 0.0, 0),
    (PLAIN, 300, 0.0, 5, 0.0, 0, 0.0, 1), (PLAIN, 200, 0.0, 0, 0.0, 0, 0.0, 1), (PLAIN, 120, 0.05, 6, 0.0, 4, 0.0, 1),
    (PLAIN, 90, 0.1, 2, 1.0, 12, 0.0, 1), (PLAIN, 60, 0.0, 90, 0.0, 3, 1.0, 1), (PLAIN, 45, 0.0, 0, 0.0, 8, 0.0, 1),
    (PLAIN, 40, 0.2, 70, 0.0, 25, 0.0, 1), (PLAIN, 38, 0.0, 4, 0.0, 2, 0.0, 1), (PLAIN, 150, 0.9, 5, 0.0, 0, 0.0, 0),
    (PLAIN, 80, 0.95, 60, 0.0, 3, 0.0, 0), (PLAIN, 60, 0.7, 80, 0.0, 40, 0.0, 0),
    (PLAIN, 9, 0.0, 3, 1.0, 0, 0.0, 0), (PLAIN, 13, 0.0, 2, 1.0, 3, 1.0, 0), (PLAIN, 11, 0.0, 8, 0.0, 0, 0.0, 0),
    (PROSE, 2, 0.0, 0, 0.0, 6, 0.0, 1), (PROSE, 6, 0.0, 2, 0.0, 0, 0.0, 1), (PROSE, 12, 0.0, 60, 0.0, 9, 0.0, 1),
    (PROSE, 4, 0.0, 3, 1.0, 80, 0.0, 1), (PROSE, 90, 0.1, 4, 0.0, 15, 0.0, 1), (PROSE, 20, 0.3, 40, 0.0, 2, 1.0, 1),
    (PROSE, 1, 0.0, 12, 0.0, 12, 0.0, 1), (PROSE, 150, 0.0, 0, 0.0, 0, 0.0, 1), (PROSE, 35, 0.2, 1, 1.0, 5, 0.0, 1),
    (PROSE, 1, 1.0, 1, 1.0, 1, 1.0, 0), (PROSE, 3, 1.0, 50, 0.0, 2, 1.0, 0), (PROSE, 2, 1.0, 0, 0.0, 30, 0.0, 0),
    (PROSE, 12, 0.9, 4, 1.0, 0, 0.0, 0), (PROSE, 30, 0.8, 70, 0.0, 8, 1.0, 0), (PROSE, 6, 0.7, 3, 1.0, 40, 0.0, 0),
]


def learn_tree(rows: np.ndarray, labels: np.ndarray, depth: int = 6) -> tuple | int:
    """A decision tree (feature, limit, tree up to the limit, tree above) that splits by Gini impurity."""
    share = labels.mean()
    if depth == 0 or share in (0, 1):
        return int(share >= 0.5)
    best = (share * (1 - share) * len(labels), None, None)
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for limit in (values[1:] + values[:-1]) / 2:
            low = labels[rows[:, feature] <= limit]
            high = labels[rows[:, feature] > limit]
            impurity = sum(len(part) * part.mean() * (1 - part.mean()) for part in (low, high))
            if impurity < best[0] - 1e-9:
                best = (impurity, feature, float(limit))
    _, feature, limit = best
    if feature is None:
        return int(share >= 0.5)
    low = rows[:, feature] <= limit
    return feature, limit, learn_tree(rows[low], labels[low], depth - 1), learn_tree(rows[~low], labels[~low], depth - 1)


def decide(tree: tuple | int, row: tuple) -> int:
    """The label that the tree gives a row."""
    while not isinstance(tree, int):
        feature, limit, low, high = tree
        tree = low if row[feature] <= limit else high
    return tree


@dataclass(slots=True)
class _Region:
    """An element that may hold a region; ``kind`` is known once the page has ended.

    ``main`` marks one that begins main text, ``side`` one that begins side text, ``article`` one that is or stands in
    an article. In an element that is ``apart``, an article is a comment or a teaser.
    """

    tag: str
    around: _Region | None
    main: bool
    side: bool
    article: bool
    apart: bool
    kind: int = PLAIN


class _Blocks(HTMLParser):
    """Collects (innermost region element, text, linked words, whether it is prose) of a page's text blocks in order.

    Class words also name the layout of a whole page, as in ``has-sidebar``. They don't count for an element
    that turns out to hold the main text, so regions are known at the end of the page only.

    ``unclosed`` tells from which one on (counted from 1) the elements of a name have no end, and so hide nothing.
    """

    # Others that browsers read as raw text are read as elements, so that they may lack an end.
    CDATA_CONTENT_ELEMENTS = ("script", "style")
    RCDATA_CONTENT_ELEMENTS = ()

    def __init__(self, unclosed: dict[str, int]):
        super().__init__(convert_charrefs=True)
        self.unclosed = unclosed
        self.seen: Counter[str] = Counter()
        self.inside, self.prose = 0, False
        self.blocks: list[tuple[_Region | None, str, int, bool]] = []
        self.regions: list[_Region] = []
        self.open: list[_Region] = []
        self.text: list[str] = []
        self.linked, self.in_link, self.silent = 0, False, ""

    def end_block(self) -> None:
        if self.text:
            words = " ".join("".join(self.text).split())
            if words:
                self.blocks.append((self.open[-1] if self.open else None, words, self.linked, self.prose))
            self.text = []
        self.linked = 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self.silent:
            self.inside += tag == self.silent and tag in NESTED_TAGS
            return
        if tag in SILENT_TAGS:
            self.seen[tag] += 1
            if self.seen[tag] < self.unclosed.get(tag, self.seen[tag] + 1):
                self.silent, self.inside = tag, 1
        elif tag == "a":
            self.in_link = True
        elif tag == "br":
            self.text.append(" ")
        if tag in BLOCK_TAGS:
            self.end_block()
            self.in_link, self.prose = False, tag in PROSE_TAGS
        if tag in REGION_TAGS:
            self.regions.append(self.region(tag, attrs))
            self.open.append(self.regions[-1])

    def region(self, tag: str, attrs: list) -> _Region:
        around = self.open[-1] if self.open else None
        article, apart = (around.article, around.apart) if around else (False, False)
        if tag == "main" or tag == "article" and not apart:
            outer = around
            while outer and not outer.main:
                if outer.tag not in SIDE_TAGS or outer.tag == "form":
                    outer.side = False
                outer = outer.around
            return _Region(tag, around, True, False, tag == "article", False)
        named = {w for k, v in attrs if k in ("class", "id", "role") and v for w in re.split(r"[^a-z]+", v.lower())}
        side = tag in SIDE_TAGS or tag != "article" and bool(named & SIDE_NAMES)
        apart = apart or tag == "aside" or side and (article or bool(named & COMMENT_NAMES))
        return _Region(tag, around, False, side, article, apart)

    def found(self) -> list[tuple[float, str, int]]:
        """Region, text and linked words of all blocks, at the end of the page."""
        for region in self.regions:
            around = region.around.kind if region.around else PLAIN
            if region.side or region.tag == "header" and around != ARTICLE:
                region.kind = SIDE
            else:
                region.kind = ARTICLE if region.main else around
        kinds = [(region.kind if region else PLAIN, text, linked, prose) for region, text, linked, prose in self.blocks]
        unnamed = not any(region.main for region in self.regions)
        return [(PROSE if unnamed and prose and kind == PLAIN else kind, text, linked) for kind, text, linked, prose in kinds]

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        if tag in BLOCK_TAGS or tag == "br":
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.silent:
            self.inside -= tag == self.silent
            if not self.inside:
                self.silent = ""
            return
        if tag == "a":
            self.in_link = False
        if tag in BLOCK_TAGS:
            self.end_block()
            self.prose = False
        if tag in REGION_TAGS:
            for i in range(len(self.open) - 1, -1, -1):
                if self.open[i].tag == tag:
                    del self.open[i:]
                    break

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self.text.append(data)
            if self.in_link:
                self.linked += len(data.split())


# A tag that the end of a cut-off page leaves open.
_OPEN_TAG = re.compile(r"<[a-zA-Z/!?][^<>]*\Z")


def text_blocks(html: str) -> list[tuple[float, str, int]]:
    """Region, text and number of linked words of every block.

    An element that would hide the rest of the page because its end is missing hides nothing; the page is then
    read again, once for each name of such elements at most. Scripts and styles always hide what they hold.
    """
    start = html.rfind("<")
    if start >= 0 and _OPEN_TAG.match(html, start):
        html = html[:start]
    unclosed: dict[str, int] = {}
    while True:
        parser = _Blocks(unclosed)
        parser.feed(html)
        parser.close()
        if parser.silent in ("", *parser.CDATA_CONTENT_ELEMENTS):
            parser.end_block()
            return parser.found()
        unclosed[parser.silent] = parser.seen[parser.silent]


def main_text(html: str | None, tree: tuple | int) -> str:
    """The page's main text: its blocks in order, an empty line between them."""
    blocks = text_blocks(html) if html else []
    sizes = [(0, 0.0), *((n := text.count(" ") + 1, min(linked / n, 1.0)) for _, text, linked in blocks), (0, 0.0)]
    return "\n\n".join(text for i, (region, text, _) in enumerate(blocks)
                       if decide(tree, (region, *sizes[i + 1], *sizes[i], *sizes[i + 2])))


def with_main_text(pages: DataFrame, html: str = "html", labelled: list[tuple] | None = None) -> DataFrame:
    """Add ``text``, the main text of each page, and drop the page source.

    ``labelled`` replaces the built-in table of labelled blocks. All rows and other columns stay. A
    null or empty page and one without main text get an empty text; pages that end early are read as
    far as they go. A column named ``text`` is replaced.
    """
    table = np.array(labelled or LABELLED_BLOCKS, dtype=np.float64)
    tree = learn_tree(table[:, :-1], table[:, -1])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(page.as_py(), tree) for page in batch["_html"]], pa.string())
            yield pa.RecordBatch.from_arrays([texts if f.name == "text" else batch[f.name] for f in schema_of(batch)],
                                             schema=schema_of(batch))

    def schema_of(batch: pa.RecordBatch) -> pa.Schema:
        return pa.schema([f for f in batch.schema if f.name != "_html"])

    prepared = pages.withColumn("_html", F.col(html)).drop("text", html).withColumn("text", F.lit(""))
    return prepared.mapInArrow(extract, prepared.drop("_html").schema)
