"""The main text of web pages.

A page is cut into flat blocks of text. What a block is shows in how many words
it has, how many of them are links, the same of the blocks before and after it,
and whether its surroundings are marked as article or as page furniture. A
small decision tree, trained on labelled example pages, tells main text apart.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leitura.llm.example_pages import EXAMPLE_PAGES, assembled_pages

SPACE = re.compile(r"\s+")
#: Elements whose content is no text of the page.
SILENT = {"script", "style", "noscript", "template", "title", "head", "svg", "iframe", "textarea", "select", "button"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "dfn", "del", "em", "font", "i", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strong", "strike", "sub", "sup", "time", "tt", "u", "var", "wbr", "img"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
FURNITURE = {"nav", "footer", "aside", "form", "menu", "dialog", "header"}
#: Class names and ids that name furniture.
FURNITURE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|sponsored|promo|banner|cookies?|consent|notices?|alert|popup|modal|newsletter|subscribe|"
    r"comments?|replies|respond|sidebar|menu|nav|navbar|navigation|breadcrumbs?|footer|header|masthead|related|recommended|share|social|tags|widget|login|search)(?:$|[\s_-])",
    re.I,
)
FEATURES = ("words", "links", "words_before", "links_before", "words_after", "links_after", "in_article", "in_furniture")


#: What may stand in a page's head; anything else ends it, closed or not.
HEAD = {"base", "link", "meta", "noscript", "script", "style", "template", "title"}
#: A block of so many words that aren't links is prose.
PROSE_WORDS = 10


class Element:
    """An open container. ``furniture`` says that its tag marks it as such;
    ``named``, that its class or id does, or that it is a form. These can also
    stand around a whole page, which shows only by what they hold; ``early``
    ones began before the page's article."""

    __slots__ = ("tag", "parent", "silent", "article", "furniture", "named", "marked", "early")

    def __init__(self, tag: str, parent: Element | None = None, names: str = "", marked: bool = False, early: bool = True) -> None:
        self.tag, self.parent, self.early = tag, parent, early
        self.silent = tag in SILENT or bool(parent and parent.silent)
        self.article = tag in ("article", "main") or bool(parent and parent.article)
        self.marked = marked or bool(parent and parent.marked)
        self.furniture = tag in FURNITURE and tag != "form"
        # Names on the page itself tell what it has, not what it is.
        self.named = tag == "form" or tag not in ("html", "body", "main") and bool(FURNITURE_NAMES.search(names))

    def in_furniture(self) -> bool:
        element = self
        while element and not (element.furniture or element.named):
            element = element.parent
        return element is not None


class BlockReader(HTMLParser):
    """Collects (text, words, linked words, element) for every block."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple] = []
        self.open = [Element("")]
        self.parts: list[str] = []
        #: How many elements were open where the current link began; 0 outside links.
        self.linked, self.link = 0, 0
        #: Blocks of prose outside furniture so far, and whether an article began there.
        self.prose, self.begun = 0, False

    def end_block(self) -> None:
        text = SPACE.sub(" ", "".join(self.parts)).strip()
        if text:
            words = text.count(" ") + 1
            self.blocks.append((text, words, self.linked, self.open[-1]))
            if self.prose < 2 and words - self.linked >= PROSE_WORDS and not self.open[-1].in_furniture():
                self.prose += 1
        self.parts, self.linked = [], 0

    def end_head(self) -> None:
        for i, element in enumerate(self.open):
            if element.tag == "head":
                del self.open[i:]
                break

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "body" or self.open[-1].tag == "head" and tag not in HEAD:
            self.end_head()
        if tag == "br":
            self.parts.append(" ")
        elif tag == "a":
            self.link = len(self.open)
        if tag in INLINE or tag in VOID:
            return
        self.end_block()
        if tag == "p" and self.open[-1].tag == "p":
            self.open.pop()
        names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
        self.open.append(Element(tag, self.open[-1], names, ("data-main", None) in attrs, self.prose < 2 and not self.begun))
        if tag in ("article", "main"):
            self.begin_article(tag)

    def begin_article(self, tag: str) -> None:
        """What the page's article stands in is no furniture. Later sections may
        hold articles of their own, such as comments, and stay what they are."""
        for element in self.open:
            if tag == "main":
                element.furniture = element.named = False
            elif element.early:
                element.named = False
        self.begun = self.begun or not self.open[-1].in_furniture()

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.link = 0
        if tag in INLINE or tag in VOID:
            return
        self.end_block()
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                break
        # A link that was never closed ends with the element it began in.
        if len(self.open) < self.link:
            self.link = 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """``<![…]>``, of which the parser only knows some kinds; the others are comments."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            return self.parse_bogus_comment(i)

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and data.strip():
            self.end_head()
        if not self.open[-1].silent:
            self.parts.append(data)
            if self.link:
                self.linked += len(data.split())


def outermost_marks(blocks: list[tuple]) -> list[Element | None]:
    """The outermost furniture that each block stands in."""
    found: dict[Element | None, Element | None] = {None: None}
    for *_, element in blocks:
        path = []
        while element not in found:
            path.append(element)
            element = element.parent
        for e in reversed(path):
            found[e] = found[e.parent] or (e if e.furniture or e.named else None)
    return [found[block[3]] for block in blocks]


def unwrap(blocks: list[tuple]) -> list[Element | None]:
    """The outermost furniture of each block. Where all but links stands in some,
    one that holds prose and more is the page itself, whatever its name."""
    while True:
        marks = outermost_marks(blocks)
        held: dict[Element | None, list[int]] = {}
        for (_, words, linked, _), mark in zip(blocks, marks):
            if 2 * linked < words:
                held.setdefault(mark, []).append(words - linked)
        pages = [mark for mark, sizes in held.items() if mark and not mark.furniture and len(sizes) > 1 and max(sizes) >= PROSE_WORDS]
        if None in held or not pages:
            return marks
        for element in pages:
            element.named = False


def read_blocks(html: str) -> tuple[list[tuple], np.ndarray]:
    """The blocks of a page as (text, words, linked words, element) and a row of
    FEATURES for each."""
    reader = BlockReader()
    reader.feed(html)
    reader.close()
    reader.end_block()
    marks = unwrap(reader.blocks)
    own = np.array([(b[1], min(b[2] / b[1], 1.0)) for b in reader.blocks], float).reshape(-1, 2)
    edge = np.zeros((1, 2))
    around = np.array([(b[3].article, bool(mark)) for b, mark in zip(reader.blocks, marks)], float).reshape(-1, 2)
    return reader.blocks, np.hstack([own, np.vstack([edge, own])[:-1], np.vstack([own, edge])[1:], around])


def grow_tree(rows: np.ndarray, main: np.ndarray, depth: int = 5) -> tuple | bool:
    """A decision tree as nested (feature, limit, below, above), splitting
    where the two sides are purest (Gini), with the widest gap among equals."""
    if depth == 0 or main.all() or not main.any():
        return bool(main.mean() > 0.5)
    best = None
    for f in range(rows.shape[1]):
        values = np.unique(rows[:, f])
        for low, high in zip(values, values[1:]):
            side = rows[:, f] > (low + high) / 2
            impurity = sum(s.sum() * main[s].mean() * (1 - main[s].mean()) for s in (side, ~side))
            rank = (round(impurity, 9), -(high - low) / (values[-1] - values[0]), f)
            if best is None or rank < best[0]:
                best = (rank, f, (low + high) / 2, side)
    if best is None:
        return bool(main.mean() > 0.5)
    _, f, limit, side = best
    return f, limit, grow_tree(rows[~side], main[~side], depth - 1), grow_tree(rows[side], main[side], depth - 1)


def is_main(tree: tuple | bool, row: list[float]) -> bool:
    while not isinstance(tree, bool):
        feature, limit, below, above = tree
        tree = above if row[feature] > limit else below
    return tree


def train(pages: tuple[str, ...] = ()) -> tuple | bool:
    """A tree from pages whose main text is in elements marked ``data-main``, by
    default the example pages."""
    pages = pages or (*EXAMPLE_PAGES, *assembled_pages())
    read = [read_blocks(page) for page in pages]
    return grow_tree(np.vstack([rows for _, rows in read]), np.array([b[3].marked for blocks, _ in read for b in blocks]))


@lru_cache(maxsize=1)
def standard_tree() -> tuple | bool:
    return train()


def main_text(html: str, tree: tuple | bool) -> str:
    """The main blocks of a page, in order, joined by one space."""
    blocks, rows = read_blocks(html)
    return " ".join(block[0] for block, row in zip(blocks, rows.tolist()) if is_main(tree, row))


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(page_id, url, text) for every row. NULL, empty and textless pages give
    an empty text. Rows are read one by one, so repeated ids change nothing;
    other columns are not read."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = standard_tree()
        for batch in batches:
            for i in range(0, batch.num_rows, 200):
                part = batch.slice(i, 200)
                texts = [main_text(html.as_py() or "", tree) for html in part.column(2)]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    return rows.mapInArrow(run, "page_id long, url string, text string")


def main_text_report(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page under ``root`` and its length."""
    return extract_main_text(spark.read.parquet(f"{root}/pages.parquet")).withColumn("n_chars", F.length("text").cast("long"))
