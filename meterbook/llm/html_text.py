"""The main text of web pages.

A page is cut into flat blocks of text. Each block is described by its words,
the share of them that stand in links, the same two figures of its neighbours,
and the kind of page element around it. A decision tree, trained on a small
table of labelled layouts, tells which blocks belong to the article.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbook.llm.text_arrays import blocks as text_blocks

#: Comments, then tags with quoted values, then other markup; text never starts one.
MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*+)"""
    r"""(?P<rest>(?:=\s*+(?:"[^"]*"|'[^']*')|=|[^>=]++)*+)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)""", re.DOTALL)
NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none""", re.IGNORECASE)

#: Elements whose content is never shown as text of the page.
UNSEEN = frozenset("script style noscript template textarea title iframe object svg select datalist audio video canvas".split())
#: Elements that stand inside a line of text and don't end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split())
#: Elements that have no end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that hold other blocks; only these are followed until they end.
CONTAINERS = frozenset(
    "address article aside blockquote body details dialog div dl fieldset figure footer form header main menu nav ol "
    "section table ul".split())
ARTICLE_ELEMENTS = frozenset(("article", "main"))
SIDE_ELEMENTS = frozenset("aside button dialog fieldset footer form menu nav".split())
#: Words in class names, ids and roles of elements that aren't part of an article.
SIDE_WORDS = frozenset(
    "ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer gdpr login menu modal nav navbar navigation newsletter notice notification outbrain pager pagination "
    "popup promo promotion related search share sharing sidebar signup social sponsor sponsored subscribe taboola toolbar "
    "widget".split())
#: A class name that begins with one of these tells what its element holds beside the text.
LAYOUT_PREFIXES = ("has", "no", "with", "without")

#: Layouts of made-up pages. ``{+n}`` stands for n words of an article, ``{-n}`` for n other words.
LABELLED_LAYOUTS = (
    "<nav><ul><li><a>{-1}</a><li><a>{-1}</a><li><a>{-2}</a></ul></nav><div class=ad>{-8}</div><article><h1>{+9}</h1>"
    "<p>{+40}<p>{+3}<p>{+120}</article><footer>{-9}</footer>",
    "<header><a>{-2}</a><p>{-6}</p></header><main><h1>{+5}</h1><p>{+25} <a>{+3}</a> {+30}</p><ul><li>{+4}<li>{+7}</ul>"
    "<h2>{+2}</h2><p>{+60}</p><aside>{-30}</aside><p>{+18}</p></main><footer><p>{-25}</p></footer>",
    "<div class=menu><a>{-1}</a> <a>{-1}</a></div><div><h1>{+6}</h1><p>{+35}</p><p>{+50}</p><p>{+12}</p><p>{+44}</p></div>"
    "<div class=sidebar><h3>{-2}</h3><p>{-20}</p></div><div id=comments><p>{-30}</p><p>{-45}</p></div><div>{-6}</div>",
    "<div><a>{-2}</a></div><div><a>{-3}</a></div><div><a>{-1}</a></div><div><p>{+80}</p><p>{+22}</p><p>{+33}</p></div>"
    "<div><a>{-4}</a></div><div><a>{-5}</a></div><div>{-4}</div>",
    "<div class=cookie-notice><p>{-40}</p></div><article><header><h1>{+7}</h1></header><p>{+15}</p><p>{+1}</p><p>{+6}</p>"
    "<form><p>{-12}</p></form><section class=comments><h3>{-1}</h3><p>{-22}</p></section></article>",
    "<table><tr><td><a>{-1}</a><td><a>{-2}</a></table><h1>{+4}</h1><p>{+28}</p><p>{+65}</p><p>{+16}</p><hr><p>{-5}</p>"
    "<p><a>{-2}</a> {-1} <a>{-2}</a></p>",
    "<main><p>{+2}</p><p>{+9}</p><p><a>{+4}</a></p><p>{+70}</p></main><div class=related><a>{-8}</a></div>"
    "<div class=newsletter>{-18}</div>",
    "<article><h1>{+3}</h1><p>{+5}</p></article><div class=promo><p>{-60}</p></div><p>{-3}</p>",
    "<p>{+45}</p>",
    "<h1>{+8}</h1><p>{+90}</p><p>{+30}</p>",
    "<div>{-3}</div><div>{+38}</div><div>{+110}</div><div>{+27}</div>",
    "<p><a>{-1}</a> | <a>{-1}</a> | <a>{-1}</a></p><p>{+55}</p><p>{+14}</p><p>{+75} <a>{+2}</a></p><p>{-7}</p>",
    "<article><p>{+4}</p><p>{+2}</p><p><a>{+3}</a></p></article><div>{-5}</div>",
    "<main><h1>{+1}</h1><p>{+1}</p><p>{+200}</p><p>{+2}</p></main>",
    "<p><a>{-5}</a> <a>{-6}</a> <a>{-7}</a></p><p>{+60}</p><p><a>{-9}</a> <a>{-8}</a></p>",
    "<div><a>{-20}</a></div><div>{+48} <a>{+4}</a></div><div><a>{-16}</a> {-1}</div>",
    "<div>{-4}</div><article><p>{+3}</p></article>",
    "<article>{+1}</article><div>{-12}</div>",
    "<article><h1>{+2}</h1></article>",
    "<p>{-9}</p><main><p>{+12}</p><p>{+2}</p></main>",
    "<div><a>{-2}</a></div><article><p><a>{+6}</a></p><p>{+1}</p></article>",
    "<main><h2>{+4}</h2><p><a>{+2}</a></p></main><div><a>{-3}</a></div>",
)


@dataclass(slots=True)
class Block:
    """A stretch of text without a break, and where on the page it stands."""

    text: str
    linked: int
    in_article: bool
    aside: bool


def _is_side(name: str, attributes: str, in_article: bool) -> bool:
    """Whether an element holds something beside the article."""
    if name in SIDE_ELEMENTS or (name == "header" and not in_article):
        return True
    if not attributes or name in ("body", "html"):
        return False
    for values in NAMES.findall(attributes):
        for value in "".join(values).lower().split():
            words = re.split(r"[^a-z]+", value)
            if words[0] not in LAYOUT_PREFIXES and not SIDE_WORDS.isdisjoint(words):
                return True
    return HIDDEN.search(attributes) is not None


def cut_blocks(html: str) -> list[Block]:
    """The blocks of a page in order, with character references decoded and white space made single."""
    found, pieces, linked, link_open = [], [], 0, False
    open_elements = [("", False, False)]  # name, inside an article, beside it
    own_side, at, size = False, 0, len(html)

    def finish() -> None:
        text = " ".join("".join(pieces).split())
        if text:
            _, in_article, aside = open_elements[-1]
            found.append(Block(text, linked, in_article, aside or own_side))
        pieces.clear()

    while at < size:
        tag = MARKUP.search(html, at)
        piece = html[at : tag.start() if tag else size]
        if piece:
            piece = unescape(piece) if "&" in piece else piece
            pieces.append(piece)
            if link_open:
                linked += len(piece.split())
        if tag is None:
            break
        at = tag.end()
        name = tag["name"]
        if name is None:
            continue
        name, ends = name.lower(), bool(tag["end"])
        if name in UNSEEN and not ends:
            close = re.compile(rf"</{name}(?=[\s/>])", re.IGNORECASE).search(html, at)
            at = close.start() if close else size
            continue
        if name == "a":
            link_open = not ends
        if name in INLINE or name in UNSEEN:
            continue
        if name == "br":
            pieces.append(" ")
            continue
        finish()
        linked, own_side = 0, False
        if name not in CONTAINERS:
            if not ends and name not in VOID:
                own_side = _is_side(name, tag["rest"], open_elements[-1][1])
        elif ends:
            for k in range(len(open_elements) - 1, 0, -1):
                if open_elements[k][0] == name:
                    del open_elements[k:]
                    break
        else:
            _, in_article, aside = open_elements[-1]
            aside = aside or _is_side(name, tag["rest"], in_article)
            open_elements.append((name, in_article or name in ARTICLE_ELEMENTS, aside))
    finish()
    return found


def describe(pages: Iterable[list[Block]]) -> np.ndarray:
    """One row of figures per block: words and link density of it and its neighbours, and its place."""
    rows = []
    for page in pages:
        words = [0, *(b.text.count(" ") + 1 for b in page), 0]
        density = [0.0, *(min(b.linked / n, 1.0) for b, n in zip(page, words[1:])), 0.0]
        rows += (
            (words[k], density[k], words[k - 1], density[k - 1], words[k + 1], density[k + 1], b.in_article, b.aside)
            for k, b in enumerate(page, 1))
    return np.array(rows, dtype=np.float64).reshape(-1, 8)


class DecisionTree:
    """A binary decision tree that splits where the Gini impurity falls most."""

    def __init__(self, figures: np.ndarray, labels: np.ndarray, depth: int = 6, least_rows: int = 3):
        self.nodes: list[tuple[int, float, int, int, bool]] = []
        self.depth, self.least_rows = depth, least_rows
        self._grow(figures, labels.astype(np.float64), depth)

    def _grow(self, figures: np.ndarray, labels: np.ndarray, depth: int) -> int:
        at = len(self.nodes)
        self.nodes.append((0, np.inf, at, at, bool(2 * labels.sum() >= len(labels)) if len(labels) else False))
        split = self._best_split(figures, labels) if depth else None
        if split:
            column, limit = split
            low = figures[:, column] <= limit
            left = self._grow(figures[low], labels[low], depth - 1)
            right = self._grow(figures[~low], labels[~low], depth - 1)
            self.nodes[at] = (column, limit, left, right, self.nodes[at][4])
        return at

    def _best_split(self, figures: np.ndarray, labels: np.ndarray) -> tuple[int, float] | None:
        n, best, least = len(labels), None, None
        if n == 0 or labels.min() == labels.max():
            return None
        for column in range(figures.shape[1]):
            order = np.argsort(figures[:, column], kind="stable")
            values, ones = figures[order, column], np.cumsum(labels[order])
            cuts = np.flatnonzero(values[1:] > values[:-1])
            cuts = cuts[(cuts + 1 >= self.least_rows) & (n - cuts - 1 >= self.least_rows)]
            if not len(cuts):
                continue
            low, low_ones, all_ones = cuts + 1, ones[cuts], ones[-1]
            high, high_ones = n - low, all_ones - low_ones
            impurity = low_ones * (low - low_ones) / low + high_ones * (high - high_ones) / high
            k = int(np.argmin(impurity))
            if least is None or impurity[k] < least - 1e-12:
                least, best = impurity[k], (column, (values[cuts[k]] + values[cuts[k] + 1]) / 2)
        return best

    def predict(self, figures: np.ndarray) -> np.ndarray:
        """Whether each row of figures is labelled true."""
        column, limit, left, right, label = (np.array(part) for part in zip(*self.nodes))
        at = np.zeros(len(figures), dtype=np.int64)
        for _ in range(self.depth):
            low = figures[np.arange(len(figures)), column[at]] <= limit[at]
            at = np.where(low, left[at], right[at])
        return label[at]


def train(layouts: Iterable[str] = LABELLED_LAYOUTS) -> DecisionTree:
    """A tree that tells article blocks from others, learnt from labelled layouts."""
    def words(mark: re.Match) -> str:
        return " ".join(["main" if mark[1] == "+" else "rest"] * int(mark[2]))

    pages = [cut_blocks(re.sub(r"\{([+-])(\d+)\}", words, layout)) for layout in layouts]
    labels = np.array([block.text.startswith("main") for page in pages for block in page])
    return DecisionTree(describe(pages), labels)


def main_text(html: list[str | None], tree: DecisionTree) -> list[str]:
    """The article of each page: its blocks in order, joined by one space."""
    pages = [cut_blocks(page) if page else [] for page in html]
    chosen = iter(tree.predict(describe(pages)).tolist())
    return [" ".join([block.text for block in page if next(chosen)]) for page in pages]


def extract_text(pages: DataFrame, tree: DecisionTree | None = None, html: str = "html", text: str = "text") -> DataFrame:
    """The pages with their main text in column ``text`` instead of the markup in ``html``.

    Other columns stay as they are; an earlier column named ``text`` is
    replaced. A null, empty or markup-only page gives an empty text, repeated
    pages give equal texts, and an empty table gives an empty result.
    """
    tree = tree or train()
    kept = [name for name in pages.columns if name not in (html, text)]
    packed = pages.select(F.struct(*(F.col(f"`{name}`") for name in kept)).alias("kept") if kept
                          else F.lit(None).cast("boolean").alias("kept"), F.col(f"`{html}`").alias("html"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches, "html"):
            texts = pa.array(main_text(batch.column("html").to_pylist(), tree), pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("kept"), texts], ["kept", "text"])

    schema = packed.select("kept", F.col("html").alias("text")).schema
    found = packed.mapInArrow(run, schema)
    return found.select(*(F.col("kept").getField(name).alias(name) for name in kept), F.col("text").alias(text))
