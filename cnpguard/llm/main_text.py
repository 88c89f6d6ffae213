"""Main text of web pages: a minimum cut separates content from boilerplate.

A page is read as a row of text blocks. Each block has two costs, one for calling it content and
one for calling it boilerplate, from the elements around it, its links and its wording. Blocks that
follow each other or stand under the same element are tied together, so a short paragraph goes with
its neighbours. The labelling with the least total cost is a minimum cut of that graph, found by
maximum flow.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cnpguard.llm.text_batches import text_slices
from cnpguard.sources.tables import read_table

# Elements that start and end a block of text; all others run on within one.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "frameset h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol optgroup option p pre search section "
    "summary table tbody td tfoot th thead tr ul".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose text no reader sees as part of the page's text.
UNREAD = frozenset("audio button canvas datalist iframe math noembed noframes noscript object script select style svg template "
                   "textarea title video".split())
# Items that end where the next one starts, and the element that holds them.
ITEMS = {"li": {"ul", "ol", "menu", "dir"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr", "table"}, "th": {"tr", "table"}}

# Zones of a page. What lies in a CLOSED zone stays boilerplate whatever it holds;
# an article inside an ASIDE zone is content again.
CLOSED, ASIDE, PLAIN, CONTENT = range(4)
TAG_ZONES = {"nav": CLOSED, "footer": CLOSED, "aside": CLOSED, "dialog": CLOSED, "menu": CLOSED, "search": CLOSED,
             "form": ASIDE, "header": ASIDE, "article": CONTENT, "main": CONTENT}
ROLE_ZONES = {"navigation": CLOSED, "contentinfo": CLOSED, "complementary": CLOSED, "search": CLOSED, "dialog": CLOSED,
              "alertdialog": CLOSED, "menu": CLOSED, "menubar": CLOSED, "alert": ASIDE, "banner": ASIDE, "form": ASIDE,
              "article": CONTENT, "main": CONTENT}
# Words in class names and ids.
COMMENT_WORDS = frozenset("comment comments commentlist discussion disqus replies respond".split())
ASIDE_WORDS = frozenset(
    "ad ads adsense advert advertisement adverts banner breadcrumb breadcrumbs consent cookie cookies copyright footer form "
    "gdpr login masthead menu modal nav navbar navigation newsletter notice notification overlay pagination paywall popup promo "
    "promotion related recommended share sharing sidebar signup social sponsor sponsored subscribe subscription tags toolbar "
    "widget".split())
CONTENT_WORDS = frozenset("article content entry post story".split())

SURE = 100  # more than all ties of a block together
NEXT, SIBLING = 2, 3  # ties between neighbours, and between blocks under one element


@dataclass
class Block:
    zone: int
    parent: int
    heading: bool
    pieces: list[str] = field(default_factory=list)
    linked: int = 0

    @property
    def text(self) -> str:
        return " ".join("".join(self.pieces).split())


@dataclass
class Element:
    tag: str
    zone: int
    number: int


class PageBlocks(HTMLParser):
    """Text blocks of a page in order; end tags may be missing or misplaced."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack = [Element("", PLAIN, 0)]
        self.open: Counter[str] = Counter()
        self.blocks: list[Block] = []
        self.current: Block | None = None
        self.elements = 0
        self.unread = 0  # open elements whose text isn't read

    def _end_block(self) -> None:
        self.current = None

    def _close(self, position: int) -> None:
        for e in self.stack[position:]:
            self.open[e.tag] -= 1
            self.unread -= e.tag in UNREAD
            if e.tag in BLOCKS:
                self._end_block()
        del self.stack[position:]

    def _close_nearest(self, tags: set[str], within: set[str] | frozenset[str]) -> None:
        if any(self.open[t] for t in tags):
            for position in range(len(self.stack) - 1, 0, -1):
                tag = self.stack[position].tag
                if tag in tags:
                    return self._close(position)
                if tag in within:
                    return None
        return None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self._close_nearest({"p"}, BLOCKS)
            if tag in ITEMS:
                self._close_nearest({"dt", "dd"} if tag in ("dt", "dd") else {"td", "th"} if tag in ("td", "th") else {tag}, ITEMS[tag])
            self._end_block()
        if tag == "br" and self.current:
            self.current.pieces.append(" ")
        if tag in EMPTY:
            return
        self.elements += 1
        self.stack.append(Element(tag, self._zone(tag, attrs), self.elements))
        self.open[tag] += 1
        self.unread += tag in UNREAD

    def _zone(self, tag: str, attrs: list[tuple[str, str | None]]) -> int:
        outer = self.stack[-1].zone
        if tag not in BLOCKS or tag in ("html", "body") or outer == CLOSED:
            return outer
        known = dict(attrs)
        words = set(re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", f"{known.get('class') or ''} {known.get('id') or ''}").lower()))
        if "hidden" in known or words & COMMENT_WORDS:
            return CLOSED
        zone = ROLE_ZONES.get((known.get("role") or "").lower(), TAG_ZONES.get(tag))
        if zone == CONTENT or zone == CLOSED:
            return zone
        if words & ASIDE_WORDS or (zone == ASIDE and not (tag == "header" and outer == CONTENT)):
            return ASIDE
        return CONTENT if outer == PLAIN and words & CONTENT_WORDS else outer

    def handle_endtag(self, tag: str) -> None:
        if self.open[tag]:
            self._close(next(k for k in range(len(self.stack) - 1, 0, -1) if self.stack[k].tag == tag))
        elif tag in BLOCKS:
            self._end_block()

    def handle_data(self, data: str) -> None:
        if self.unread:
            return
        if self.current is None:
            if not data.strip():
                return
            holder = next(e for e in reversed(self.stack) if e.tag in BLOCKS or not e.tag)
            above = next((e for e in reversed(self.stack) if e.tag in BLOCKS and e is not holder), self.stack[0])
            self.current = Block(holder.zone, above.number, re.fullmatch("h[1-6]", holder.tag) is not None)
            self.blocks.append(self.current)
        self.current.pieces.append(data)
        if self.open["a"]:
            self.current.linked += len(data.strip())


def block_costs(block: Block, text: str, marked: bool) -> tuple[int, int]:
    """What it costs to call a block boilerplate, and to call it content.

    ``marked`` says that the page marks its content; text outside is then most likely none.
    """
    if block.zone == CONTENT:
        return SURE, 0
    if block.zone in (CLOSED, ASIDE):
        return 0, SURE
    if block.heading:
        return 1, 1 + 4 * marked
    prose = min(len(text), 300) // 5 + 2 * text.endswith((".", "!", "?", "…", "。", "！", "？"))
    links = 10 * min(block.linked, len(text)) // len(text)
    return prose * (10 - links) // 10, 4 + links + 60 * marked


def minimum_cut(gains: list[tuple[int, int]], ties: list[tuple[int, int, int]]) -> list[bool]:
    """Which nodes stay with the source: those called content in a labelling of least total cost.

    ``gains`` holds each node's capacities from the source and to the sink, ``ties`` are
    (node, node, capacity) in both directions. Flow is pushed along shortest paths, all paths of
    one length before longer ones.
    """
    excess = [min(s, 1 << 30) - min(t, 1 << 30) for s, t in gains]  # what passes straight through is of no further use
    edges: list[list[int]] = [[] for _ in gains]  # edge numbers; an edge and its reverse differ in the last bit
    to, left = [], []
    for a, b, capacity in ties:
        edges[a].append(len(to))
        edges[b].append(len(to) + 1)
        to += [b, a]
        left += [capacity, capacity]
    while True:
        level = [0 if e > 0 else -1 for e in excess]
        queue = deque(n for n, e in enumerate(excess) if e > 0)
        found = False
        while queue:
            n = queue.popleft()
            for e in edges[n]:
                if left[e] and level[to[e]] < 0:
                    level[to[e]] = level[n] + 1
                    found = found or excess[to[e]] < 0
                    queue.append(to[e])
        if not found:
            return [depth >= 0 for depth in level]
        at = [0] * len(edges)
        for start in range(len(edges)):
            path: list[int] = []
            while excess[start] > 0 and level[start] == 0:
                n = to[path[-1]] if path else start
                if excess[n] < 0:
                    flow = min(excess[start], -excess[n], *(left[e] for e in path))
                    excess[start] -= flow
                    excess[n] += flow
                    for e in path:
                        left[e] -= flow
                        left[e ^ 1] += flow
                    path = []
                    continue
                while at[n] < len(edges[n]) and not (left[edges[n][at[n]]] and level[to[edges[n][at[n]]]] == level[n] + 1):
                    at[n] += 1
                if at[n] < len(edges[n]):
                    path.append(edges[n][at[n]])
                elif path:
                    path.pop()
                    at[to[path[-1]] if path else start] += 1
                else:
                    break


def main_text(html: str | None) -> str:
    """Content blocks of one page, each on a line of its own."""
    page = PageBlocks()
    page.feed(html or "")
    page.close()
    blocks = [(b, t) for b in page.blocks if (t := b.text)]
    marked = any(b.zone == CONTENT for b, _ in blocks)
    ties, last = [], {}
    for n, (b, _) in enumerate(blocks):
        if n:
            ties.append((n - 1, n, NEXT))
        if b.parent in last:
            ties.append((last[b.parent], n, SIBLING))
        last[b.parent] = n
    content = minimum_cut([block_costs(b, t, marked) for b, t in blocks], ties)
    return "\n".join(t for (_, t), own in zip(blocks, content, strict=True) if own)


def extract_main_text(pages: DataFrame, keep: list[str]) -> DataFrame:
    """Main text of every page: a struct ``page`` of the columns in ``keep``, ``text`` and ``n_chars``.

    ``pages`` has a column html; a null or empty page has an empty text. Equal pages have equal
    texts, and an empty table gives no rows. Pages are read one at a time and whole, however long.
    """
    packed = pages.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("page"), F.col("html").cast("string").alias("html"))
    schema = T.StructType([packed.schema["page"], T.StructField("text", T.StringType()), T.StructField("n_chars", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, pages in text_slices(batch, batch.column("html")):
                texts = [main_text(p.as_py()) for p in pages]
                yield pa.RecordBatch.from_arrays(
                    [part.column("page"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                    names=["page", "text", "n_chars"])

    return packed.mapInArrow(run, schema)


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every crawled page."""
    out = extract_main_text(read_table(spark, source_dir, "pages"), keep=["page_id", "url"])
    return out.select("page.page_id", "page.url", "text", "n_chars")
