"""Extract the main text of web pages by a minimum cut.

A page is read into blocks of text. A block's tags, classes, links and length give the
costs of calling it content or furniture; these are its capacities to source and sink.
Neighbours in the page, and neighbours in one container, are tied by edges, so that a short
paragraph follows the article around it. The minimum cut is the cheapest labelling.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.sources.tables import read_table

#: Elements whose text is never shown, or belongs to controls.
UNSEEN = {"script", "style", "template", "noscript", "title", "svg", "iframe", "button", "select", "textarea", "object"}
#: Those that can't hold each other: the next one ends one that was left open.
CONTROLS = {"button", "select"}
#: Containers of page furniture, and of the article. Forms are furniture too, unless they wrap the article.
FURNITURE = {"nav", "footer", "aside", "menu", "dialog"}
ARTICLE = {"article", "main"}
BLOCKS = FURNITURE | ARTICLE | {"form"} | set(
    "address blockquote body dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 head header hr html li ol p pre section summary table "
    "tbody td tfoot th thead tr ul".split()
)
VOID = {"hr", "br", "img", "input", "meta", "link", "area", "base", "col", "embed", "source", "track", "wbr"}
#: Words in class, id or role that speak for furniture.
MARKS = set(
    "ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer "
    "masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies reply share sharing sidebar "
    "signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Phrases of short notices that stand outside any marked container.
NOTICE = re.compile(r"©|copyright|all rights reserved|cookie|newsletter|log in|sign up", re.I)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
CERTAIN = 1e6
#: Cost of calling a block content that stands in a container with such a word.
MARKED = 8.0
#: Strength of the edges between neighbours in the page and in one container.
NEXT, SIBLING = 0.5, 1.0


@dataclass(eq=False)
class Unseen:
    """An unseen element. Left open, it hides only what stands before the next block."""

    tag: str
    depth: int
    closed: bool = False


@dataclass
class Block:
    container: int
    furniture: bool
    article: bool
    heading: bool
    marks: tuple[int, ...] = ()
    #: Pieces of text, whether each is a link, and the unseen elements around it.
    parts: list[tuple[str, bool, tuple[Unseen, ...]]] = field(default_factory=list)
    linked: int = 0
    text: str = ""

    def score(self) -> float:
        """Log odds that the block is content."""
        if self.furniture:
            return -CERTAIN
        words = self.text.count(" ") + 1
        links = self.linked / max(1, len(self.text))
        notice = words < 30 and NOTICE.search(self.text) is not None
        return 3.0 * self.article + 1.0 * self.heading + min(words, 40) / 10 - 4.0 * links - 2.0 * notice - MARKED * bool(self.marks)


class PageReader(HTMLParser):
    """Collects the blocks of one page; forgives missing and stray end tags."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, int, bool, bool, tuple[int, ...]]] = [("", 0, False, False, ())]
        #: Marked containers that are or hold an article.
        self.around: set[int] = set()
        self.forms: set[int] = set()
        self.containers = self.links = 0
        self.block: Block | None = None
        #: Unseen elements that are open, and how many of them a block has begun in.
        self.hidden: tuple[Unseen, ...] = ()
        self.passed = 0

    def handle_starttag(self, tag, attrs):
        if tag in UNSEEN:
            if tag in CONTROLS:
                self.leave([i for i, u in enumerate(self.hidden) if u.tag == tag])
            self.hidden += (Unseen(tag, len(self.open)),)
        elif tag == "a":
            self.links = 1
        elif tag == "br":
            self.handle_data(" ")
        elif tag in BLOCKS:
            self.block = None
            self.passed = len(self.hidden)
            if tag in VOID:
                return
            if self.open[-1][0] in ("p", "li", "dt", "dd", "h1", "h2", "h3", "h4", "h5", "h6") and (tag == self.open[-1][0] or self.open[-1][0] == "p"):
                self.open.pop()
            _, _, furniture, article, marks = self.open[-1]
            named = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
            marked = bool(named) and tag not in ("html", "body") and any(w.lower() in MARKS for w in WORD.findall(named))
            self.containers += 1
            page_header = tag == "header" and not article
            marks += (self.containers,) * (marked or tag == "form")
            if tag == "form":
                self.forms.add(self.containers)
            if tag in ARTICLE:
                self.around.update(marks)
            self.open.append((tag, self.containers, furniture or page_header or tag in FURNITURE, article or tag in ARTICLE, marks))

    def leave(self, places: list[int]) -> None:
        """End the unseen elements from the first of ``places`` on."""
        if places:
            self.hidden = self.hidden[: places[0]]
            self.passed = min(self.passed, places[0])

    def handle_startendtag(self, tag, attrs):
        if tag not in UNSEEN:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag in UNSEEN:
            places = [i for i, u in enumerate(self.hidden) if u.tag == tag][-1:]
            for i in places:
                self.hidden[i].closed = True
            self.leave(places)
        elif tag == "a":
            self.links = 0
        elif tag in BLOCKS:
            self.block = None
            for i in range(len(self.open) - 1, 0, -1):
                if self.open[i][0] == tag:
                    del self.open[i:]
                    self.leave([j for j, u in enumerate(self.hidden) if u.depth > i])
                    break

    def handle_data(self, data):
        if self.passed < len(self.hidden):
            return
        if self.block is None:
            tag, _, furniture, article, marks = self.open[-1]
            container = self.open[-2][1] if len(self.open) > 1 else 0
            self.block = Block(container, furniture, article, tag in ("h1", "h2", "h3", "h4", "h5", "h6"), marks)
            self.blocks.append(self.block)
        self.block.parts.append((data, bool(self.links), self.hidden))


def read_blocks(html: str) -> list[Block]:
    reader = PageReader()
    reader.feed(html)
    reader.close()
    for block in reader.blocks:
        seen = [(data, link) for data, link, unseen in block.parts if not any(u.closed for u in unseen)]
        block.text = " ".join("".join(data for data, _ in seen).split())
        block.linked = sum(len(data) for data, link in seen if link)
    blocks = [b for b in reader.blocks if b.text]
    # A wrapper of the article, or of most text where no article is named, may have any class.
    articles = any(b.article for b in blocks)
    held: Counter[int | str] = Counter()
    for block in blocks:
        if block.article or not articles:
            held.update(dict.fromkeys(("page", *block.marks), len(block.text)))
    wrappers = {m for m, n in held.items() if 2 * n > held["page"] and (m in reader.around or not articles)}
    for block in blocks:
        block.marks = tuple(m for m in block.marks if m not in wrappers)
        block.furniture |= not reader.forms.isdisjoint(block.marks)
    return blocks


def cut(scores: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay with the source in a minimum cut.

    A positive score is a node's capacity from the source, a negative one that to the sink.
    Each turn measures how far nodes are from the source's side, then sends all flow that
    moves one step away at a time. Flow seldom goes far, so a few turns settle a long page.
    """
    least = 1e-9
    left = list(scores)
    # Edge e leads to ends[e]; e ^ 1 is the same edge backwards.
    ends = [node for a, b, _ in edges for node in (b, a)]
    room = [weight for _, _, weight in edges for _ in range(2)]
    out: list[list[int]] = [[] for _ in scores]
    for e in range(len(ends)):
        out[ends[e ^ 1]].append(e)
    while True:
        sources = [i for i, s in enumerate(left) if s > least]
        depth = dict.fromkeys(sources, 0)
        queue, reached = deque(sources), False
        while queue:
            a = queue.popleft()
            for e in out[a]:
                if room[e] > least and ends[e] not in depth:
                    depth[ends[e]] = depth[a] + 1
                    reached |= left[ends[e]] < -least
                    queue.append(ends[e])
        if not reached:
            return [i in depth for i in range(len(scores))]
        tried = [0] * len(scores)
        for source in sources:
            at, path = source, []
            while left[source] > least:
                if left[at] < -least:
                    amount = min(left[source], -left[at], *(room[e] for e in path))
                    left[source] -= amount
                    left[at] += amount
                    for e in path:
                        room[e] -= amount
                        room[e ^ 1] += amount
                    at, path = source, []
                elif tried[at] < len(out[at]):
                    e = out[at][tried[at]]
                    if room[e] > least and depth.get(ends[e]) == depth[at] + 1:
                        path.append(e)
                        at = ends[e]
                    else:
                        tried[at] += 1
                elif path:
                    at = ends[path.pop() ^ 1]
                    tried[at] += 1
                else:
                    break


def main_text(html: str | None) -> str:
    """The article's blocks in page order, parted by blank lines; empty for null or no content."""
    blocks = read_blocks(html or "")
    edges = [(i, i + 1, NEXT) for i in range(len(blocks) - 1)]
    last: dict[int, int] = {}
    for i, block in enumerate(blocks):
        if block.container in last:
            edges.append((last[block.container], i, SIBLING))
        last[block.container] = i
    content = cut([b.score() for b in blocks], edges)
    return "\n\n".join(b.text for b, kept in zip(blocks, content, strict=True) if kept)


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, the main ``text`` and its length of every page, repeated rows too."""

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": [main_text(h) for h in batch["html"]]})

    texts = pages.select("page_id", "url", "html").mapInPandas(extract, "page_id long, url string, text string")
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_pages(read_table(spark, folder, "pages"))
