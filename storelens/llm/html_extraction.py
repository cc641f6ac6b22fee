"""Extracting the main text of web pages by minimum cut.

A page is cut into blocks: runs of text between block-level tags.  For every block a
classifier gives the cost of calling it content and the cost of calling it boilerplate.
Neighbouring blocks, and the next blocks with the same parent element, are joined by
edges that cost something if their labels differ, except across the edge of a named part.
The labelling with the least total cost is a minimum cut between content and boilerplate,
found by maximum flow, so a short paragraph between long ones stays and a link list beside
them goes, even inside an ``article``.

The classifier is a logistic model of text length, links and punctuation, which starts from
documented weights and is fitted on a bounded sample of pages whose markup names its own
parts (``article`` against ``nav``, ``footer`` and the like).  Where a page's tags name
a part, that adds to the costs.  So do class names and ids.  Those that also stand on
wrappers ("sidebar") are weak evidence, which long text outweighs, and an ``article`` or
``main`` inside counts as content again; those of notices, adverts and comments are strong.

Defined results for odd input: null and empty pages give an empty text; unclosed and
stray tags are tolerated; scripts, styles and comments never count as text; very long pages
are read whole, in time that grows with their length; a block that costs the same either way
is left out; repeated rows are extracted alike; an empty table gives an empty result; other
columns are ignored.
"""

from __future__ import annotations

import re
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.common import bounded_sample, read_table

# Tags that start and end blocks; any other tag stays inside its block.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary table tbody td tfoot th "
    "thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose text is never shown as text of the page.
HIDDEN = frozenset(
    "annotation annotation-xml audio button canvas datalist head iframe noscript object script select style svg template "
    "textarea video".split()
)
# Tags that end an open element of the second group, unless one of the third was opened since.
IMPLIED_ENDS = [
    (BLOCKS, ["p"], []),
    ({"li"}, ["li"], ["ul", "ol", "menu"]),
    ({"dt", "dd"}, ["dt", "dd"], ["dl"]),
    ({"td", "th"}, ["td", "th"], ["table"]),
    ({"tr", "tbody", "tfoot"}, ["tr"], ["table"]),
    ({"tbody", "tfoot"}, ["thead", "tbody"], ["table"]),
]
# A form may wrap the whole page, so it counts like a wrapper's class name.
BOILERPLATE_TAGS = frozenset("nav header footer aside menu dialog".split())
CONTENT_TAGS = frozenset("article main".split())


def _named(words: str) -> re.Pattern:
    return re.compile(rf"(?:^|[\s_-])(?:{words})(?:$|[\s_-])")


# Class names and ids that also stand on wrappers, and those that only stand on the thing itself.
LAYOUT_NAMES = _named(
    "banner|breadcrumbs?|footer|header|masthead|menu|modal|nav|navbar|navigation|newsletter|popup|promo|related|share|sharing|"
    "sidebar|social|sponsor(?:ed)?|subscribe|toolbar|widget"
)
NOTICE_NAMES = _named("ads?|adverts?|advertisement|comments?|consent|cookies?|disqus|notice|replies|respond")
# "has-sidebar" tells what an element holds, not what it is.
HOLDS_NAMES = re.compile(r"\S*\b(?:has|with|no|without)[_-]\S*")

# Costs are in log-odds.  The text of a block counts for up to ``TEXT_COST`` either way.
TEXT_COST = 4.0
# What it adds to the cost of boilerplate that a tag names the part as content: less than the text
# and the edges of a block together, so a list of links in an article goes, and a linked line between
# its paragraphs stays.
CONTENT_COST = 3.0
# What it adds to the cost of content that a tag names the part as boilerplate.
BOILERPLATE_COST = 5.0
# What class names and ids add to the cost of content: none, one of ``LAYOUT_NAMES``, one of ``NOTICE_NAMES``.
CLASS_COSTS = np.array([0.0, 3.0, 5.0])
ADJACENT_COST, SAME_PARENT_COST = 0.8, 0.8
# Weights of ``features`` before fitting: constant, log of words, share of linked words, sentence marks.
PRIOR_WEIGHTS = (-1.0, 0.8, -4.0, 1.0)
SAMPLE_PAGES = 500
SAMPLE_PAGE_CHARS = 50_000


@dataclass
class Block:
    words: list[str]
    linked: int
    parent: int
    evidence: int  # 1: in a part whose tag names it as content, -1: as boilerplate, 0: neither
    classed: int  # which of ``CLASS_COSTS`` the classes and ids around it call for


class _Element(NamedTuple):
    """An open element; see ``Block`` for the last three."""

    tag: str
    parent: int
    evidence: int
    classed: int


class _Blocks(HTMLParser):
    """Cuts a page into blocks.  Each tag takes the same time however many are open."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open = [_Element("", 0, 0, 0)]
        self.places: dict[str, list[int]] = defaultdict(list)  # where in ``open`` each tag is
        self.block_places: list[int] = []
        self.hidden_places: list[int] = []
        self.numbers = 0
        self.text: list[str] = []
        self.linked: list[str] = []

    def end_block(self) -> None:
        if self.text and (words := "".join(self.text).split()):
            self.blocks.append(Block(words, len(" ".join(self.linked).split()), *self.open[-1][1:]))
        self.text, self.linked = [], []

    def _place(self, tags: Iterable[str]) -> int:
        """Where the innermost open element of ``tags`` is; 0 if there is none."""
        return max((self.places[tag][-1] for tag in tags if self.places[tag]), default=0)

    def _close(self, place: int) -> None:
        for element in self.open[place:]:
            self.places[element.tag].pop()
        del self.open[place:]
        for places in (self.block_places, self.hidden_places):
            while places and places[-1] >= place:
                places.pop()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            if self.hidden_places and self.open[self.hidden_places[-1]].tag == "head":
                self._close(self.hidden_places[-1])  # the head's end tag may be left out
            if not self.hidden_places:
                self.end_block()
            hidden = self.hidden_places[-1] if self.hidden_places else 0
            for starts, ended, around in IMPLIED_ENDS:
                if tag in starts and (place := self._place(ended)) > max(self._place(around), hidden):
                    self._close(place)
        elif tag == "br":
            self.text.append(" ")
        if tag in VOID:
            return
        _, parent, evidence, classed = self.open[-1]
        names = HOLDS_NAMES.sub("", " ".join(value or "" for key, value in attrs if key in ("class", "id", "role")).lower())
        if evidence > 0:
            names = names.replace("header", "")  # content has its own header, with the title
        named = 0 if tag in ("html", "body") else 2 if NOTICE_NAMES.search(names) else int(tag == "form" or LAYOUT_NAMES.search(names) is not None)
        if tag in CONTENT_TAGS and evidence >= 0 and classed < 2 and not (named and classed):
            # Set apart inside content, it may be a teaser: its text decides.
            apart = classed and self._place(CONTENT_TAGS)
            evidence, classed = int(not apart), 0
        elif tag in BOILERPLATE_TAGS and not (tag == "header" and evidence > 0):
            evidence = -1
        elif named and evidence >= 0:
            evidence, classed = 0, max(named, classed)
        self.numbers += 1
        self.places[tag].append(len(self.open))
        if tag in BLOCKS:
            self.block_places.append(len(self.open))
            parent = parent if tag == "p" else self.numbers
        if tag in HIDDEN:
            self.hidden_places.append(len(self.open))
        self.open.append(_Element(tag, parent, evidence, classed))

    def handle_endtag(self, tag: str) -> None:
        place = self._place([tag])
        if tag in BLOCKS and not (self.hidden_places and place > self.hidden_places[0]):
            self.end_block()
        # The end of a phrase does not reach out of its block.
        if place and (tag in BLOCKS or tag in HIDDEN or not self.block_places or place > self.block_places[-1]):
            self._close(place)

    def handle_data(self, data: str) -> None:
        if not self.hidden_places:
            self.text.append(data)
            if self.places["a"]:
                self.linked.append(data)


def page_blocks(html: str | None) -> list[Block]:
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    return parser.blocks


def features(blocks: list[Block]) -> np.ndarray:
    rows = [
        (1.0, np.log(len(b.words)), min(b.linked / len(b.words), 1.0), float(b.words[-1][-1] in ".!?:;\"'”»)"))
        for b in blocks
    ]
    return np.array(rows).reshape(-1, len(PRIOR_WEIGHTS))


def fit_weights(blocks: list[Block], rounds: int = 25) -> np.ndarray:
    """Logistic weights from blocks whose part of the page is named, drawn towards ``PRIOR_WEIGHTS``.

    Content and boilerplate count alike in sum; without blocks of both kinds the prior stays.
    """
    named = [b for b in blocks if b.evidence]
    prior = weights = np.array(PRIOR_WEIGHTS)
    x, y = features(named), np.array([b.evidence > 0 for b in named], float)
    if not 0 < y.sum() < len(y):
        return prior
    counts = np.where(y > 0, len(y) / 2 / y.sum(), len(y) / 2 / (len(y) - y.sum()))
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (counts * (p - y)) + (weights - prior)
        curve = (x * (counts * p * (1 - p))[:, None]).T @ x + np.eye(len(prior))
        weights = weights - np.linalg.solve(curve, slope)
    return weights


def minimum_cut(gains: np.ndarray, edges: list[tuple[int, int, float]]) -> np.ndarray:
    """Which nodes are on the source's side of a minimum cut.

    A positive gain is the capacity from the source to a node, a negative one that from
    the node to the sink; edges join two nodes both ways.  Flow is pushed along shortest
    paths, level by level.
    """
    supply, demand = np.maximum(gains, 0).tolist(), np.maximum(-gains, 0).tolist()
    near: list[list[int]] = [[] for _ in supply]
    to, room = [], []
    for a, b, capacity in edges:
        near[a].append(len(to))
        near[b].append(len(to) + 1)
        to += [b, a]
        room += [capacity, capacity]
    tiny = 1e-9
    while True:
        level = [-1] * len(near)
        queue = deque(i for i, s in enumerate(supply) if s > tiny)
        for i in queue:
            level[i] = 0
        reaches = False
        while queue:
            i = queue.popleft()
            reaches |= demand[i] > tiny
            for e in near[i]:
                if room[e] > tiny and level[to[e]] < 0:
                    level[to[e]] = level[i] + 1
                    queue.append(to[e])
        if not reaches:
            return np.array(level) >= 0
        next_edge = [0] * len(near)
        for start in (i for i, s in enumerate(supply) if s > tiny):
            path, at = [], start
            while supply[start] > tiny:
                if demand[at] > tiny:
                    flow = min([supply[start], demand[at], *(room[e] for e in path)])
                    supply[start] -= flow
                    demand[at] -= flow
                    for e in path:
                        room[e] -= flow
                        room[e ^ 1] += flow
                    path, at = [], start
                elif next_edge[at] < len(near[at]):
                    e = near[at][next_edge[at]]
                    if room[e] > tiny and level[to[e]] == level[at] + 1:
                        path.append(e)
                        at = to[e]
                    else:
                        next_edge[at] += 1
                elif path:
                    at = to[path.pop() ^ 1]
                    next_edge[at] += 1
                else:
                    break


def main_text(html: str | None, weights: np.ndarray) -> str:
    """The page's content blocks, one to a line."""
    blocks = page_blocks(html)
    if not blocks:
        return ""
    evidence = np.array([b.evidence for b in blocks])
    gains = np.clip(features(blocks) @ weights, -TEXT_COST, TEXT_COST)
    gains += np.select([evidence > 0, evidence < 0], [CONTENT_COST, -BOILERPLATE_COST], 0.0) - CLASS_COSTS[[b.classed for b in blocks]]
    # Labels are expected to change where the markup names a part, so no edge leads there.
    alike = lambda i, j: (blocks[i].evidence < 0, blocks[i].classed) == (blocks[j].evidence < 0, blocks[j].classed)
    edges = [(i, i + 1, ADJACENT_COST) for i in range(len(blocks) - 1) if alike(i, i + 1)]
    latest: dict[int, int] = {}
    for i, block in enumerate(blocks):
        if block.parent in latest and alike(latest[block.parent], i):
            edges.append((latest[block.parent], i, SAME_PARENT_COST))
        latest[block.parent] = i
    content = minimum_cut(gains, edges)
    return "\n".join(" ".join(block.words) for block, keep in zip(blocks, content) if keep)


def fit_on_pages(pages: DataFrame, sample_pages: int = SAMPLE_PAGES) -> np.ndarray:
    """Fit the classifier on about ``sample_pages`` pages, picked by a hash of their id.

    Pages over ``SAMPLE_PAGE_CHARS`` are left out of the sample, which bounds its size.
    """
    short = pages.where(F.length("html") <= SAMPLE_PAGE_CHARS).select("page_id", "html")
    sample = sorted(row["html"] for row in bounded_sample(short, "page_id", sample_pages).collect())
    return fit_weights([block for html in sample for block in page_blocks(html)])


def extracted_texts(pages: DataFrame, weights: np.ndarray) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every page."""
    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py(), weights) for html in batch.column(2)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("bigint"), "url", "html").mapInArrow(extract, "page_id bigint, url string, text string")


def run_html_extraction(spark: SparkSession, location: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, location, "pages")
    return extracted_texts(pages, fit_on_pages(pages)).withColumn("n_chars", F.length("text").cast("bigint"))
