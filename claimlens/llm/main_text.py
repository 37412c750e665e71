"""Main text of web pages by minimum cut.

A page is a row of text blocks.  A linear classifier rates each block on its own: where it stands, what
its surroundings are called, how much of it is links.  These ratings are the capacities that tie a block
to "content" or to "boilerplate".  Neighbouring blocks, and more so blocks with the same parent, are tied
to each other, so that a doubtful block goes with those around it.  The cheapest cut between both ends
labels the whole page at once.

Inside an article nothing is dropped for its own sake: links and names speak only against whole
containers there, never against a heading, a paragraph or a list.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Elements whose text is never shown as such.
SILENT = frozenset("head title script style noscript template textarea select button svg annotation annotation-xml iframe object canvas audio video".split())
#: Silent elements that hold running text only, and the elements that end them where their end tag is missing.
SILENT_RUNS = frozenset("title textarea select button".split())
ENDS_RUN = frozenset("article aside blockquote dl footer form h1 h2 h3 h4 h5 h6 header main nav ol p pre section table ul".split())
#: What a head holds; anything else ends it.
IN_HEAD = frozenset("title meta link base basefont bgsound script style noscript template".split())
#: Elements that end a block; all others are part of the running text.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6"
    " header hgroup hr html legend li main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements around what is not the article.
BOILERPLATE = frozenset("nav footer aside dialog menu".split())
#: Elements, and words in classes, ids and roles, that often are around what is not the article, but also around whole pages.
FORMS = frozenset("form search fieldset".split())
BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement sponsored sponsor promo promotion banner menu nav navbar navigation breadcrumb breadcrumbs sidebar"
    " footer masthead contentinfo complementary cookie cookies consent gdpr notice alert newsletter subscribe subscription signup login social"
    " share sharing related recommended popular trending popup modal overlay widget toolbar pagination pager copyright disclaimer search".split()
)
READERS = frozenset("comment comments commentlist reply replies respond discussion disqus".split())
#: Words that make a name say something about the page, as in ``no-sidebar`` or ``comments-open``.
STATES = frozenset("no has with without open closed enabled disabled on off".split())
#: Elements that group others, whose names count inside an article too.
CONTAINERS = frozenset("div section aside nav form fieldset dialog search".split())
_NAME = re.compile(r"[a-z]+")
_CUT_OFF = re.compile(r"<[a-zA-Z/][^<>]*\Z")

#: The classifier's weights, in log odds for content.
IN_ARTICLE, BESIDE_ARTICLE, NO_ARTICLE, IN_BOILERPLATE, IN_NAMED, PER_DOUBLING = 4.0, -3.0, 1.0, -8.0, -4.0, 0.3
LINKS, LINKED_CONTAINER = -4.0, -2.0
#: What it costs to part neighbours, and siblings on top.
NEIGHBOURS, SIBLINGS = 0.4, 0.6


class Block(NamedTuple):
    text: str
    parent: int
    in_article: bool
    boilerplate: bool
    linked: float  # the share of links: of the block's text, or inside an article, of its container's
    named: float  # how much a form or a name around it counts, from 0 to 1


class _Open(NamedTuple):
    """An open element, with the numbers of the innermost elements around its text that are forms or have a telling name."""

    tag: str = ""
    number: int = 0
    article: bool = False
    boilerplate: bool = False
    named: int = 0
    readers: int = 0
    container: int = 0  # the innermost one inside the article
    silent: bool = False


def _names(given: dict[str, str], tag: str, in_article: bool) -> set[str]:
    """Words of an element's class, id and role that may say what it holds.

    Inside an article only containers are judged by name, and sections not by their ids, which mostly
    repeat a heading.
    """
    if in_article and tag not in CONTAINERS:
        return set()
    used = ("class", "role") if in_article and tag == "section" else ("class", "id", "role")
    words = (set(_NAME.findall(name)) for k in used for name in given.get(k, "").lower().split())
    return {word for name in words if not name & STATES for word in name}


class _Blocks(HTMLParser):
    """Collects a page's text blocks with what stands around them."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, _Open]] = []
        self.open = [_Open()]
        self.unlinked = self.in_links = 0
        self.held = {0: (0, 0)}  # text outside and inside of links before each element, and once it is closed, in it
        self.frames: set[int] = set()  # elements with a name for comments that hold the page's article
        self.has_article = False
        self.count = self.links = self.linked = 0
        self.parts: list[str] = []

    def end_block(self):
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append((text, self.linked, self.open[-1]))
            self.unlinked += max(0, len(text) - self.linked)
            self.in_links += min(self.linked, len(text))
        self.parts, self.linked = [], 0

    def close_elements(self, depth):
        for element in self.open[depth:]:
            if element.tag in SILENT:
                continue
            unlinked, in_links = self.held[element.number]
            self.held[element.number] = self.unlinked - unlinked, self.in_links - in_links
        del self.open[depth:]

    def rated_blocks(self) -> list[Block]:
        """The blocks of a page that has been read to its end."""
        self.end_block()
        self.close_elements(0)
        found = []
        for text, linked, around in self.blocks:
            readers = around.readers > 0 and around.readers not in self.frames
            named = max(0.0, 1 - 2 * self.held[around.named][0] / max(1, self.unlinked)) if around.named else 0.0
            if around.article:
                unlinked, in_links = self.held[around.container] if around.container else (1, 0)
                links = in_links / max(1, unlinked + in_links)
            else:
                links = min(1.0, linked / len(text))
            found.append(Block(text, around.number, around.article and not readers, around.boilerplate or readers, links, named))
        return found

    def handle_starttag(self, tag, attrs):
        if tag == "body":
            self.close_elements(next((i for i, element in enumerate(self.open) if element.silent), len(self.open)))
        while self.open[-1].tag in SILENT_RUNS and tag in ENDS_RUN or self.open[-1].tag == "head" and tag not in IN_HEAD:
            self.close_elements(-1)
        if tag in SILENT:
            self.open.append(self.open[-1]._replace(tag=tag, silent=True))
        elif tag == "a":
            self.links = 1
        elif tag in ("br", "img", "hr", "wbr") and tag not in BLOCKS:
            self.parts.append(" ")
        elif tag in BLOCKS:
            self.end_block()
            if tag == "hr":
                return
            if tag == "p" and self.open[-1].tag == "p":
                self.close_elements(-1)
            _, _, article, boilerplate, named, readers, container, silent = self.open[-1]
            self.count += 1
            self.held[self.count] = self.unlinked, self.in_links
            given = {k: v or "" for k, v in attrs}
            names = _names(given, tag, article)
            if names & READERS:
                readers = self.count
            elif tag in ("article", "main", "h1") and not self.has_article:
                self.frames.add(readers)
            if tag in ("article", "main"):
                self.has_article = self.has_article or readers in self.frames or not readers
                article, boilerplate, named, container = True, False, 0, 0
            elif article and tag in CONTAINERS:
                container = self.count
            if tag in FORMS or names & BOILERPLATE_NAMES:
                named = self.count
            hidden = "hidden" in given or given.get("aria-hidden") == "true" or "display:none" in given.get("style", "").replace(" ", "")
            boilerplate = boilerplate or hidden or tag in BOILERPLATE or (tag == "header" and not article)
            self.open.append(_Open(tag, self.count, article, boilerplate, named, readers, container, silent))

    def handle_startendtag(self, tag, attrs):
        if tag not in SILENT:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag == "a":
            self.links = 0
        elif tag in BLOCKS or tag in SILENT:
            if tag in BLOCKS:
                self.end_block()
            for depth in range(len(self.open) - 1, 0, -1):
                if self.open[depth].tag == tag:
                    self.close_elements(depth)
                    break

    def handle_data(self, data):
        if self.open[-1].tag == "head" and data.strip():
            self.close_elements(-1)
        if not self.open[-1].silent:
            self.parts.append(data)
            if self.links:
                self.linked += len(data)


def blocks_of(html: str) -> list[Block]:
    """A page's text blocks in order; a tag that the page's end cuts off is left out."""
    parser = _Blocks()
    parser.feed(_CUT_OFF.sub("", html))
    parser.close()
    return parser.rated_blocks()


def rating(block: Block, page_has_article: bool) -> float:
    """The classifier's log odds that the block is content."""
    words = block.text.count(" ") + 1
    beside = BESIDE_ARTICLE if page_has_article else NO_ARTICLE
    place = beside + (IN_ARTICLE - beside) * (1 - block.named) if block.in_article else beside
    links = (LINKED_CONTAINER if block.in_article else LINKS) * block.linked
    return place + IN_BOILERPLATE * block.boilerplate + IN_NAMED * block.named + links + PER_DOUBLING * (words.bit_length() - 3)


def minimum_cut(gains: list[float], parents: list[int]) -> list[bool]:
    """The labelling that minimises the gains forgone plus the ties between unequal labels.

    A positive gain speaks for True.  Each node is tied to the one before, and to the last one with the
    same parent.  Elements are nested, so these ties never cross, and the cut needs no search for
    flows: once a node has all its ties, the best label for it is noted for every labelling of the two
    nodes that it still touches, which are then tied directly.  That takes one step a node.
    """
    # Nodes that may still get ties, each with the costs of all between it and the one before, by both labels.
    kept: list[int] = []
    costs: list[list[list[float]]] = []
    settled: list[tuple[int, int, int, list[list[bool]]]] = []
    last_child: dict[int, int] = {}
    own = [(max(g, 0.0), max(-g, 0.0)) for g in gains]  # the cost of False, of True

    def settle() -> None:
        """Take out the last node but one."""
        node, after, before = kept.pop(-2), costs.pop(), costs.pop()
        table, choice = [[0.0, 0.0], [0.0, 0.0]], [[False, False], [False, False]]
        for left in (0, 1):
            for right in (0, 1):
                no, yes = (before[left][x] + own[node][x] + after[x][right] for x in (0, 1))
                table[left][right], choice[left][right] = min(no, yes), yes < no
        costs.append(table)
        settled.append((node, kept[-2] if len(kept) > 1 else -1, kept[-1], choice))

    for i, parent in enumerate(parents):
        tie = NEIGHBOURS if i else 0.0
        kept.append(i)
        costs.append([[0.0, tie], [tie, 0.0]])
        if parent in last_child:
            while kept[-2] != last_child[parent]:
                settle()
            costs[-1][0][1] += SIBLINGS
            costs[-1][1][0] += SIBLINGS
        last_child[parent] = i
    while len(kept) > 1:
        settle()
    labels = [False] * len(gains)
    if kept:
        no, yes = (costs[0][0][x] + own[kept[0]][x] for x in (0, 1))
        labels[kept[0]] = yes < no
    for node, left, right, choice in reversed(settled):
        labels[node] = choice[labels[left] if left >= 0 else False][labels[right]]
    return labels


def main_text(html: str | None) -> str:
    """The article's blocks, one a line; empty for null and for pages without any."""
    blocks = blocks_of(html or "")
    has_article = any(b.in_article and not b.boilerplate and b.named < 0.5 for b in blocks)
    labels = minimum_cut([rating(b, has_article) for b in blocks], [b.parent for b in blocks])
    return "\n".join(b.text for b, content in zip(blocks, labels, strict=True) if content)


def extract(html: Column) -> Column:
    """Each page's main text, never null."""

    @F.arrow_udf("string")
    def extracted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array((main_text(page.as_py()) for page in batch), pa.string())

    return extracted(html)
