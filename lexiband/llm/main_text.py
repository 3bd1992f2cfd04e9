"""The main text of web pages, by composite text density.

Articles are long runs of text with few tags and few links; menus and footers
are the opposite. For every element the characters per tag are computed and
lowered the more of them are links. The densities of an element's children
are summed, and the subtree with the largest sum is the core of the article.
If it stands in an ``article`` or ``main`` element, all of that element is the
article. Otherwise the lowest density on the way from the core up to the body
is the threshold at which text beside it counts as part of the article, and
headings and paragraphs without links beside it always do. Of subtrees with equal
sums the first in the page is taken.

Elements that never hold article text, by their tag or by what their class,
id or role says, are left out from the start. A class can also speak of what an
element has beside it, as in "has-sidebar", so one that holds the article stays.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Set
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that never hold article text.
SKIPPED = frozenset(
    "script style noscript template head title nav footer aside button select textarea option iframe object svg math canvas "
    "audio video dialog menu datalist".split()
)
# What can stand in a head; anything else ends it, even without an end tag.
IN_HEAD = frozenset("html head title meta link base script style noscript template".split())
# Words in a class, id or role that mark what stands beside an article.
BESIDE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|alert|popup|modal|newsletter|subscribe|"
    r"sidebar|side|widget|related|recommended|share|sharing|social|comments?|replies|respond|disqus|nav\w*|menu|breadcrumbs?|"
    r"pagination|pager|footer|masthead|site-header|page-header|toolbar|search|login|signup|complementary|contentinfo)(?:$|[\s_-])",
    re.IGNORECASE,
)
# Formatting within a line of text: it neither starts a block nor counts as a tag. Links do count.
INLINE = frozenset(
    "abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup "
    "time tt u var wbr".split()
)
# What marks a reader's comment that is an article element by itself.
COMMENT = re.compile(r"(?:^|[\s_-])comments?(?:$|[\s_-])", re.IGNORECASE)
# A class marks a single paragraph only as a whole: "share" does, "share-price" does not.
PARAGRAPHS = frozenset("p pre blockquote h1 h2 h3 h4 h5 h6".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
WHOLE = frozenset(("article", "main"))
# Start tags that end an open element of the same group.
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
BLOCKS_END_P = frozenset(
    "address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split()
)

# A start or end tag of a smaller element has no effect beyond the nearest of these.
CONTAINERS = frozenset("ul ol dl table td th article section main div blockquote".split())


class Node:
    __slots__ = ("tag", "parent", "children", "chars", "tags", "link_chars", "link_tags", "first", "last", "density", "total", "skipped", "beside", "comment")

    def __init__(self, tag: str, parent: Node | None, first: int, skipped: bool):
        self.tag, self.parent, self.first, self.last, self.skipped = tag, parent, first, first, skipped
        self.beside = self.comment = False
        self.children: list[Node] = []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.total = 0.0


class PageTree(HTMLParser):
    """Elements with their counts; ``texts`` holds the pieces of text in page order, None where a block ends."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.node = Node("body", None, 0, False)
        self.texts: list[str | None] = []
        self.nodes = [self.root]
        self.in_head = False

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Sections such as ``<![if IE]>`` are comments in HTML, whatever they say."""
        return self.parse_bogus_comment(i)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.in_head and tag not in IN_HEAD:
            self._close({"head"}, frozenset())
        self.in_head = tag == "head" or self.in_head and tag in IN_HEAD
        if tag in ("html", "body") or tag in INLINE:
            return
        if tag != "a":
            self.texts.append(None)
        if tag in VOID:
            return
        closed = CLOSES.get(tag) or (tag in BLOCKS_END_P and {"p"})
        if closed:
            self._close(closed, CONTAINERS - closed)
        parent = self.node
        skipped = parent.skipped or tag in SKIPPED or tag == "header" and not self._within(WHOLE)
        skipped = skipped or any(k == "hidden" for k, _ in attrs)
        self.node = Node(tag, parent, len(self.texts), skipped)
        if not skipped and attrs:
            names = [v for k, v in attrs if v and k in ("class", "id", "role")]
            self.node.comment = any(COMMENT.search(v) for v in names)
            if tag in PARAGRAPHS:
                self.node.beside = any(BESIDE.fullmatch(name) for v in names for name in v.split())
            else:
                self.node.beside = self.node.comment if tag in WHOLE else any(BESIDE.search(v) for v in names)
        # A form stands beside the article, unless it is wrapped around the page.
        self.node.beside = self.node.beside or tag == "form"
        parent.children.append(self.node)
        self.nodes.append(self.node)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE or tag in VOID:
            return
        if tag != "a":
            self.texts.append(None)
        self._close({tag}, CONTAINERS if tag in ("a", "p") else frozenset())

    def handle_data(self, data: str) -> None:
        if not self.node.skipped:
            self.texts.append(data)
            self.node.chars += len("".join(data.split()))

    def _within(self, tags: frozenset[str]) -> bool:
        node: Node | None = self.node
        while node and node.tag not in tags:
            node = node.parent
        return node is not None

    def _close(self, tags: Set[str], stop: Set[str]) -> None:
        """End the nearest open element of ``tags``, unless one of ``stop`` comes first."""
        node = self.node
        while node.parent and node.tag not in tags:
            if node.tag in stop:
                return
            node = node.parent
        if node.parent:
            while self.node is not node.parent:
                self.node.last = len(self.texts)
                self.node = self.node.parent

    def finish(self) -> None:
        self.close()
        while self.node:
            self.node.last = len(self.texts)
            self.node = self.node.parent


def _leave_out_beside(tree: PageTree) -> None:
    """Skip the elements that are marked as beside the article, except for those that hold it.

    An element holds the article if it has most of the page's text, or the title
    and more text than stands outside marked elements, or an ``article`` or
    ``main`` element while none stands outside them.
    What is marked as comments must have the page's title as well.
    """
    held, whole, title = ({n: 0 for n in tree.nodes} for _ in range(3))
    for node in reversed(tree.nodes):
        held[node] += node.chars
        whole[node] |= node.tag in WHOLE and not node.beside and held[node] > 0
        title[node] |= node.tag == "h1"
        if node.parent:
            for counts in (held, whole, title):
                counts[node.parent] += counts[node]
    outside = {tree.root}
    for node in tree.nodes[1:]:
        if node.parent in outside and not node.beside:
            outside.add(node)
    free = any(n.tag in WHOLE and held[n] for n in outside)
    free_chars = sum(n.chars for n in outside)
    left_out = set()
    for node in tree.nodes[1:]:
        holds = 2 * held[node] > held[tree.root] or title[node] and held[node] > free_chars or whole[node] and not free
        if node.parent in left_out or node.beside and not (holds and (title[node] or not node.comment)):
            left_out.add(node)
            node.skipped, node.chars = True, 0
            tree.texts[node.first : node.last] = [None] * (node.last - node.first)


def _measure(nodes: list[Node]) -> None:
    """Counts, density and sum of the children's densities for every element, children first."""
    for node in reversed(nodes):
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, 1
        if node.parent and not node.skipped:
            parent = node.parent
            parent.chars += node.chars
            parent.tags += node.tags + 1
            parent.link_chars += node.link_chars
            parent.link_tags += node.link_tags
    body = nodes[0]
    links = body.link_chars / max(body.chars, 1)
    for node in nodes:
        if node.chars and not node.skipped:
            tags, link_chars, link_tags = max(node.tags, 1), max(node.link_chars, 1), max(node.link_tags, 1)
            base = math.log(node.chars / max(node.chars - node.link_chars, 1) * node.link_chars + links * node.chars + math.e)
            node.density = node.chars / tags * max(math.log(node.chars / link_chars * tags / link_tags), 0.0) / max(math.log(base), 1.0)
    for node in nodes:
        node.total = sum(c.density for c in node.children) or node.density


def _is_prose(node: Node, texts: list[str | None]) -> bool:
    """Whether an element is made of paragraphs without links and ends with a sentence, however short."""
    if node.link_chars or not (node.tag == "p" or node.children and all(c.tag == "p" for c in node.children)):
        return False
    return "".join(t for t in texts[node.first : node.last] if t).rstrip().endswith((".", "!", "?", "…", "”", '"', "。"))


def _article(nodes: list[Node], texts: list[str | None]) -> list[tuple[int, int]]:
    """Spans of ``texts`` that make up the article, in page order."""
    core = max((n for n in nodes if n.chars and not n.skipped), key=lambda n: n.total)
    path = [core, *_above(core)]
    named = [n for n in path if n.tag in WHOLE]
    if named:
        return [(named[-1].first, named[-1].last)]
    threshold = min(n.density for n in path)
    beside = (c for n in path[1:] for c in n.children if c not in path and c.chars and not c.skipped)
    spans = [(c.first, c.last) for c in beside if c.density >= threshold or c.tag in HEADINGS or _is_prose(c, texts)]
    return sorted([(core.first, core.last), *spans])


def _above(node: Node) -> list[Node]:
    found = []
    while node.parent:
        node = node.parent
        found.append(node)
    return found


def main_text(html: str | None) -> str:
    """The article of one page: its blocks in page order, with single spaces; empty if there is none."""
    tree = PageTree()
    tree.feed(html or "")
    tree.finish()
    if any(n.beside for n in tree.nodes):
        _leave_out_beside(tree)
    _measure(tree.nodes)
    if not tree.root.chars:
        return ""
    pieces = (" " if t is None else t for first, last in _article(tree.nodes, tree.texts) for t in [None, *tree.texts[first:last]])
    return " ".join("".join(pieces).split())


def extract_main_text(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, url, text, n_chars (code points). Null html gives empty text."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py()) for html in batch.column("html")]
            columns = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["page_id", "url", "text", "n_chars"])

    id_type = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(extract, f"page_id {id_type}, url string, text string, n_chars long")
