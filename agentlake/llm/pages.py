"""Main text of web pages by scoring the element tree.

Every text block gives points to the elements around it: one for being there,
one for each comma, up to three for length, less its share of link text. The
element with the most points is the article body; it widens to an enclosing
``article`` or ``main`` element. Of its siblings, those that score alike or hold
long text with few links are kept too, with headings and short text between them.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose text never belongs to the article.
DROPPED = frozenset("aside button canvas datalist dialog footer head iframe map menu nav noscript object option "
                    "script select style svg template textarea title video audio".split())
#: Words in class, id or role that mark menus, notices, adverts, sidebars and reader comments.
BOILERPLATE = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies disqus footer header masthead menu modal nav navbar navigation newsletter notice "
    "notices pagination popup promo promoted promotion related reply replies respond search share sharing sidebar skip "
    "social sponsor sponsored subscribe subscription toolbar widget".split())
#: Those of them that mark what readers wrote, which may be longer than the article.
READERS = frozenset("comment comments disqus replies reply respond".split())
#: Words before a boilerplate word that make it describe the layout, as in "has-sidebar".
LAYOUT = re.compile(r"\b(has|with|no|without)[^a-z]+[a-z]+")
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
#: Elements whose open copy ends where a new one begins.
ENDS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
        "td": {"td", "th"}, "th": {"td", "th"}}
BODIES = frozenset(["article", "main"])
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
SIBLING_SHARE = 0.2
#: Characters from which a sibling counts by its length alone, and the share of link text that it may have.
LONG_TEXT, LINK_SHARE = 80, 0.25


class _Tree(HTMLParser):
    """Text blocks of a page with the element that holds each."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.hidden = ["html"], [0], [False]
        self.marks: dict[int, bool] = {}
        self.replies: set[int] = set()
        self.open = [0]
        self.blocks: list[tuple[int, str, int]] = []
        self.text: list[str] = []
        self.linked = self.links = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.blocks.append((self.open[-1], text, min(self.linked, len(text))))
        self.text, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in INLINE:
            if tag == "br":
                self.text.append(" ")
            self.links += tag == "a"
            if tag != "span" or not self.marked(attrs):
                return
        elif tag in VOID:
            return self.end_block()
        self.end_block()
        while tag in ENDS and self.tags[self.open[-1]] in ENDS[tag]:
            self.open.pop()
        inside = self.open[-1]
        hide = tag in DROPPED or tag == "header" and not any(self.tags[node] in BODIES for node in self.open)
        words = self.marked(attrs) if tag not in ("html", "body", "header", *BODIES) else set()
        if words or tag == "form":
            self.marks[len(self.tags)] = not READERS.isdisjoint(words)
        if tag == "article" and not READERS.isdisjoint(self.marked(attrs)):
            self.replies.add(len(self.tags))
        self.tags.append(tag)
        self.parents.append(inside)
        self.hidden.append(hide or self.hidden[inside])
        self.open.append(len(self.tags) - 1)

    @staticmethod
    def marked(attrs: list) -> set[str]:
        """Boilerplate words that name the element."""
        found = set()
        for name in " ".join(value or "" for key, value in attrs if key in ("class", "id", "role")).split():
            found.update(re.split("[^a-z]+", LAYOUT.sub(" ", re.sub("(?<=[a-z])(?=[A-Z])", "-", name).lower())))
        return found & BOILERPLATE

    def shown(self) -> list[tuple[int, str, int]]:
        """Text blocks without those in marked elements, unless the element wraps the page's own text.

        It does when it holds the article: the one with the fewest marked elements
        around it, if it has more text than lies outside of all of them. What readers
        wrote is the article only where nothing lies outside. On pages without an
        article, it does when it holds most of the text that readers did not write.
        An article named as a comment is one where the page has another article.
        """
        if self.replies:
            filled = {node for node, _, _ in self.blocks}
            for node in range(len(self.tags) - 1, 0, -1):
                if node in filled:
                    filled.add(self.parents[node])
            if any(self.tags[node] == "article" and node not in self.replies for node in filled):
                self.marks.update(dict.fromkeys(self.replies, True))
        if not self.marks:
            return self.blocks
        n = len(self.tags)
        depth, readers, hidden = [0] * n, [False] * n, [False] * n
        for node in range(1, n):
            depth[node] = depth[self.parents[node]] + (node in self.marks)
            readers[node] = readers[self.parents[node]] or self.marks.get(node, False)
        size, written = [0] * n, [0] * n
        for node, text, linked in self.blocks:
            size[node] += len(text) - linked
            written[node] += 0 if readers[node] else len(text) - linked
        outside = sum(size[node] for node in range(n) if not depth[node])
        for node in range(n - 1, 0, -1):
            size[self.parents[node]] += size[node]
            written[self.parents[node]] += written[node]
        bodies = [node for node in range(n) if self.tags[node] in BODIES and size[node]]
        fewest = min((depth[node] for node in bodies), default=0)
        own = [node for node in bodies if depth[node] == fewest and (
            not fewest or self.tags[node] == "main" or size[node] > outside and not (outside and readers[node]))]
        around = set()
        for node in own:
            while node and node not in around:
                around.add(node)
                node = self.parents[node]
        for node in range(1, n):
            wraps = node in around if own else 2 * written[node] > written[0]
            hidden[node] = hidden[self.parents[node]] or node in self.marks and not wraps
        return [block for block in self.blocks if not hidden[block[0]]]

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = max(0, self.links - 1)
        at = next((i for i in range(len(self.open) - 1, 0, -1) if self.tags[self.open[i]] == tag), 0)
        if at:
            self.end_block()
            del self.open[at:]
        elif tag not in INLINE:
            self.end_block()

    def handle_data(self, data: str) -> None:
        if not self.hidden[self.open[-1]]:
            self.text.append(data)
            self.linked += len(data) if self.links else 0


def main_text(html: str | None) -> str:
    """Article text of one page: blocks in page order, one per line; empty when the page has none."""
    tree = _Tree()
    tree.feed(html or "")
    tree.close()
    tree.end_block()
    blocks = tree.shown()
    if not blocks:
        return ""
    points = [0.0] * len(tree.tags)
    for node, text, linked in blocks:
        worth = (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - linked / len(text))
        holder = tree.parents[node] if tree.tags[node] not in ("div", "section", *BODIES, "body") else node
        for share in (1, 0.5, 0.25):
            points[holder] += worth * share
            if holder == 0:
                break
            holder = tree.parents[holder]
    best = max(range(len(points)), key=points.__getitem__)
    body = best
    while body and tree.tags[body] not in BODIES:
        body = tree.parents[body]
    return "\n".join(text for _, text, _ in _with_siblings(tree, blocks, points, body or best, bool(body)))


def _with_siblings(tree: _Tree, blocks: list[tuple[int, str, int]], points: list[float], top: int, same_tag: bool) -> list[tuple[int, str, int]]:
    """Blocks of the article body ``top`` and of the siblings that belong to it, in page order."""
    worth, parent, child = points[top], tree.parents[top], top
    holders = {0}
    while child:
        holders.add(child)
        child = tree.parents[child]
    if not same_tag:
        # The closest element around it that holds other text too.
        meet = [0] * len(tree.tags)
        for node in range(1, len(meet)):
            meet[node] = node if node in holders else meet[tree.parents[node]]
        parent = max((meet[node] for node, _, _ in blocks if meet[node] != top), default=top)
    if parent == top:
        return blocks
    under = [-1] * len(tree.tags)
    under[parent] = parent
    for node in range(parent + 1, len(under)):
        under[node] = node if tree.parents[node] == parent else under[tree.parents[node]]
    top = under[top]
    near = [(under[block[0]], block) for block in blocks if under[block[0]] >= 0]
    # Text directly in the parent stands for itself, block by block.
    parts = [(child, [block for _, block in group]) for (child, _), group in
             groupby(near, key=lambda pair: (pair[0], pair[1] if pair[0] == parent else None))]
    if same_tag:
        parts = [part for part in parts if tree.tags[part[0]] == tree.tags[top] and part[0] != parent]
    good, plain = [], []
    for i, (child, group) in enumerate(parts):
        size, linked = sum(len(text) for _, text, _ in group), sum(linked for _, _, linked in group)
        plain.append(child == top or linked <= LINK_SHARE * size)
        if child == top or child != parent and points[child] >= SIBLING_SHARE * worth or plain[i] and size >= LONG_TEXT:
            good.append(i)
    first, last = good[0], good[-1]
    first = next((i for i in range(first) if tree.tags[parts[i][0]] in HEADINGS), first)
    return [block for i in range(first, last + 1) if i in good or plain[i] or tree.tags[parts[i][0]] in HEADINGS for block in parts[i][1]]


def extract_pages(pages: DataFrame, html: str = "html", into: str = "text") -> DataFrame:
    """Add ``into``, the main text of each page's HTML; null or empty pages give an empty text."""

    @F.pandas_udf("string")
    def extract(column: pd.Series) -> pd.Series:
        return column.map(main_text)

    return pages.withColumn(into, extract(F.coalesce(F.col(html), F.lit(""))))


def page_texts(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, url, text and its length in characters."""
    return extract_pages(pages.select("page_id", "url", "html")).select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))
