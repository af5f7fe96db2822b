"""Extract the main text of web pages by wrapper induction.

Pages of one host are parsed into trees and aligned with a typical page of the same host by simple tree matching. Aligned nodes
whose text stays the same from page to page belong to the host's template; slots whose text varies hold content. The
main text is the article region, or, in pages that mark none, the part of the tree that holds most of the varying text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltline.llm.urls import host_of

GROUP_PAGES = 256  # pages of a host that are aligned together; bounds a task's memory
FEWEST = 4  # different pages needed before unchanging text counts as template
DEEPEST = 150  # levels of a tree; what lies deeper is taken into the element at that level

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
# Elements that never hold main text.
SKIPPED = frozenset("aside audio button canvas datalist dialog footer form head iframe input menu nav noscript object "
                    "script select style svg template textarea title video".split())
# Words in class, id or role values that mark parts around the main text.
MARKS = frozenset("ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary "
                  "consent contentinfo cookie cookies disclaimer footer masthead menu nav navbar navigation newsletter notice "
                  "popup promo promoted promotion related respond search share sharing sidebar signup social sponsor "
                  "sponsored subscribe toolbar widget".split())
# Before a mark, these words say how a wrapper is laid out, as in "with-sidebar"; the wrapper itself is no such part.
LAYOUT = frozenset("has have hide hides no show shows with without".split())
# Elements whose start ends an open element of the given kinds.
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}
BLOCKS_ENDING_P = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main "
                            "nav ol pre section table ul".split())
_WORD = re.compile("[a-z]+")


class Node:
    __slots__ = ("tag", "marks", "children", "main", "elements", "shape", "below")

    def __init__(self, tag: str, marks: frozenset = frozenset(), main: bool = False):
        self.tag, self.marks, self.main = tag, marks, main
        self.children: list[Node | str] = []

    @property
    def skipped(self) -> bool:
        return self.tag in SKIPPED or bool(self.marks)

    def measure(self) -> None:
        """Note the child elements, the shape (equal for equal trees of tags) and all nodes of the tree."""
        self.elements = [c for c in self.children if isinstance(c, Node)]
        for child in self.elements:
            child.measure()
        self.shape = hash((self.tag, *(c.shape for c in self.elements)))
        self.below = [self, *(n for c in self.elements for n in c.below)]


def marks_of(names: str) -> frozenset:
    """The marks among lower-case class, id and role values."""
    words = (_WORD.findall(name) for name in names.split())
    return MARKS.intersection(w for name in words if LAYOUT.isdisjoint(name) for w in name)


class TreeBuilder(HTMLParser):
    """A forgiving parser: unclosed elements end with their parent, stray end tags are ignored.

    Elements below the deepest level leave only their text and their breaks between blocks in the tree.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("html")
        self.open = [self.root]

    def handle_starttag(self, tag, attrs):
        if tag in ("html", "body"):
            return
        closes = CLOSES.get(tag) or ({"p"} if tag in BLOCKS_ENDING_P else None)
        if closes:
            for i in range(len(self.open) - 1, 0, -1):
                if self.open[i].tag in closes:
                    del self.open[i:]
                    break
                if self.open[i].tag not in INLINE:
                    break
        names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v).lower()
        hidden = any(k == "hidden" for k, _ in attrs)
        marks = marks_of(names) if names else frozenset()
        node = Node(tag, frozenset(marks | {"hidden"}) if hidden else frozenset(marks), tag in ("article", "main") or "main" in names.split())
        self.attach(node)
        if tag not in VOID:
            self.open.append(node)

    def handle_endtag(self, tag):
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                if i > DEEPEST:
                    self.attach(Node(tag))
                return

    def handle_data(self, data):
        self.attach(data)

    def attach(self, child: Node | str) -> None:
        parent = self.open[-1]
        if len(self.open) <= DEEPEST:
            parent.children.append(child)
            return
        skipped = len(self.open) > DEEPEST + 1 and parent.skipped
        if isinstance(child, Node):
            if skipped:
                child.marks |= {"hidden"}
            elif child.tag not in INLINE:
                self.open[DEEPEST].children.append(Node("div"))
        elif not skipped:
            self.open[DEEPEST].children.append(child)

    def parse_marked_section(self, i, report=1):
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:  # a section of no known kind, which browsers read as a comment
            return self.parse_bogus_comment(i)


def open_wrappers(root: Node) -> None:
    """Take the marks off elements around the article or main part, if the page has none outside marked elements.

    An article that is itself marked, such as a comment, does not open the part that it is in.
    """
    found, stack = [], [(root, ())]
    while stack:
        node, around = stack.pop()
        if node.main and not (node.marks and node.tag == "article"):
            found.append((node.tag, around))
        if node.marks and not node.main:
            around = (*around, node)
        stack += [(c, around) for c in node.elements if c.tag not in SKIPPED and "hidden" not in c.marks]
    wanted = [around for tag, around in found if tag == "article"] or [around for _, around in found]
    if all(wanted):
        for node in {n for around in wanted for n in around}:
            node.marks = frozenset()


def parse(html: str | None) -> Node:
    builder = TreeBuilder()
    builder.feed(html or "")
    builder.close()
    builder.root.measure()
    open_wrappers(builder.root)
    return builder.root


def blocks(node: Node, template: frozenset = frozenset(), top: bool = True) -> Iterator[str | None]:
    """The text pieces below a node in page order, with None between blocks; template and skipped parts left out."""
    if not top and (node.skipped or id(node) in template):
        return
    is_block = node.tag not in INLINE
    if is_block:
        yield None
    for child in node.children:
        if isinstance(child, str):
            yield child
        else:
            yield from blocks(child, template, False)
    if is_block:
        yield None


def text_of(node: Node, template: frozenset = frozenset()) -> str:
    """All text below a node: white space made single, blocks joined by one space."""
    return " ".join("".join(" " if piece is None else piece for piece in blocks(node, template)).split())


def main_regions(root: Node) -> list[Node]:
    """The outermost elements that a page itself marks as its article or main part."""
    found, stack = [], [root]
    while stack:
        node = stack.pop()
        for child in reversed(node.children):
            if isinstance(child, Node) and not (child.skipped and not child.main):
                stack.append(child)
        if node.main:
            found.append(node)
            del stack[len(stack) - sum(isinstance(c, Node) and not (c.skipped and not c.main) for c in node.children):]
    articles = [n for n in found if n.tag == "article"]
    return articles or found


def align(left: Node, right: Node) -> tuple[int, list[tuple[Node, Node]]]:
    """Simple tree matching: the most node pairs that keep order and parents, and those pairs."""
    if left.tag != right.tag:
        return 0, []
    if left.shape == right.shape:
        return len(left.below), list(zip(left.below, right.below))
    a, b = left.elements, right.elements
    # Equal subtrees at both ends match whole, so only what lies between them needs the full comparison.
    shorter = min(len(a), len(b))
    head = next((i for i in range(shorter) if a[i].shape != b[i].shape), shorter)
    tail = next((i for i in range(shorter - head) if a[-1 - i].shape != b[-1 - i].shape), shorter - head)
    parts = [align(x, y) for x, y in zip(a[:head], b[:head])]
    parts += _align_lists(a[head : len(a) - tail], b[head : len(b) - tail])
    parts += [align(x, y) for x, y in zip(a[len(a) - tail :], b[len(b) - tail :])]
    return 1 + sum(n for n, _ in parts), [(left, right), *(pair for _, found in parts for pair in found)]


def _align_lists(a: list[Node], b: list[Node]) -> list[tuple[int, list[tuple[Node, Node]]]]:
    if not a or not b:
        return []
    score = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    pairs = {}
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            pairs[i, j] = align(x, y)
            score[i + 1][j + 1] = max(score[i][j + 1], score[i + 1][j], score[i][j] + pairs[i, j][0])
    chosen, i, j = [], len(a), len(b)
    while i and j:
        if score[i][j] == score[i - 1][j]:
            i -= 1
        elif score[i][j] == score[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            chosen.append(pairs[i, j])
    return chosen[::-1]


Aligned = list[tuple[Node, Node]]


def template_nodes(trees: list[Node], aligned: list[Aligned]) -> list[frozenset]:
    """For each page the nodes whose text is the same in most aligned pages of the host.

    A slot of the first tree counts as template if at least `FEWEST` pages fill it and three quarters of them with the
    same text.
    """
    slots: dict[int, dict[str, list[tuple[int, int]]]] = {}
    for page, pairs in enumerate(aligned):
        for slot, node in pairs:
            if node.tag not in INLINE and not node.skipped and any(isinstance(c, str) for c in node.children):
                slots.setdefault(id(slot), {}).setdefault(text_of(node), []).append((page, id(node)))
    found: list[set[int]] = [set() for _ in trees]
    for texts in slots.values():
        filled = sum(len(nodes) for text, nodes in texts.items() if text)
        for text, nodes in texts.items():
            if text and filled >= FEWEST and 4 * len(nodes) >= 3 * filled:
                for page, node in nodes:
                    found[page].add(node)
    return [frozenset(x) for x in found]


def densest(root: Node, template: frozenset) -> Node:
    """The smallest part of a page that still holds most of its varying text."""
    node, size = root, len(text_of(root, template))
    while True:
        inner = [(len(text_of(c, template)), i, c) for i, c in enumerate(node.children)
                 if isinstance(c, Node) and c.tag not in INLINE and not c.skipped and id(c) not in template]
        largest = max(inner, default=None, key=lambda x: x[:2])
        if largest is None or 2 * largest[0] <= size or largest[2].tag in ("p", "li", "td", "tr"):
            return node
        node = largest[2]


def content_slots(trees: list[Node], aligned: list[Aligned], template: frozenset) -> list[Node]:
    """The nodes of the first tree that hold the content: those that most pages mark as main, or the densest part."""
    marked = [{id(n) for n in main_regions(tree)} for tree in trees]
    votes: dict[int, int] = {}
    for regions, pairs in zip(marked, aligned):
        for slot, node in pairs:
            votes[id(slot)] = votes.get(id(slot), 0) + (id(node) in regions)
    slots = [slot for slot, _ in aligned[0] if 2 * votes[id(slot)] > len(trees)]
    return slots or [densest(trees[0], template)]


def extract(pages: list[str | None]) -> list[str]:
    """The main texts of pages of one host.

    Repeated pages are aligned once, so copies do not pass for a template. All are aligned with the page whose tree is of
    middle size, so an empty page or one of its own kind does not decide for the others. Where unchanging nodes make up most
    of a page's content, the pages are versions of one article rather than a template filled anew, and the nodes stay.
    """
    parsed = {html: parse(html) for html in dict.fromkeys(pages)}
    by_size = sorted((html for html, tree in parsed.items() if tree.children), key=lambda html: (len(parsed[html].below), html))
    distinct = list(dict.fromkeys([*by_size[len(by_size) // 2 :][:1], *parsed]))
    trees = [parsed[html] for html in distinct]
    aligned = [align(trees[0], tree)[1] for tree in trees]
    template = template_nodes(trees, aligned)
    slots = {id(slot) for slot in content_slots(trees, aligned, template[0])}
    texts = {}
    for html, tree, pairs, constant in zip(distinct, trees, aligned, template):
        regions = [node for slot, node in pairs if id(slot) in slots]
        own = main_regions(tree)
        if own and not {id(n) for n in own} <= {id(n) for n in regions}:
            regions = own  # laid out unlike the host's other pages
        regions = regions or [densest(tree, constant)]
        whole = " ".join(filter(None, map(text_of, regions)))
        varying = " ".join(filter(None, (text_of(n, constant) for n in regions)))
        texts[html] = varying if 2 * len(varying) > len(whole) else whole
    return [texts[html] for html in pages]


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of every row of a table with page_id, url and html: page_id, url, text, n_chars.

    A null or empty page has an empty text, and pages without a host are taken together. Pages of any length and depth are
    read whole. Repeated rows give repeated rows. Other columns are left out. Pages are ranged by host, so a host's pages lie together and a host of any size is
    split over many tasks; at most `GROUP_PAGES` of them are held and aligned at a time.
    """
    pages = pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host"))
    order = ("host", "page_id", "url", "html")

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hosts = batch["host"].to_pylist()
            start = 0
            for end in range(1, len(hosts) + 1):
                if end == len(hosts) or hosts[end] != hosts[start] or end - start == GROUP_PAGES:
                    rows = batch.slice(start, end - start)
                    yield pa.record_batch({"page_id": rows["page_id"], "url": rows["url"],
                                           "text": pa.array(extract(rows["html"].to_pylist()), pa.string())})
                    start = end

    found = (pages.repartitionByRange(*order[:3]).sortWithinPartitions(*order)
             .mapInArrow(texts, "page_id long, url string, text string"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
