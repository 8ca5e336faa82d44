"""The main text of web pages, by composite text density.

The page becomes a tree.  Each node's density is its number of characters per
tag, lowered by the share of them that are links.  Articles hold many dense
children, so the node whose own text and children have the highest sum of
densities is the core of the article; the least density between it and the body is the threshold that
other parts must reach to count as content.  Parts that say what they are,
such as menus, notices, adverts or comments, are removed first, unless they
hold the article itself.  Text that stands directly in the containers around
the core counts as content, and so do headings above it, unless the page marks
its article.
"""

from __future__ import annotations

import html
import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.workers import prepare_workers

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^"'>]++|"[^"]*+"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*+)(?:>|\Z)""", re.S)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is not markup.
RAW = frozenset("script style textarea title noscript iframe xmp".split())
#: Elements that break the text around them.
BLOCK = frozenset(
    "address article aside blockquote body br dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that end an open one of the same group when they start.
CLOSES = {x: {"p"} for x in BLOCK - {"br", "td", "th", "tr", "tbody", "thead", "tfoot", "html", "body"}}
CLOSES |= {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: How far up such an element may look for what it ends.
LIMITS = frozenset("article aside body div footer form header main nav ol section table ul".split())
APART = frozenset("nav footer aside form script style noscript iframe template button select svg head dialog menu textarea".split())
#: What menus, notices, adverts and the like call themselves, and words that such a name may also have.
APART_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising adsense banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer "
    "masthead menu nav navbar navigation newsletter notice pager pagination popup promo promotion related replies share sharing sidebar social "
    "sponsor sponsored subscribe widget".split()
)
PLAIN_WORDS = frozenset(
    "area articles bar bottom box button buttons container content end form global group icons inner item items left link links list main outer "
    "page panel post posts primary region right row secondary section signup site slot small text title top unit wrap wrapper".split()
)
NAMED = re.compile(r"""\b(?:class|id|role|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


class Node:
    __slots__ = ("apart", "chars", "children", "links", "link_chars", "name", "named", "parent", "tags")

    def __init__(self, name: str, parent: Node | None, apart: bool = False, named: bool = False) -> None:
        self.name, self.parent, self.apart, self.named = name, parent, apart, named
        self.children: list[Node | str] = []
        self.chars = self.link_chars = self.tags = self.links = 0


def _calls_itself_apart(attributes: str) -> bool:
    """Whether a name says so: ``comment-list`` does, ``with-sidebar`` or ``share-price`` do not."""
    for values in NAMED.findall(attributes):
        for name in "".join(values).split():
            words = [x for x in re.split(r"[-_0-9]+|(?<=[a-z])(?=[A-Z])", name) if x]
            words = [x.lower() for x in words]
            if any(x in APART_WORDS for x in words) and all(x in APART_WORDS or x in PLAIN_WORDS for x in words):
                return True
    return False


class _Open:
    """The elements open at a place, with the depths of each name, so that closing one needs no search."""

    def __init__(self, root: Node) -> None:
        self.nodes, self.depths, self.limits = [root], defaultdict(list), [-1]

    def push(self, node: Node) -> None:
        self.depths[node.name].append(len(self.nodes))
        if node.name in LIMITS:
            self.limits.append(len(self.nodes))
        self.nodes.append(node)

    def close(self, names: Iterable[str], limited: bool) -> None:
        """Close the innermost element of these names, and all in it; if ``limited``, only within the innermost container."""
        depth = max((self.depths[x][-1] for x in names if self.depths[x]), default=0)
        if not depth or (limited and depth < self.limits[-1]):
            return
        while len(self.nodes) > depth:
            node = self.nodes.pop()
            self.depths[node.name].pop()
            if node.name in LIMITS:
                self.limits.pop()


def parse(page: str) -> Node:
    """A tree of the page; what a part says about itself marks it as apart."""
    root = Node("html", None)
    opened = _Open(root)
    place, end = 0, len(page)
    while place < end:
        at = opened.nodes[-1]
        m = TOKEN.search(page, place)
        if m is None:
            at.children.append(html.unescape(page[place:]))
            break
        if m.start() > place:
            at.children.append(html.unescape(page[place : m.start()]))
        place = m.end()
        slash, name, rest = (m[1], m[2], m[3]) if m[2] else (m[4], m[5], m[6])
        if not name or page[place - 1] != ">":
            continue  # a comment, or a tag that the page's end cut off
        name = name.lower()
        if slash:
            opened.close((name,), name in ("p", "li", "td", "tr"))
            continue
        if name in ("html", "body") and at is root:
            continue
        if name in CLOSES:
            opened.close(CLOSES[name], True)
            at = opened.nodes[-1]
        apart = name in APART or (name == "header" and not (opened.depths["article"] or opened.depths["main"]))
        named = not apart and name not in ("main", "body") and bool(rest) and _calls_itself_apart(rest)
        node = Node(name, at, apart or named, named or name == "form")
        at.children.append(node)
        if name in RAW:
            close = re.compile(rf"</{name}[\s/>]", re.I).search(page, place)
            if not (node.apart or name == "title"):
                node.children.append(html.unescape(page[place : close.start() if close else end]))
            node.apart = True
            place = page.find(">", close.start()) + 1 or end if close else end
        elif name not in VOID and not rest.endswith("/"):
            opened.push(node)
    _take_back(root)
    return root


def _take_back(root: Node) -> None:
    """Wrappers that are apart by name, or forms, are not if they hold the page's article or most of its plain text."""
    nodes = [root]
    for node in nodes:
        nodes += [x for x in node.children if isinstance(x, Node)]
    plain, holds = {}, set()
    for node in reversed(nodes):
        own = sum(len(x.strip()) for x in node.children if isinstance(x, str))
        own += sum(plain[id(x)] for x in node.children if isinstance(x, Node))
        plain[id(node)] = 0 if node.name == "a" or (node.apart and not node.named) else own
        if node.name in ("article", "main") and not node.apart or any(id(x) in holds for x in node.children if isinstance(x, Node)):
            if not node.apart or node.named:
                holds.add(id(node))
    marked = id(root) in holds
    for node in nodes:
        if node.named and node.apart:
            node.apart = not (id(node) in holds or (not marked and 2 * plain[id(node)] > plain[id(root)]))


def _below(root: Node) -> list[Node]:
    """The nodes that are not apart, parents first."""
    out = [root]
    for node in out:
        out += [x for x in node.children if isinstance(x, Node) and not x.apart]
    return out


def _parts(node: Node, around: set[int]) -> list[Node]:
    """The node's children that are not apart; its own text, with the inline elements in it, as nodes without a name."""
    parts: list[Node] = []
    run: list[Node | str] = []

    def end_run() -> None:
        if any(re.search(r"\w", x) for x in run if isinstance(x, str)):
            text = Node("", None)
            text.children = list(run)
            parts.append(text)
        else:
            parts.extend(x for x in run if isinstance(x, Node))
        run.clear()

    for x in node.children:
        if isinstance(x, str):
            run.append(x)
        elif not x.apart:
            if id(x) not in around and all(y.name == "br" or y.name not in BLOCK for y in _below(x)):
                run.append(x)
            else:
                end_run()
                parts.append(x)
    end_run()
    return parts


def content_nodes(root: Node) -> list[Node]:
    """The article's core and the other parts as dense as the way to it."""
    nodes, own = _below(root), {}
    for node in reversed(nodes):
        own[id(node)] = sum(len("".join(x.split())) for x in node.children if isinstance(x, str))
        node.chars += own[id(node)]
        if node.name == "a":
            node.link_chars, node.links = node.chars, node.links + 1
        if node.parent is not None:
            up = node.parent
            up.chars, up.link_chars = up.chars + node.chars, up.link_chars + node.link_chars
            up.tags, up.links = up.tags + node.tags + 1, up.links + node.links
    if not root.chars:
        return []
    share = root.link_chars / root.chars

    def density(x: Node) -> float:
        if not x.chars:
            return 0.0
        plain, tags = x.chars - x.link_chars, max(x.tags, 1)
        base = math.log(x.chars / max(plain, 1) * x.link_chars + share * x.chars + math.e)
        return x.chars / tags * math.log(x.chars / max(x.link_chars, 1) * tags / max(x.links, 1) + 1e-9, max(base, 1.0001)) if x.links else x.chars / tags

    dense = {id(x): density(x) for x in nodes}
    total = {id(x): sum(dense[id(c)] for c in x.children if isinstance(c, Node) and not c.apart) for x in nodes}
    for x in nodes:
        if x.name != "a":
            total[id(x)] += own[id(x)] / max(x.tags, 1)
        total[id(x)] = total[id(x)] or dense[id(x)]
    core = max(nodes, key=lambda x: total[id(x)])
    least, node = dense[id(core)], core
    while node.parent is not None:
        node = node.parent
        least = min(least, dense[id(node)])
        if node.name in ("article", "main"):
            core = node  # the whole of what the page calls its article
    marked, around, node = core.name in ("article", "main"), {id(core)}, core
    while node.parent is not None:
        node = node.parent
        around.add(id(node))
    out, todo, reached = [], [root], False
    while todo:
        node = todo.pop()
        reached = reached or node is core
        if node is core or not node.name or (not marked and id(node) not in around and dense[id(node)] >= least):
            out.append(node)
        elif id(node) in around and not marked:
            todo += reversed(_parts(node, around))
        elif not (marked or reached) and node.name in HEADINGS and id(node.parent) in around:
            out.append(node)  # above the core
        else:
            todo += [x for x in reversed(node.children) if isinstance(x, Node) and not x.apart]
    return out


def block_texts(node: Node) -> str:
    """The node's text in page order, white space as single spaces, blocks apart."""
    out, todo = [], [node]
    while todo:
        x = todo.pop()
        if isinstance(x, str):
            out.append(x)
        elif not x.apart:
            if x.name in BLOCK:
                out.append(" ")
                todo.append(" ")
            todo += reversed(x.children)
    return " ".join("".join(out).split())


def main_text(page: str | None) -> str:
    """The main text of one page; empty for a null or empty page and one without an article."""
    if not page:
        return ""
    return " ".join(x for x in map(block_texts, content_nodes(parse(page))) if x)


def main_texts(pages: DataFrame) -> DataFrame:
    """Extract the main text of every row of ``page_id, url, html``.

    Returns ``page_id, url, text, n_chars``.  Repeated rows are each
    extracted; other columns are ignored.
    """
    prepare_workers(pages.sparkSession)
    text = F.pandas_udf(lambda x: x.map(main_text), "string")(F.col("html"))
    return pages.select("page_id", "url", text.alias("text")).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
