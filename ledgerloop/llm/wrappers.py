"""Main text of web pages, found with a wrapper learnt for each host.

A wrapper is a union-free regular expression over a page's tags: a tree whose elements may be optional or
repeated, with slots where pages hold text. It starts as the first page. Every further page of the host is
aligned with it, element by element. Where they disagree, either the differing elements repeat what
stands before them, which makes them a repeated group, or they are missing from one side, which makes
them optional. Slots remember how much text they held, and whether it was always the same.

The wrapper then tells the article from the page around it. Elements named or classed as menus, headers,
footers, sidebars, notices, adverts, forms or comments are left out. If the wrapper has article or main
elements, the rest of them is the text, with the headings of a header inside them. On other hosts it is what
remains without slots that hold the same text on all pages, and without slots that are mostly links.

Tasks fold their pages into one wrapper per host; these are folded again per host and slice, then per
host, so that no task holds a host's pages. An element's label is its tag and its role, and a parent
keeps a bounded number of different children, so a wrapper's size has a bound however many pages it has seen.

Results for odd input: null or empty html gives an empty text, as does a page without an article. A page without a host is read
by a wrapper of its own. Repeated rows are read alike. Unclosed, misplaced and very deep tags never fail; text below
``MAX_DEPTH`` levels belongs to the element at that depth.
"""

from __future__ import annotations

import html as entities
import json
import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloop.llm.tables import small_batches, stored
from ledgerloop.sources.tables import read_table

MAX_DEPTH = 60
#: More children than this become one repeated group of optional elements.
MAX_CHILDREN = 60
#: Longest group of neighbours that is looked for as a repetition.
MAX_GROUP = 4
#: A host's wrappers from different tasks are folded in so many slices first.
SLICES = 32
#: A task passes its wrappers on when it holds those of so many hosts.
HOSTS_HELD = 5_000
TEXT, GROUP = "#", "()"

TAG = re.compile(r"""<(?:(!--)|(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)>|[!?/][^>]*+>)""")
#: Elements whose content isn't part of the page's text.
RAW = {"script", "style", "title", "textarea", "noscript", "template", "iframe", "svg", "math", "object", "noembed", "noframes"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label",
    "mark", "nobr", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
#: Elements that end where one of these starts, unless an element of the second set holds them apart.
ENDS_BEFORE = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "option": ({"option"}, {"select"}),
    "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
}
#: What surrounds an article: by tag, and by the words of an element's class, id and role.
AROUND_TAGS = {"nav", "footer", "aside", "menu", "select", "button", "dialog"}
COMMENT_WORDS = {"comment", "comments", "disqus", "respond", "replies"}
HEADER_WORDS = {"header", "masthead"}
AROUND_WORDS = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "aside", "banner", "breadcrumb", "breadcrumbs", "complementary", "consent",
    "contentinfo", "cookie", "cookies", "footer", "gdpr", "login", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice",
    "pagination", "popup", "promo", "promotion", "recommended", "related", "share", "sharing", "sidebar", "signup", "social", "sponsor",
    "sponsored", "subscribe", "subscription",
}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
NAMES = re.compile(r"""(?:^|\s)(class|id|role|itemprop|hidden)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.IGNORECASE)
NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Marks at the end of a label: never text; text only if most of the page is in it; a header; the article.
NEVER, SELDOM, HEADER, ARTICLE = "-?^+"

FORM = "form" + SELDOM


class Node:
    """An element, a text slot or a group of a wrapper or a page."""

    __slots__ = ("label", "kids", "opt", "many", "chars", "linked", "low", "high", "text")

    def __init__(self, label: str, kids: list[Node] | None = None):
        self.label, self.kids, self.opt, self.many = label, [] if kids is None else kids, False, False
        self.chars = self.linked = 0
        self.low = self.high = self.text = None

    def dump(self) -> list:
        return [self.label, [k.dump() for k in self.kids], int(self.opt), int(self.many), self.chars, self.linked, self.low, self.high]

    @staticmethod
    def load(data: list) -> Node:
        node = Node(data[0], [Node.load(k) for k in data[1]])
        node.opt, node.many, node.chars, node.linked, node.low, node.high = data[2:]
        return node

    def bare(self) -> Node:
        """The same structure without texts."""
        node = Node(self.label, [k.bare() for k in self.kids])
        node.opt, node.many = self.opt, self.many
        return node


@lru_cache(10_000)
def label_of(tag: str, attributes: str) -> str:
    """The tag and, where its name or attributes give the element a role on the page, the role's mark."""
    names = {m[1].lower(): (m[2] or "").strip("\"'") for m in NAMES.finditer(attributes)}
    words = {w.lower() for value in names.values() for w in NAME_WORDS.findall(value)}
    if tag in ("html", "body"):
        return tag
    if tag in AROUND_TAGS or "hidden" in names or words & COMMENT_WORDS:
        return tag + NEVER
    if tag in ("article", "main") or names.get("role", "").lower() == "main" or names.get("itemprop", "").lower() == "articlebody":
        return tag + (SELDOM if words & AROUND_WORDS else ARTICLE)
    if tag == "header" or words & HEADER_WORDS:
        return tag + HEADER
    return tag + SELDOM if tag == "form" or words & AROUND_WORDS else tag


def parse(page: str, texts: bool = True) -> Node:
    """The page's blocks as a tree whose leaves are texts; end tags are filled in where authors leave them out."""
    root = Node("")
    tags, nodes, levels = [""], [root], [0]
    at, last = 0, page.rfind(">") + 1

    def add_text(text: str) -> None:
        kids = nodes[-1].kids
        if not kids or kids[-1].label != TEXT:
            if not text.strip():
                return
            kids.append(Node(TEXT))
            kids[-1].text = []
        text = entities.unescape(text)
        kids[-1].text.append(text)
        if "a" in tags:
            kids[-1].linked += len(text)

    while found := TAG.search(page, at, last):
        if found.start() > at:
            add_text(page[at : found.start()])
        at = found.end()
        if found[1]:
            end = page.find("-->", at - 2)
            at = end + 3 if end >= 0 else len(page)
        if not found[3]:
            continue
        tag = found[3].lower()
        if found[2]:
            if tag in tags:
                i = len(tags) - 1 - tags[::-1].index(tag)
                del tags[i:], nodes[i:], levels[i:]
            continue
        if tag in RAW:
            end = re.compile(f"</{re.escape(tag)}[^>]*>", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page) if tag in ("script", "style") else at
            continue
        label = label_of(tag, found[4])
        if tag == "br":
            add_text(" ")
            continue
        if tag in INLINE and label == tag:
            if tag not in VOID and len(tags) < 10 * MAX_DEPTH:
                tags.append(tag)
                nodes.append(nodes[-1])
                levels.append(levels[-1])
            continue
        ends, holds = ENDS_BEFORE.get(tag, ({"p"}, {"button", "table"}) if tag not in INLINE else ((), ()))
        for i in range(len(tags) - 1, 0, -1):
            if tags[i] in holds:
                break
            if tags[i] in ends:
                del tags[i:], nodes[i:], levels[i:]
        node = Node(label)
        nodes[-1].kids.append(node)
        if tag not in VOID and len(tags) < 10 * MAX_DEPTH:
            tags.append(tag)
            nodes.append(node if levels[-1] < MAX_DEPTH else nodes[-1])
            levels.append(min(levels[-1] + 1, MAX_DEPTH))
    if at < len(page):
        add_text(page[at:])
    return finish(root, texts)


def finish(node: Node, texts: bool) -> Node:
    """Joins the pieces of each text, or only notes its length and digest."""
    for kid in node.kids:
        if kid.label == TEXT:
            kid.text = " ".join("".join(kid.text).split())
            kid.chars = len(kid.text)
            if not texts:
                kid.low = kid.high = xxhash.xxh32_intdigest(kid.text.encode("utf-8", "replace"))
                kid.text = None
        else:
            finish(kid, texts)
    node.kids = [k for k in node.kids if k.label != TEXT or k.chars]
    return node


def starts(node: Node, label: str) -> bool:
    """Whether an element of this label can be the node's first."""
    if node.label != GROUP:
        return node.label == label
    for kid in node.kids:
        if starts(kid, label):
            return True
        if not kid.opt:
            return False
    return False


def absorb(node: Node, other: Node) -> None:
    """Generalises a wrapper's node so that it also accepts the other one, which has the same label."""
    node.opt |= other.opt
    if other.low is not None:
        node.low = other.low if node.low is None else min(node.low, other.low)
        node.high = other.high if node.high is None else max(node.high, other.high)
        node.chars += other.chars
        node.linked += other.linked
    if node.kids or other.kids:
        node.kids = align(node.kids, other.kids)


def consume(node: Node, page: list[Node], at: int) -> int:
    """Lets a node accept elements from ``at`` on, the first of which it can start with; returns where it ends."""
    while True:
        if node.label == GROUP:
            for kid in node.kids:
                if at < len(page) and starts(kid, page[at].label):
                    at = consume(kid, page, at)
                else:
                    kid.opt = True
        else:
            absorb(node, page[at])
            at += 1
        if not node.many or at >= len(page) or not starts(node, page[at].label):
            return at


def alike(a: Node, b: Node) -> bool:
    """Whether two elements can be repetitions of one: same label, and mostly the same kinds of children."""
    x, y = {k.label for k in a.kids}, {k.label for k in b.kids}
    return a.label == b.label and a.label not in (TEXT, GROUP) and 2 * len(x & y) >= len(x | y)


def repeated(before: list[Node], after: list[Node], at: int) -> Node | None:
    """The last elements of ``before`` as a repeated group, taken off it, if the elements from ``at`` on repeat them."""
    for size in range(1, min(MAX_GROUP, len(before), len(after) - at) + 1):
        if all(map(alike, before[-size:], after[at : at + size])):
            group = before[-1] if size == 1 else Node(GROUP, before[-size:])
            del before[-size:]
            group.many = True
            return group
    return None


def spread(nodes: list[Node]) -> list[Node]:
    """A wrapper's children as a page might have them, with everything that repeats standing there twice."""
    out = []
    for node in nodes:
        for n in [node, node.bare()] if node.many else [node]:
            out.extend(spread(n.kids) if n.label == GROUP else [n])
    return out


def align(wrapper: list[Node], page: list[Node]) -> list[Node]:
    """The children of an element of the wrapper, generalised to accept those of the same element on a page."""
    if any(n.many for n in page):
        page = spread(page)
    places = defaultdict(list)
    for i, node in enumerate(page):
        places[node.label].append(i)
    out, i, j = [], 0, 0
    while i < len(wrapper) or j < len(page):
        if i < len(wrapper) and j < len(page) and starts(wrapper[i], page[j].label):
            j = consume(wrapper[i], page, j)
            out.append(wrapper[i])
            i += 1
        elif j < len(page) and (group := repeated(out, page, j)):
            j = consume(group, page, j)
            out.append(group)
        elif i < len(wrapper) and (group := repeated(out, wrapper, i)):
            i = consume(group, wrapper, i)
            out.append(group)
        else:
            # One side lacks something: the side that agrees again sooner is the longer one.
            ahead = next((x for x in range(i, len(wrapper)) if starts(wrapper[x], page[j].label)), None) if j < len(page) else len(wrapper)
            known = places.get(wrapper[i].label, []) if i < len(wrapper) else [len(page)]
            found = bisect_left(known, j)
            behind = known[found] if found < len(known) else None
            if ahead is not None and (behind is None or ahead - i <= behind - j):
                skipped, i = wrapper[i:ahead], ahead
            else:
                end = j + 1 if behind is None else behind
                skipped, j = page[j:end], end
            for node in skipped:
                node.opt = True
            out += skipped
    return compact(out)


def compact(nodes: list[Node]) -> list[Node]:
    """Turns many children into one group in which each kind is optional, and which repeats."""
    if len(nodes) <= MAX_CHILDREN:
        return nodes
    kinds: dict[str, Node] = {}
    for node in spread(nodes):
        if node.label in kinds:
            absorb(kinds[node.label], node)
            kinds[node.label].many = True
        else:
            kinds[node.label] = node
            node.opt = True
    group = Node(GROUP, list(kinds.values()))
    group.many = group.opt = True
    return [group]


def totals(node: Node) -> int:
    """Characters of the texts below each node, noted on it."""
    if node.kids:
        node.chars = sum(map(totals, node.kids))
    return node.chars


def decide(wrapper: Node) -> list:
    """Rules for reading pages: whether an element's texts are kept, whether it can occur again, and the same for its children, with their places by label."""
    whole = totals(wrapper)

    def around(node: Node) -> bool:
        mark = node.label[-1:]
        return mark == NEVER or mark in (SELDOM, HEADER) and 2 * node.chars <= whole

    def articles(node: Node, strict: bool) -> bool:
        if node.label.endswith(ARTICLE):
            return True
        return not (strict and around(node) and node.label != FORM or node.label.endswith(NEVER)) and any(articles(k, strict) for k in node.kids)

    strict = articles(wrapper, True)
    marked = strict or articles(wrapper, False)

    def fixed(node: Node) -> bool:
        return node.label == TEXT and node.low is not None and node.low == node.high

    def varies(node: Node) -> bool:
        return node.label == TEXT and not fixed(node) or any(map(varies, node.kids))

    templated = varies(wrapper)  # copies of one page say nothing about what is fixed

    def walk(node: Node, inside: bool, keep: bool, shut: bool, header: bool) -> list:
        mark = node.label[-1:]
        if mark == ARTICLE and not (shut and strict):
            inside = keep = True
        elif inside and mark == HEADER:
            header = True
        elif around(node) or inside and mark == SELDOM:
            keep, shut = False, shut or inside or node.label != FORM  # some sites put all of a page into a form
        own = keep and (inside or not marked) and (not header or node.label in HEADINGS)
        rules, places = [], defaultdict(list)
        for kid, many in flat(node.kids, False):
            if kid.label == TEXT:
                template = not marked and (templated and fixed(kid) or 2 * kid.linked > kid.chars)
                rules.append([own and not template, many, [], {}])
            else:
                rule = walk(kid, inside, keep, shut, header)
                rule[1] = many
                rules.append(rule)
            places[kid.label].append(len(rules) - 1)
        return [own, False, rules, places]

    return walk(wrapper, False, True, False, False)


def flat(nodes: list[Node], many: bool) -> Iterator[tuple[Node, bool]]:
    """The elements of a wrapper's children in their order, and whether each can occur again."""
    for node in nodes:
        if node.label == GROUP:
            yield from flat(node.kids, True)
        else:
            yield node, many or node.many


def read(page: Node, rule: list, out: list[str]) -> None:
    """Collects the texts of a page that its wrapper's rules keep."""
    own, _, rules, places = rule
    at = 0
    for kid in page.kids:
        known = places.get(kid.label)
        if known:
            found = known[min(bisect_left(known, at), len(known) - 1)]
            match = rules[found]
            at = found if match[1] else found + 1
        else:
            match = [own and kid.label[-1:] not in (NEVER, SELDOM, HEADER), False, [], {}]
        if kid.label != TEXT:
            read(kid, match, out)
        elif match[0]:
            out.append(kid.text)


def _small(node: Node) -> Node:
    node.kids = compact([_small(k) for k in node.kids])
    return node


def _table(wrappers: Iterable[tuple[str, Node]]) -> pa.RecordBatch:
    rows = [{"host": host, "wrapper": json.dumps(node.dump())} for host, node in wrappers]
    return pa.RecordBatch.from_pylist(rows, pa.schema([("host", pa.string()), ("wrapper", pa.string())]))


def _fold_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One wrapper for each host among a task's pages, or a few if there are very many hosts."""
    held: dict[str, Node] = {}

    for batch in batches:
        for host, page in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist(), strict=True):
            tree = parse(page, texts=False)
            if host in held:
                absorb(held[host], tree)
            else:
                held[host] = _small(tree)
        if len(held) > HOSTS_HELD:
            yield _table(held.items())
            held.clear()
    yield _table(held.items())


def _fold_wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One wrapper for each run of rows of one host."""
    host, node = None, None
    for batch in batches:
        done = []
        for name, wrapper in zip(batch.column("host").to_pylist(), batch.column("wrapper").to_pylist(), strict=True):
            other = Node.load(json.loads(wrapper))
            if name == host:
                absorb(node, other)
                continue
            if node:
                done.append((host, node))
            host, node = name, other
        yield _table(done)
    if node:
        yield _table([(host, node)])


def host_of(url: Column) -> Column:
    return F.lower(F.regexp_extract(url, r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1))


def learn_wrappers(pages: DataFrame) -> DataFrame:
    """``host`` and ``wrapper`` (JSON) for every host of pages with ``url`` and ``html``."""
    schema = "host string, wrapper string"
    found = pages.select(host_of(F.col("url")).alias("host"), "html").filter("host != '' AND html != ''").mapInArrow(_fold_pages, schema)
    for keys in (["host", F.pmod(F.hash("wrapper"), F.lit(SLICES))], ["host"]):
        found = found.repartition(*keys).sortWithinPartitions("host", *keys[1:], "wrapper").mapInArrow(_fold_wrappers, schema)
    return found


@lru_cache(1_000)
def _rules(wrapper: str) -> list:
    return decide(Node.load(json.loads(wrapper)))


def page_text(html: str | None, wrapper: str | None) -> str:
    """The main text of a page; its blocks are joined by one space."""
    page = parse(html or "")
    out: list[str] = []
    read(page, _rules(wrapper) if wrapper else decide(page), out)
    return " ".join(out)


def main_text(html: Column, wrapper: Column) -> Column:
    def column(pages: pd.Series, wrappers: pd.Series) -> pd.Series:
        return pd.Series(map(page_text, pages, wrappers), dtype="object")

    return F.pandas_udf(column, "string")(html, wrapper)


def extract(pages: DataFrame) -> DataFrame:
    """The pages with ``text``, their main text, in place of any column of that name."""
    wrappers = stored(learn_wrappers(pages), "wrappers").withColumnsRenamed({"host": "wrapper host", "wrapper": "page wrapper"})
    joined = pages.join(wrappers, host_of(F.col("url")) == F.col("wrapper host"), "left")
    return joined.withColumn("text", main_text(F.col("html"), F.col("page wrapper"))).drop("wrapper host", "page wrapper")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page of the pages table."""
    small_batches(spark)
    found = extract(read_table(spark, tables_dir, "pages"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
