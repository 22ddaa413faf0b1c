"""Main text of web pages by boosted trees over the nodes of the document tree.

Every element gets features of its subtree (text and link density, elements),
its depth, its siblings and its names, which are its tag and the words of its
attributes.  How far a name speaks for content is learned from pages that mark
their article, and so are the trees that give each element's log odds of being
content.  Decoding is hierarchical: an element can only stay if its parent
does, and of all such choices the one with the best total is taken.
"""

from __future__ import annotations

import math
import os
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cohortlake.llm.boosted_trees import BoostedTrees

# Pages that the trees are fitted on, at most.
MAX_SAMPLE_PAGES = 2_000
# Pages whose elements are judged together.
PAGES_AT_ONCE = 128
# Log odds that the trees start from, to which the names' odds are added.
START = 1.0
# Pages that a name must be on for its odds to be learned.
MIN_NAME_PAGES = 3
# Pages that a name's first guess counts for, and the bound of a name's log odds.
GUESS_PAGES, MAX_NAME_ODDS = 8, 2.0

# Elements whose content is never shown as text.
HIDDEN = frozenset("head title script style template noscript iframe object svg canvas audio video select textarea annotation annotation-xml".split())
# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements inside a line of text; all others begin and end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rb rp rt s samp small span strike strong sub sup time tt u var wbr "
    # formulas
    "math semantics mrow mi mn mo ms mtext mspace msup msub msubsup mfrac msqrt mroot munder mover munderover mmultiscripts mstyle mpadded mphantom menclose mtable mtr mtd".split()
)
# Elements that are seldom part of an article.
OTHER_TAGS = frozenset("nav footer aside form button dialog menu".split())
# Words in class, id or role that mostly name menus, headers, footers, sidebars, notices, adverts, forms and comments.
# These lists are first guesses, for names that few marked pages have.
OTHER_WORDS = frozenset(
    (
        "ad ads advert adverts advertisement adsense sponsor sponsored promo promoted promotion banner nav navbar navigation menu menubar breadcrumb "
        "breadcrumbs pagination pager footer masthead topbar toolbar sidebar aside widget related recommended recommendations more trending popular "
        "share sharing social follow subscribe subscription newsletter signup login cookie cookies consent gdpr notice alert popup modal overlay "
        "comment comments commentlist disqus replies reply respond discussion form search searchbox copyright legal disclaimer complementary "
        "contentinfo dialog hidden"
    ).split()
)
# Words that name the article or a frame around the page; one of them outweighs all
# others, as in "content with-sidebar".
CONTENT_WORDS = frozenset("article body container content entry main page post site story text wrap wrapper".split())
_AGAINST = OTHER_WORDS | {f"<{tag}>" for tag in OTHER_TAGS | {"header", "hidden"}}
# Log odds of each name before any page is seen.
FIRST_ODDS = dict.fromkeys(_AGAINST, -MAX_NAME_ODDS) | dict.fromkeys(CONTENT_WORDS, MAX_NAME_ODDS)
# Elements that end an open one of the given kinds when they begin.
_CLOSES = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"},
}
_ENDS_P = frozenset(
    "address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split()
)
# Elements that can stand in a head; any other ends it, as its end tag may be left out.
_IN_HEAD = frozenset("head title base basefont bgsound link meta style script noscript template".split())
_SCOPES = frozenset("ul ol dl table article section div main aside nav footer header body".split())
# Elements whose id is a link target made from their text, not the name of a page part.
_SLUGGED = frozenset("section h1 h2 h3 h4 h5 h6 p li dt dd tr td th figure table".split()) | INLINE
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
N_FEATURES = 12


class Node:
    """One element: its place in the tree, its names and the sums of its subtree.

    ``own_named`` holds the log odds by the element's own names, and ``named``
    the least of its own and those of the elements it lies in.
    """

    __slots__ = ("tag", "parent", "depth", "names", "own_named", "named", "children", "chars", "links", "marks", "elements", "own", "article", "hidden")

    def __init__(self, tag: str, parent: Node | None, attrs: list[tuple[str, str | None]], odds: dict[str, float] = FIRST_ODDS):
        self.tag, self.parent, self.depth = tag, parent, parent.depth + 1 if parent else 0
        self.hidden = tag in HIDDEN or bool(parent and parent.hidden)
        self.article = tag in ("article", "main") or bool(parent and parent.article)
        slug = tag in _SLUGGED or any(k == "class" and v and "section" in v.split() for k, v in attrs)
        named = " ".join(v for k, v in attrs if v and (k in ("class", "role") or k == "id" and not slug))
        words = {w.lower() for w in _NAME.findall(named)} if named and tag not in ("body", "article", "main") else set()
        kinds = {f"<{tag}>"} if tag in OTHER_TAGS or tag == "header" and not self.article else set()
        if any(k == "hidden" or k == "style" and v and "display:none" in v.replace(" ", "") for k, v in attrs):
            kinds.add("<hidden>")
        self.names, self.own_named = words | kinds, 0.0
        if self.names:
            by_word = [odds.get(w, 0.0) for w in words] or [0.0]
            best = max(by_word)
            self.own_named = min([best if best > MAX_NAME_ODDS / 2 else min(by_word), *(odds.get(k, 0.0) for k in kinds)])
        self.named = min(self.own_named, parent.named if parent else 0.0)
        self.children = self.chars = self.links = self.marks = self.elements = self.own = 0


class TreeBuilder(HTMLParser):
    """Elements in page order, and the pieces of text with the element that holds each."""

    def __init__(self, odds: dict[str, float]):
        super().__init__(convert_charrefs=True)
        self.odds = odds
        self.nodes = [Node("html", None, [])]
        self.open = [self.nodes[0]]
        self.pieces: list[tuple[int, str]] = []
        self.at = {id(self.nodes[0]): 0}

    def _break(self) -> None:
        self.pieces.append((-1, " "))

    def _close(self, kinds: set[str] | frozenset[str], scopes: frozenset[str] = _SCOPES) -> None:
        """End the innermost open element of these kinds, if no scope lies between."""
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in kinds:
                del self.open[i:]
                return
            if self.open[i].tag in scopes:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self._break()
        if tag == "body" or self.open[-1].tag == "head" and tag not in _IN_HEAD:
            self._close({"head"}, frozenset())
        if tag in VOID or tag in ("html", "body"):
            return
        if tag in _ENDS_P:
            self._close({"p"})
        if tag in _CLOSES:
            self._close(_CLOSES[tag])
        node = Node(tag, self.open[-1], attrs, self.odds)
        self.open[-1].children += 1
        self.at[id(node)] = len(self.nodes)
        self.nodes.append(node)
        self.open.append(node)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._break()
        self._close({tag}, frozenset() if tag not in INLINE and tag != "p" else _SCOPES)

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and data.strip():
            self.open.pop()
        node = self.open[-1]
        self.pieces.append((self.at[id(node)], data))
        if not node.hidden:
            node.own += len(data.strip())
            node.marks += data.count(".") + data.count(",")


def parse(html: str, odds: dict[str, float] = FIRST_ODDS) -> tuple[list[Node], list[tuple[int, str]]]:
    """The elements of a page with the sums of their subtrees, and its text in
    pieces; ``odds`` are the log odds of names."""
    builder = TreeBuilder(odds)
    builder.feed(html)
    builder.close()
    nodes = builder.nodes
    for node in reversed(nodes):
        node.chars += node.own
        if node.tag == "a":
            node.links = node.chars
        if node.parent:
            up = node.parent
            up.chars, up.links, up.marks = up.chars + node.chars, up.links + node.links, up.marks + node.marks
            up.elements += node.elements + 1
    return nodes, builder.pieces


def node_features(nodes: list[Node]) -> tuple[np.ndarray, np.ndarray]:
    """Features of all elements of a page, and the log odds that the trees start from."""
    whole = nodes[0].chars or 1
    rows, like = [], {}
    for node in nodes:
        key = (id(node.parent), node.tag)
        count, chars = like.get(key, (0, 0))
        like[key] = (count + 1, chars + node.chars)
    for node in nodes:
        count, chars = like[id(node.parent), node.tag]
        up = node.parent or node
        rows.append(
            (
                node.depth,
                math.log1p(node.chars),
                node.chars / whole,
                node.chars / (node.elements + 1),
                node.links / (node.chars or 1),
                node.marks / (node.chars or 1),
                node.children,
                math.log1p(count),
                math.log1p(chars / count),
                up.links / (up.chars or 1),
                node.own_named,
                node.named,
            )
        )
    # Rounded as the sample is stored, so that equal values fall into the same bins.
    x = np.array(rows, "<f4").astype(float)
    return x, START + x[:, -1]


def choose(nodes: list[Node], odds: np.ndarray) -> np.ndarray:
    """Which elements stay: the best total of log odds, weighted by own text, in
    which no element stays without its parent.  Elements inside a line, such as
    links and emphasis, go with their block unless their names speak against it."""
    index = {id(n): i for i, n in enumerate(nodes)}
    gain = odds * np.array([1 + n.own for n in nodes], float)
    for i in range(len(nodes) - 1, 0, -1):
        if gain[i] > 0:
            gain[index[id(nodes[i].parent)]] += gain[i]
    stays = (gain > 0) | np.array([n.tag in INLINE and n.named > -MAX_NAME_ODDS / 2 for n in nodes])
    for i, node in enumerate(nodes[1:], 1):
        stays[i] &= stays[index[id(node.parent)]] and node.tag not in HIDDEN
    return stays


class PageTrees(BoostedTrees):
    """Trees over the elements of pages, with the log odds of names that they go with."""

    def __init__(self, names: dict[str, float]):
        super().__init__()
        self.names = names


def main_texts(pages: list[str | None], trees: PageTrees) -> list[str]:
    """The article's text of each page: blocks in page order, all white space as
    single spaces.  The trees judge the elements of all pages together."""
    parsed = [parse(html or "", trees.names) for html in pages]
    features, bases = zip(*(node_features(nodes) for nodes, _ in parsed)) if parsed else ((), ())
    odds = trees.log_odds(np.vstack(features), np.concatenate(bases)) if parsed else np.zeros(0)
    texts, at = [], 0
    for nodes, pieces in parsed:
        stays = choose(nodes, odds[at : at + len(nodes)])
        at += len(nodes)
        texts.append(" ".join("".join(text for k, text in pieces if k < 0 or stays[k]).split()))
    return texts


def is_content(nodes: list[Node]) -> list[bool]:
    """Whether each element of a page lies in a marked article or around one."""
    around = set()
    for node in reversed(nodes):
        if node.parent and (node.article or id(node) in around):
            around.add(id(node.parent))
    return [n.article or id(n) in around for n in nodes]


def learn_names(pages: DataFrame) -> dict[str, float]:
    """Log odds that an element with a name is content, by the marked ``pages`` that
    have the name on content and on other elements.  The first guess counts like
    GUESS_PAGES pages, so names that few pages have stay near it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: tuple[Counter, Counter] = Counter(), Counter()
        for batch in batches:
            for html in batch["html"]:
                nodes, _ = parse(html.as_py())
                found = {(content, name) for node, content in zip(nodes, is_content(nodes)) for name in node.names}
                for content, name in found:
                    seen[content][name] += 1
        names = list(seen[0].keys() | seen[1].keys())
        columns = [pa.array(names, pa.string())] + [pa.array([seen[k][n] for n in names], pa.int64()) for k in (0, 1)]
        yield pa.RecordBatch.from_arrays(columns, ["name", "other", "content"])

    counted = pages.mapInArrow(count, "name string, other long, content long").groupBy("name").agg(F.sum("other").alias("other"), F.sum("content").alias("content"))
    total = F.col("other") + F.col("content")
    odds = dict(FIRST_ODDS)
    for r in counted.filter(total >= MIN_NAME_PAGES).collect():
        guess = FIRST_ODDS.get(r["name"], 0.0)
        content, other = r["content"] + (1 if guess < 0 else GUESS_PAGES), r["other"] + (1 if guess > 0 else GUESS_PAGES)
        odds[r["name"]] = max(-MAX_NAME_ODDS, min(MAX_NAME_ODDS, math.log(content / other)))
    return odds


def train(pages: DataFrame) -> PageTrees:
    """Trees fitted on up to MAX_SAMPLE_PAGES pages that mark their article.

    The sample goes by a hash of the html.  On these pages the elements inside
    the article and those around it are content; the mark itself is no feature,
    so pages without one are judged alike.
    """
    marked = pages.filter(F.col("html").rlike("(?i)<(article|main)[ >]")).select("html", F.xxhash64("html").alias("hash"))
    # Only hashes are sorted; the pages of the sample are read by the largest of them.
    last = marked.select("hash").distinct().orderBy("hash").limit(MAX_SAMPLE_PAGES).agg(F.max("hash")).collect()[0][0]
    chosen = marked.filter(F.col("hash") <= last).dropDuplicates(["hash"]).select("html")
    names = learn_names(chosen)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for html in batch["html"]:
                nodes, _ = parse(html.as_py(), names)
                shown = [not n.hidden for n in nodes]
                found.append(np.column_stack([node_features(nodes)[0], is_content(nodes)])[shown].astype("<f4").tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], ["nodes"])

    rows = chosen.mapInArrow(compute, "nodes binary").collect()
    trees = PageTrees(names)
    if rows:
        table = np.vstack([np.frombuffer(r["nodes"], "<f4").reshape(-1, N_FEATURES + 1) for r in rows]).astype(float)
        trees.fit(table[:, :-1], table[:, -1], START + table[:, -2])
    return trees


def extract_text(pages: DataFrame, trees: PageTrees) -> DataFrame:
    """``pages`` with the main ``text`` in place of ``html``.

    A null or empty page has an empty text.  Pages are parsed whole; other
    columns and repeated rows stay; a column called text is replaced.
    """
    others = pages.drop("html", "text")
    kept = others.columns

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, PAGES_AT_ONCE):
                part = batch.slice(start, PAGES_AT_ONCE)
                texts = pa.array(main_texts(part["html"].to_pylist(), trees), pa.string())
                yield pa.RecordBatch.from_arrays([*(part[c] for c in kept), texts], [*kept, "text"])

    schema = StructType([*others.schema.fields, StructField("text", StringType())])
    return pages.select(*kept, "html").mapInArrow(extract, schema)


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    pages = spark.read.parquet(os.path.join(source_dir, "pages.parquet"))
    texts = extract_text(pages.select("page_id", "url", "html"), train(pages))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
