"""The main text of web pages, chosen among DOM nodes by gradient-boosted trees.

Every element of a page is described by its place in the tree and its text: marks of page
furniture on itself or above it, text length and density of its subtree, links, depth, and how it
compares with its siblings. Boosted trees score whether an element holds main text.

**Decoding.** Scored alone, an element may be kept inside one that is dropped. So the page is
decoded as a whole: a dropped element drops everything below it, and among all such choices the
one with the largest sum of scores is taken, from the leaves upwards.

**Training.** Pages teach the model by their own markup: in pages that mark an ``article`` or
``main`` element, its unmarked parts are examples of main text, and all else of page furniture.
Each page is shown a second time as if it named neither its main text nor its link lists, so
that the trees also work on pages without such markup. At most ``max_training`` pages are used,
those with the smallest hash.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import written
from quarry.sources.tables import read_table

MAX_TRAINING = 1_000
TREES, DEPTH = 12, 4
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never shown as text.
HIDDEN = frozenset("head title script style template noscript iframe object svg canvas textarea select datalist".split())
BLOCKS = frozenset(
    "address article aside blockquote body dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 "
    "h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
#: A start tag closes an open element of these kinds, up to the nearest of the others.
CLOSES = {"li": (("li",), ("ul", "ol", "menu")), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)),
          "tr": (("tr",), ("table",)), "td": (("td", "th"), ("tr", "table")), "th": (("td", "th"), ("tr", "table"))}
FURNITURE_TAGS = frozenset("nav footer aside form button menu dialog label".split())
#: Words of class, id and role names that mark page furniture.
FURNITURE_NAMES = frozenset(
    "ad ads advert advertisement sponsor sponsored promo banner cookie cookies consent gdpr notice alert popup modal overlay "
    "sidebar side aside widget menu nav navigation navbar breadcrumb breadcrumbs header masthead topbar footer bottom comment "
    "comments reply replies respond discussion disqus share sharing social follow related recommended recommendations more "
    "newsletter subscribe signup login search form pagination pager tags toolbar copyright legal complementary contentinfo".split())
#: Words that may stand beside them in a name. With any other word, as in "no-sidebar", "tags-science" or
#: "comments-open", a name describes the element otherwise and marks nothing.
NEUTRAL_NAMES = frozenset(
    "area bar block body bottom box button buttons column container content global group holder icon icons inner item items "
    "left link links list main outer page panel post primary right secondary section site text thread title top unit "
    "wrap wrapper".split())
_NAME = re.compile(r"[a-z]+")
_CAMEL = re.compile(r"(?<=[a-z])(?=[A-Z])")


def names_furniture(names: str) -> bool:
    """Whether one of the names, parted by white space, stands for page furniture as a whole."""
    for name in names.split():
        words = set(_NAME.findall(_CAMEL.sub(" ", name).lower()))
        if words & FURNITURE_NAMES and words <= FURNITURE_NAMES | NEUTRAL_NAMES:
            return True
    return False


class _Page(HTMLParser):
    """The elements of a page in order, each with its parent and the sums over its subtree."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.marks, self.inside = ["#page"], [0], [0], [0]
        self.chars, self.linked, self.below, self.depths = [0], [0], [1], [0]
        self.stack, self.open, self.texts, self.block = [0], Counter(), [], 0
        self.hidden = self.links = 0
        self.feed(html)
        self.close()
        while len(self.stack) > 1:
            self._pop()

    def _pop(self) -> str:
        node = self.stack.pop()
        tag, up = self.tags[node], self.parents[node]
        self.open[tag] -= 1
        self.hidden -= tag in HIDDEN
        self.links -= tag == "a"
        self.block += tag in BLOCKS
        self.chars[up] += self.chars[node]
        self.linked[up] += self.linked[node]
        self.below[up] += self.below[node]
        return tag

    def _close(self, tags: tuple[str, ...], within: tuple[str, ...]) -> None:
        if any(self.open[t] for t in tags):
            for at in range(len(self.stack) - 1, 0, -1):
                tag = self.tags[self.stack[at]]
                if tag in within:
                    return
                if tag in tags:
                    while len(self.stack) > at:
                        self._pop()
                    return

    def handle_starttag(self, tag, attrs):
        if tag in CLOSES:
            self._close(*CLOSES[tag])
        if tag in BLOCKS:
            self._close(("p",), ("div", "section", "article", "td", "li", "body", "button"))
            self.block += 1
        if tag in VOID:
            if tag == "br" and not self.hidden:
                self.texts.append((self.stack[-1], self.block, " "))
            return
        up, node = self.stack[-1], len(self.tags)
        names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
        mark = tag in FURNITURE_TAGS or tag == "header" and not self.inside[up] or bool(
            names and tag not in ("body", "html") and names_furniture(names))
        self.tags.append(tag)
        self.parents.append(up)
        self.marks.append(self.marks[up] + mark)
        self.inside.append(int(self.inside[up] or tag in ("article", "main")))
        self.chars.append(0)
        self.linked.append(0)
        self.below.append(1)
        self.depths.append(len(self.stack))
        self.stack.append(node)
        self.open[tag] += 1
        self.hidden += tag in HIDDEN
        self.links += tag == "a"

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)  # as browsers do, "<div/>" opens an element

    def handle_endtag(self, tag):
        if self.open[tag]:
            while self._pop() != tag:
                pass

    def handle_data(self, data):
        if not self.hidden:
            node, n = self.stack[-1], len(data)
            self.texts.append((node, self.block, data))
            self.chars[node] += n
            self.linked[node] += n * bool(self.links)

    def features(self) -> np.ndarray:
        up = np.array(self.parents)
        marks, chars, linked, below, depth = (
            np.array(x, np.float64) for x in (self.marks, self.chars, self.linked, self.below, self.depths))
        children = np.bincount(up[1:], minlength=len(up))
        order = np.argsort(up[1:], kind="stable") + 1
        turn = np.zeros(len(up))
        turn[order] = np.arange(len(order)) - np.r_[0, np.cumsum(children)][up[order]]
        density = chars / below
        siblings = np.maximum(children[up], 1)
        return np.stack([marks > 0, self.inside, linked / np.maximum(chars, 1), depth, np.log1p(chars), density, np.log1p(below),
                         siblings, turn / siblings, chars / np.maximum(chars[up], 1), chars / max(chars[0], 1),
                         density / np.maximum(density[up], 1e-9), children], axis=1)

    def examples(self) -> tuple[np.ndarray, np.ndarray] | None:
        """Features and labels by the page's own markup; None if it names no main text."""
        if not any(self.inside):
            return None
        good = (np.array(self.inside) > 0) & (np.array(self.marks) == 0)
        for node in range(len(good) - 1, 0, -1):
            good[self.parents[node]] |= good[node]
        shown = np.array(self.chars) > 0
        named, good = self.features()[shown], good[shown]
        unnamed = named.copy()
        unnamed[:, 1] = 0
        unnamed[~good & (named[:, 2] > 0.5), 0] = 0
        return np.concatenate([named, unnamed]), np.concatenate([good, good]).astype(float)

    def text(self, scores: list[float]) -> str:
        """The main text under the best choice of elements that contradict no ancestor."""
        kept = list(scores)
        for node in range(len(kept) - 1, 0, -1):
            if kept[node] > 0:
                kept[self.parents[node]] += kept[node]
        keep = [True] * len(kept)
        for node in range(1, len(kept)):
            keep[node] = keep[self.parents[node]] and kept[node] > 0
        blocks: dict[int, list[str]] = {}
        for node, block, data in self.texts:
            if keep[node]:
                blocks.setdefault(block, []).append(data)
        lines = (" ".join("".join(parts).split()) for parts in blocks.values())
        return "\n".join(x for x in lines if x)


class NodeScorer:
    """Boosted trees as arrays: log odds that elements hold main text."""

    def __init__(self, model=None):
        self.trees = []
        for tree, weight in zip(model.trees, model.treeWeights) if model else ():
            nodes = []

            def add(node) -> int:
                at = len(nodes)
                nodes.append(None)
                if node.subtreeDepth() == 0:
                    nodes[at] = (0, np.inf, at, at, node.prediction())
                else:
                    split = node.split()
                    nodes[at] = (split.featureIndex(), split.threshold(), add(node.leftChild()), add(node.rightChild()), 0.0)
                return at

            add(tree._call_java("rootNode"))
            self.trees.append((weight, *(np.array(x) for x in zip(*nodes))))

    def __call__(self, features: np.ndarray) -> np.ndarray:
        if not self.trees:
            return np.where(features[:, 0] > 0, -1.0, 1.0)
        total, rows = np.zeros(len(features)), np.arange(len(features))
        for weight, feature, threshold, left, right, value in self.trees:
            at = np.zeros(len(features), int)
            for _ in range(DEPTH):
                at = np.where(features[rows, feature[at]] <= threshold[at], left[at], right[at])
            total += weight * value[at]
        return 2 * total


def fit(pages: DataFrame, html: str = "html", max_training: int = MAX_TRAINING) -> NodeScorer:
    """Train on pages whose markup names their main text.

    If no page does, elements are kept unless they or one above them are marked as furniture."""
    sample = pages.select(F.col(html).alias("html")).where("html is not null").orderBy(F.xxhash64("html")).limit(max_training)

    def nodes(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for html in part.column(0):
                taught = _Page(html.as_py()).examples()
                if taught:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(taught[0].tolist(), pa.list_(pa.float64())), pa.array(taught[1])], ["features", "label"])

    examples = written(sample.mapInArrow(nodes, "features array<double>, label double"), "page_elements")
    if examples.select("label").distinct().count() < 2:
        return NodeScorer()
    rows = examples.select(array_to_vector("features").alias("features"), "label")
    return NodeScorer(GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=1).fit(rows))


def with_main_text(pages: DataFrame, scorer: NodeScorer, html: str = "html", text: str = "text") -> DataFrame:
    """``pages`` with their main text in place of the HTML; empty where there is none."""
    shared = pages.sparkSession.sparkContext.broadcast(scorer)
    rest = [c for c in pages.columns if c not in (html, text)]

    def texts(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = shared.value
        for part in parts:
            for start in range(0, len(part), 100):
                some, found = part.slice(start, 100), []
                pages = [_Page(h.as_py() or "") for h in some.column(0)]
                scores = score(np.concatenate([p.features() for p in pages])).tolist()
                for page in pages:
                    found.append(page.text(scores[:len(page.tags)]))
                    del scores[:len(page.tags)]
                yield pa.RecordBatch.from_arrays([*some.columns[1:], pa.array(found, pa.string())], [*rest, text])

    return pages.select(html, *rest).mapInArrow(texts, pages.select(*rest, F.lit("").cast("string").alias(text)).schema)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = read_table(spark, data_dir, "pages")
    texts = with_main_text(pages.select("page_id", "url", "html"), fit(pages))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
