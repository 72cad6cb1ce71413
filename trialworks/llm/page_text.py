"""Main text of web pages: gradient-boosted trees over the nodes of a page, and a decoding that follows the tree.

The trees give every block element the probability that it is kept if the element around it is. Decoding chooses
the likeliest labelling of the whole page: what is inside a dropped element is dropped with it, so an ancestor and
a descendant never contradict each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialworks.llm.logistic import sigmoid
from trialworks.llm.page_layouts import labelled_page
from trialworks.llm.page_tree import FEATURES, PageTree, node_features


@dataclass(frozen=True)
class PageModel:
    """Boosted trees as arrays: a row per tree, a column per tree node. A leaf is its own child."""
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    value: np.ndarray
    depth: int

    def keep_chance(self, features: np.ndarray) -> np.ndarray:
        """Probability of each row to be part of the main text."""
        total = np.zeros(len(features))
        rows = np.arange(len(features))
        for feature, threshold, children, value in zip(self.feature, self.threshold, self.children, self.value):
            at = np.zeros(len(features), np.int64)
            for _ in range(self.depth):
                at = children[(features[rows, feature[at]] > threshold[at]).astype(np.int64), at]
            total += value[at]
        return sigmoid(2 * total)


def _as_arrays(fitted, depth: int) -> PageModel:
    size = 2 ** (depth + 1)
    count = len(fitted.trees)
    feature, threshold = np.zeros((count, size), np.int64), np.zeros((count, size), np.float32)
    children, value = np.tile(np.arange(size), (count, 2, 1)), np.zeros((count, size))

    def walk(node, tree: int, at: int) -> None:
        if node.subtreeDepth() == 0:
            value[tree, at] = node.prediction() * fitted.treeWeights[tree]
            return
        feature[tree, at], threshold[tree, at] = node.split().featureIndex(), node.split().threshold()
        children[tree, :, at] = 2 * at + 1, 2 * at + 2
        walk(node.leftChild(), tree, 2 * at + 1)
        walk(node.rightChild(), tree, 2 * at + 2)

    for i, tree in enumerate(fitted.trees):
        walk(tree._call_java("rootNode"), i, 0)
    return PageModel(feature, threshold, children, value, depth)


def _training_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of pages laid out from the batch's texts, where the node around them is kept; 1 if they are kept too."""
    for batch in batches:
        texts = [t for t in batch["text"].to_pylist() if t]
        for seed in batch["seed"].to_pylist() if texts else []:
            page = LabelledTree(labelled_page(texts, Random(seed)))
            labels = np.array([1.0, *page.labels()])
            inside = labels[[node.parent for node in page.nodes[1:]]] == 1
            yield pa.RecordBatch.from_arrays([pa.array(labels[1:][inside]), pa.array(node_features(page)[inside].astype(float).tolist(), pa.list_(pa.float64()))],
                                             names=["label", "features"])


class LabelledTree(PageTree):
    """A page tree that also reads which elements are marked as part of the article."""

    def __init__(self, html: str):
        self.marked: dict[int, int] = {}
        super().__init__(html)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        super().handle_starttag(tag, attrs)
        if mark := dict(attrs).get("data-main"):
            self.marked[len(self.nodes) - 1] = int(mark)

    def labels(self) -> list[float]:
        label: list[float | None] = [None] * len(self.nodes)
        for i, node in enumerate(self.nodes):
            label[i] = self.marked.get(i, label[node.parent] if i else None)
        # What stands around the article's element holds the article.
        return [1.0 if x is None else float(x) for x in label[1:]]


def longest_blocks(pages: DataFrame, html: str) -> DataFrame:
    """``pages`` with the longest block of each page, whole, as ``text`` in place of ``html``."""
    @F.arrow_udf("string")
    def longest(column: pa.Array) -> pa.Array:
        return pa.array([max((t for _, t in PageTree(h.as_py()).blocks), key=len, default="") for h in column], pa.string())
    return pages.withColumn("text", longest(html)).drop(html)


def fit_pages(pages: DataFrame, html: str = "html", page_id: str = "page_id", sample: int = 800, trees: int = 15, depth: int = 5) -> PageModel | None:
    """Learn from about ``sample`` pages, laid out anew from the texts of as many pages; None if no page has text."""
    slots = 1 << 20
    share = min(slots, sample * slots // max(1, pages.count()) + 1)
    chosen = pages.where(F.col(html).isNotNull() & (F.pmod(F.xxhash64(page_id), F.lit(slots)) < share)).select(html, F.xxhash64(page_id).alias("seed"))

    rows = longest_blocks(chosen, html).repartition(2).mapInArrow(_training_rows, "label double, features array<double>").select("label", array_to_vector("features").alias("features")).cache()
    labels = {r[0] for r in rows.select("label").distinct().collect()}
    fitted = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.4, seed=1).fit(rows) if len(labels) == 2 else None
    rows.unpersist()
    return _as_arrays(fitted, depth) if fitted else None


def kept_nodes(page: PageTree, chance: np.ndarray) -> np.ndarray:
    """Which nodes are kept in the likeliest labelling of the page; a dropped node takes all inside with it."""
    nodes = page.nodes
    chance = np.clip(np.r_[1 - 1e-6, chance], 1e-6, 1 - 1e-6)
    keep, drop = np.log(chance).tolist(), np.log(1 - chance).tolist()
    for i in range(len(nodes) - 1, 0, -1):
        above = nodes[i].parent
        keep[above] += max(keep[i], drop[i])
    kept = np.zeros(len(nodes), bool)
    kept[0] = True
    for i in range(1, len(nodes)):
        kept[i] = kept[nodes[i].parent] and keep[i] >= drop[i]
    return kept


def main_text(html: Column | str, model: PageModel | None) -> Column:
    """The article of a page: its blocks in page order, joined by a newline, each with its white space made single spaces.

    Character references are decoded; markup, scripts and styles are left out. A ``header`` counts as a header inside the
    article too, so a heading that only it holds is usually dropped with it. A null or empty page, and one where
    nothing is kept, gives an empty string; so does every page if the model is None."""
    html = F.col(html) if isinstance(html, str) else html
    if model is None:
        return F.lit("")

    @F.arrow_udf("string")
    def extract(column: pa.Array) -> pa.Array:
        out: list[str] = []
        for first in range(0, len(column), 64):
            trees = [PageTree(h.as_py()) for h in column[first:first + 64]]
            features = [node_features(t) for t in trees]
            chances = np.split(model.keep_chance(np.concatenate([np.empty((0, FEATURES), np.float32), *features])), np.cumsum([len(f) for f in features])[:-1])
            for tree, chance in zip(trees, chances):
                kept = kept_nodes(tree, chance)
                out.append("\n".join(text for node, text in tree.blocks if kept[node]))
        return pa.array(out, pa.string())
    return extract(F.coalesce(html, F.lit("")))
