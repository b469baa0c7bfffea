"""The main text of web pages, by gradient-boosted trees over their elements.

Every element gets a probability that it holds main text if its parent does,
from its density of text and links, its attributes, depth and siblings.  Decoding
is hierarchical: an element is either dropped with all it holds, or kept, and then
each child is decided on.  Of all such choices the likeliest as a whole is taken, so a
paragraph can't be main text within a dropped sidebar, nor a sidebar be
kept for one odd line.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.llm.page_examples import example_page
from logtide.llm.page_tree import PageTree, node_features
from logtide.llm.tables import slices, text_bytes
from logtide.session import checkpointed, ship_package

#: Labelled pages that the trees are fitted on, their number and their depth.
EXAMPLE_PAGES, TREES, TREE_DEPTH = 600, 16, 5


@dataclass(frozen=True)
class Trees:
    """Boosted trees as arrays, a row per tree: inner nodes point to children, leaves to themselves."""

    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    value: np.ndarray

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Half the log-odds of each row of features."""
        total = np.zeros(len(features))
        rows = np.arange(len(features))
        for feature, threshold, children, value in zip(
                self.feature, self.threshold, self.children, self.value, strict=True):
            at = np.zeros(len(features), np.int64)
            for _ in range(TREE_DEPTH):
                at = children[at, (features[rows, feature[at]] > threshold[at]).astype(int)]
            total += value[at]
        return total


def _as_arrays(model) -> Trees:
    size = 2 ** (TREE_DEPTH + 1)
    feature, children = np.zeros((TREES, size), np.int64), np.zeros((TREES, size, 2), np.int64)
    threshold, value = np.zeros((TREES, size)), np.zeros((TREES, size))
    for k, (tree, weight) in enumerate(zip(model.trees, model.treeWeights, strict=True)):
        nodes = [tree._call_java("rootNode")]
        for place, node in enumerate(nodes):  # grows as children are added
            children[k, place] = place
            value[k, place] = weight * node.prediction()
            if node.getClass().getSimpleName() == "InternalNode":
                feature[k, place], threshold[k, place] = node.split().featureIndex(), node.split().threshold()
                children[k, place] = len(nodes), len(nodes) + 1
                nodes += [node.leftChild(), node.rightChild()]
    return Trees(feature, threshold, children, value)


def labelled_nodes(html: str, undecided_only: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Features of a marked page's nodes, and whether each one holds marked text.

    ``undecided_only`` leaves out nodes whose parent holds none.
    """
    page = PageTree(html)
    holds = np.zeros(len(page.tags), bool)
    for node in range(len(page.tags) - 1, -1, -1):
        parent = page.parents[node]
        holds[node] |= page.tags[node] == "#text" and page.marked[parent]
        if node:
            holds[parent] |= holds[node]
    chosen = holds[np.maximum(page.parents, 0)] if undecided_only else slice(None)
    return node_features(page)[chosen], holds[chosen]


def fit_trees(spark: SparkSession, pages: int = EXAMPLE_PAGES) -> Trees:
    """Fit the trees on labelled example pages, numbered from 0."""
    ship_package(spark)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for seed in batch.column(0).to_pylist():
                features, holds = labelled_nodes(example_page(seed), undecided_only=True)
                yield pa.RecordBatch.from_arrays([pa.array(features.tolist()), pa.array(holds.astype(float))],
                                                 ["values", "label"])

    rows = spark.range(0, pages, 1, 2).mapInArrow(run, "values array<double>, label double")
    train = checkpointed(rows.select(array_to_vector("values").alias("features"), "label"))
    return _as_arrays(GBTClassifier(maxIter=TREES, maxDepth=TREE_DEPTH, stepSize=0.3, seed=1).fit(train))


def kept_nodes(page: PageTree, margins: np.ndarray) -> np.ndarray:
    """Which nodes the likeliest consistent choice keeps; the page itself always is."""
    keep, drop = -np.logaddexp(0, -2 * margins), -np.logaddexp(0, 2 * margins)
    for node in range(len(page.parents) - 1, 0, -1):
        keep[page.parents[node]] += max(keep[node], drop[node])
    kept = keep > drop
    kept[0] = True
    for node in range(1, len(page.parents)):
        kept[node] &= kept[page.parents[node]]
    return kept


def main_text(html: str, trees: Trees) -> str:
    """The kept blocks in page order, each on one line, with an empty line between."""
    page = PageTree(html)
    kept = kept_nodes(page, trees.margins(node_features(page)))
    blocks = [page.block_text(node) for node in range(len(page.tags)) if kept[node] and page.text[node]]
    return "\n\n".join(block for block in blocks if block)


def extract_pages(pages: DataFrame, trees: Trees | None = None) -> DataFrame:
    """``page_id, url, text, n_chars`` for every page; the text of a null or empty html is empty."""
    spark = pages.sparkSession
    ship_package(spark)
    trees = trees or fit_trees(spark)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [main_text(html.as_py().decode("utf-8", "replace"), trees) for html in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        text_bytes("html").alias("html"))
    return (rows.mapInArrow(run, "page_id long, url string, text string")
            .withColumn("n_chars", F.length("text").cast("long")))
