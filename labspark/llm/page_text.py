"""Main text of web pages, by gradient-boosted trees over the elements of the page.

The trees give every block element a chance to be part of the article. These are then decoded
together: an element that is dropped takes all below it along, and of all choices that obey
this, the likeliest is taken. So no paragraph survives in a menu, and none is lost from an
article because it looks odd by itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labspark.llm.batches import text_chunks
from labspark.llm.dom import Page
from labspark.llm.page_layouts import Layouts

TRAINING_PAGES = 600
ROUNDS = 20
DEPTH = 5


class Trees:
    """Boosted trees as flat tables: a node's feature (-1: leaf), threshold or value, and its two followers."""

    def __init__(self, model) -> None:
        rows: list[list[float]] = []

        def add(node) -> int:
            at = len(rows)
            rows.append([-1, node.prediction(), at, at])
            if node.subtreeDepth():
                split = node.split()
                rows[at] = [split.featureIndex(), split.threshold(), add(node.leftChild()), add(node.rightChild())]
            return at

        self.roots = [add(tree._java_obj.rootNode()) for tree in model.trees]
        self.weights = list(model.treeWeights)
        feature, self.value, left, right = np.array(rows).T
        self.feature, self.left, self.right = feature.astype(int), left.astype(int), right.astype(int)
        self.depth = max(tree.depth for tree in model.trees)

    def chances(self, features: np.ndarray) -> np.ndarray:
        """The chance of each row to be content."""
        total, rows = np.zeros(len(features)), np.arange(len(features))
        for root, weight in zip(self.roots, self.weights, strict=True):
            at = np.full(len(features), root)
            for _ in range(self.depth):
                left = features[rows, np.maximum(self.feature[at], 0)] <= self.value[at]
                at = np.where(left, self.left[at], self.right[at])
            total += weight * self.value[at]
        return np.clip(1 / (1 + np.exp(-2 * total)), 1e-4, 1 - 1e-4)


def decode(page: Page, chances: np.ndarray) -> list[bool]:
    """The likeliest choice of elements in which nothing is kept below a dropped one."""
    keep, drop = np.log(chances).tolist(), np.log1p(-chances).tolist()
    for number in range(len(page.nodes) - 1, -1, -1):  # children come after their parents
        for child in page.nodes[number].children:
            keep[number] += max(keep[child], drop[child])
            drop[number] += drop[child]
    kept = [True] * len(page.nodes)
    for number, node in enumerate(page.nodes):
        for child in node.children:
            kept[child] = kept[number] and keep[child] > drop[child]
    kept[0] = bool(chances[0] > 0.5)  # only for text outside all blocks
    return kept


def train_page_model(spark: SparkSession, pages: int = TRAINING_PAGES) -> Trees:
    """Learns from ``pages`` made-up layouts whose main text is known."""
    layouts, rows = Layouts(), []
    for _ in range(pages):
        page = Page(layouts.page())
        own = [[0, 0] for _ in page.nodes]
        for block, run in page.runs:
            own[block][layouts.MARK in run] += len(run.strip())
        for number in range(len(page.nodes) - 1, 0, -1):
            for child in page.nodes[number].children:
                own[number][1] += own[child][1]
        rows += [(float(main > 0), Vectors.dense(f)) for (_, main), f in list(zip(own, page.features(), strict=True))[1:]]
    trainer = GBTClassifier(maxIter=ROUNDS, maxDepth=DEPTH, stepSize=0.3, seed=1)
    return Trees(trainer.fit(spark.createDataFrame(rows, ["label", "features"]).coalesce(4)))


def extract_text(pages: DataFrame, trees: Trees, html: str = "html") -> DataFrame:
    """(page_id, url, text, n_chars) of every row; null and empty pages have an empty text."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch, "html"):
                read = [Page(x) for x in chunk.column("html").to_pylist()]
                chances = trees.chances(np.array([f for page in read for f in page.features()]))
                ends = np.cumsum([len(page.nodes) for page in read])
                texts = [page.text(decode(page, c)) for page, c in zip(read, np.split(chances, ends[:-1]), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [chunk.column("page_id"), chunk.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                    names=["page_id", "url", "text", "n_chars"],
                )

    narrow = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.coalesce(html, F.lit("")).alias("html"))
    return narrow.mapInArrow(extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main texts of the ``pages`` table in ``folder``."""
    return extract_text(spark.read.parquet(f"{folder}/pages.parquet"), train_page_model(spark))
