"""Main text of web pages by boosted trees over the blocks of each page.

The trees judge every block by its text, its links, its place among its
siblings and the names of itself and its surroundings.  What a name says is
learned too; many names are unknown, and some mislead, so none decides alone.  The page is then
decoded as a whole: a block is kept only inside a kept one, and a block that
looks out of place stays if what it holds speaks for it more strongly.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.dom import BLOCK_TAGS, FEATURES, Block, PageTree, blocks_of, features_of, kept_text
from quarry.llm.page_layouts import KEEP, labelled_pages


@dataclass(frozen=True)
class BoostedTrees:
    """Trees as arrays: a node tests ``feature <= limit`` and goes left or right; leaves lead to themselves."""

    feature: np.ndarray
    limit: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    evidence: dict[str, float]

    def margin(self, rows: np.ndarray) -> np.ndarray:
        """Log-odds that a block belongs to the main text."""
        every = np.arange(len(rows))
        total = np.zeros(len(rows))
        for root in self.roots:
            node = np.full(len(rows), root)
            for _ in range(self.depth):
                node = np.where(rows[every, self.feature[node]] <= self.limit[node], self.left[node], self.right[node])
            total += self.value[node]
        return 2 * total


def _read_trees(descriptions: list[str], weights: list[float], depth: int, evidence: dict[str, float]) -> BoostedTrees:
    """Turn the written form of fitted trees (nested If, Else and Predict lines) into arrays."""
    nodes: list[list[float]] = []

    def read(lines: Iterator[str], weight: float) -> int:
        line, at = next(lines), len(nodes)
        if found := re.match(r"If \(feature (\d+) <= (\S+)\)", line):
            nodes.append([int(found[1]), float(found[2]), 0, 0, 0.0])
            nodes[at][2] = read(lines, weight)
            next(lines)
            nodes[at][3] = read(lines, weight)
        else:
            nodes.append([0, 0.0, at, at, weight * float(line.removeprefix("Predict: "))])
        return at

    roots = []
    for text, weight in zip(descriptions, weights, strict=True):
        lines = (x.strip() for x in text.splitlines() if re.match(r"\s*(If|Else|Predict)", x))
        roots.append(read(lines, weight))
    feature, limit, left, right, value = (np.array(c) for c in zip(*nodes, strict=True))
    return BoostedTrees(feature.astype(int), limit, left.astype(int), right.astype(int), value, np.array(roots), depth, evidence)


def _labelled_blocks(html: str) -> tuple[list[Block], list[bool]]:
    blocks = blocks_of(PageTree(html.replace(f" {KEEP}", "")).root)
    # The parser makes the same blocks of the marked page, in the same order.
    marks = re.findall(r"<(\w+)([^>]*)>", html)
    return blocks, [True, *(KEEP in attributes for tag, attributes in marks if tag in BLOCK_TAGS - {"html"})]


def learn_names(pages: list[tuple[list[Block], list[bool]]], least: int = 5) -> dict[str, float]:
    """Log-odds that a block with a given name is main text, for names of at least ``least`` blocks."""
    kept, all_blocks = Counter(), Counter()
    for blocks, labels in pages:
        for block, label in zip(blocks, labels, strict=True):
            all_blocks.update(block.names)
            kept.update(block.names if label else ())
    return {n: math.log((kept[n] + 1) / (count - kept[n] + 1)) for n, count in all_blocks.items() if count >= least}


@lru_cache(maxsize=4)
def learn_layouts(spark: SparkSession, pages: int = 600, trees: int = 16, depth: int = 5, seed: int = 11) -> BoostedTrees:
    """Fit the trees on labelled layouts, once in a session.

    Each half of the layouts is described with the names learned from the
    other half, so that the trees don't trust names more than they deserve.
    """
    labelled = [_labelled_blocks(html) for html in labelled_pages(pages, seed)]
    halves, rows = (labelled[::2], labelled[1::2]), []
    for own, other in (halves, halves[::-1]):
        evidence = learn_names(other)
        for blocks, kept in own:
            rows += [(f, float(k)) for f, k in zip(features_of(blocks, evidence), kept, strict=True)]
    features, labels = zip(*rows, strict=True)
    table = spark.createDataFrame(pa.table({"features": pa.array(features, pa.list_(pa.float64())), "label": pa.array(labels)}))
    table = table.select(array_to_vector("features").alias("features"), "label").coalesce(1)
    fitted = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.5, maxBins=64, seed=seed).fit(table)
    return _read_trees([t.toDebugString for t in fitted.trees], fitted.treeWeights, depth, learn_names(labelled))


def decode(blocks: list[Block], margins: np.ndarray) -> set[int]:
    """The most likely choice of blocks in which every kept block lies in a kept one."""
    gain = {id(b): float(m) for b, m in zip(blocks, margins, strict=True)}
    for block in reversed(blocks):
        if block.parent and gain[id(block)] > 0:
            gain[id(block.parent)] += gain[id(block)]
    kept = {id(blocks[0])}
    for block in blocks[1:]:
        if id(block.parent) in kept and gain[id(block)] > 0:
            kept.add(id(block))
    return kept


def main_text(html: Column, trees: BoostedTrees) -> Column:
    """Main text of whole pages, one line per block; empty for null, empty and text-free pages."""

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        texts = []
        for start in range(0, len(pages), 200):
            found = [blocks_of(PageTree(p.as_py() or "").root) for p in pages[start : start + 200]]
            rows = np.array([f for blocks in found for f in features_of(blocks, trees.evidence)], float).reshape(-1, FEATURES)
            ends = np.cumsum([len(blocks) for blocks in found])
            for blocks, margins in zip(found, np.split(trees.margin(rows), ends[:-1]), strict=True):
                texts.append(kept_text(blocks[0], decode(blocks, margins)))
        return pa.array(texts, pa.string())

    return extract(html)


def extract_pages(pages: DataFrame, html: str = "html", trees: BoostedTrees | None = None) -> DataFrame:
    """Add ``text``, each page's main text, and ``n_chars``, its characters.

    Character references are decoded, white space inside a block becomes one
    blank, and blocks are joined by line breaks in page order.  Scripts, styles
    and form fields are never text.  Null and empty pages have an empty text;
    repeated rows are kept.
    """
    trees = trees or learn_layouts(pages.sparkSession)
    return pages.withColumn("text", main_text(F.col(html), trees)).withColumn("n_chars", F.char_length("text").cast("long"))
