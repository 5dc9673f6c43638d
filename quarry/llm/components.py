"""Connected components of a table of links, without gathering it anywhere."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import ensure_checkpoint_dir


def local_roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nodes of the given links and the smallest node that each one reaches through them."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = np.split(ends, 2)
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, root[left], low)
        np.minimum.at(new, root[right], low)
        while not np.array_equal(new[new], new):
            new = new[new]
        if np.array_equal(new, root):
            return nodes, nodes[root]
        root = new


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the links of a batch by one from each node to its smallest neighbour in reach."""
    for batch in batches:
        nodes, roots = local_roots(batch.column(0).to_numpy(), batch.column(1).to_numpy())
        moved = nodes != roots
        yield pa.RecordBatch.from_arrays([pa.array(nodes[moved]), pa.array(roots[moved])], ["a", "b"])


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches, as (node, root).

    ``links`` has two columns of integers.  Links of a node with itself and
    those with a null are ignored; nodes without other links are not
    returned.  Each round moves all neighbours of a node to the smallest one,
    first the larger neighbours, then the smaller ones, so the number of rounds
    grows with the logarithm of the longest path.
    """
    ensure_checkpoint_dir(links.sparkSession)
    first, second = links.columns
    edges = (
        links.select(F.col(first).cast("long").alias("a"), F.col(second).cast("long").alias("b"))
        .where("a <> b")
        .mapInArrow(_contract, "a long, b long")
        .distinct()
        .checkpoint()
    )
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = larger.where("a <> b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a")
        edges = (
            smaller.select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
            .select("e.*")
            .where("a <> b")
            .distinct()
            .mapInArrow(_contract, "a long, b long")
            .distinct()
            .checkpoint()
        )
