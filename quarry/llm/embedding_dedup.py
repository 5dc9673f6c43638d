"""Near-duplicate embeddings by comparing all vectors of a label.

The distinct vectors of a label are dealt into tiles of bounded size, and every
two tiles meet in one task.  All links are therefore found and counted, however
dense a cluster is; the work grows with the square of a label's distinct
vectors and spreads over as many tasks as there are pairs of tiles.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.components import connected_components, local_roots
from quarry.session import ensure_checkpoint_dir

#: Bytes of the vectors in a tile, about; a task holds two tiles.
TILE_BYTES = 16_000_000
#: Vectors that are compared with a whole tile at a time.
ROWS = 256


def unit_rows(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors of one length as rows of length 1, in double precision."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True, initial=0)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _tile_links(least: float):
    """Each linked vector of two tiles, how many copies it links with and the root of its group there."""

    def links(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("side")
        ids, copies, rows = cell["rep"].to_numpy(), cell["copies"].to_numpy(), unit_rows(cell["vector"])
        same = cell["i"][0] == cell["j"][0]
        middle = len(rows) if same else int((cell["side"].to_numpy() == 0).sum())
        n, root = np.zeros(len(rows)), np.arange(len(rows))
        for start in range(0, middle, ROWS):
            other = start if same else middle
            a, b = np.nonzero(rows[start : min(start + ROWS, middle)] @ rows[other:].T >= least)
            a, b = a + start, b + other
            a, b = a[a < b], b[a < b]
            n += np.bincount(a, copies[b], len(n)) + np.bincount(b, copies[a], len(n))
            apart = root[a] != root[b]
            if apart.any():
                nodes, roots = local_roots(root[a[apart]], root[b[apart]])
                moved = np.arange(len(root))
                moved[nodes] = roots
                root = moved[root]
        linked = n > 0
        return pa.table({"rep": ids[linked], "n": n[linked].astype(np.int64), "root": ids[root[linked]]})

    return links


def near_duplicates(
    vectors: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    least: float = 0.98,
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Groups of vectors of the same label joined by links of at least ``least`` cosine.

    One row per vector: the key, ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest key in its group) and ``kept``, true for
    one vector of each group.  Keys and labels are integers.  Vectors that are
    null, empty, zero or hold null or non-finite numbers, and those without a
    label, link with nothing; so do vectors of different lengths.  Equal
    vectors are compared once and counted each.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    value = F.col(vector).cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = finite & F.exists("vector", lambda x: x != 0) & F.col("label").isNotNull()
    rows = vectors.select(F.col(key).cast("long").alias("id"), value.alias("vector"), F.col(label).cast("long").alias("label"))
    # Adding 0 turns a negative zero into a plain one, so equal vectors have equal codes.
    rows = rows.withColumn("vector", F.transform("vector", lambda x: x + F.lit(0.0)))
    rows = rows.withColumn("code", F.when(F.coalesce(usable, F.lit(False)), F.xxhash64("vector", F.size("vector"))))
    classes = (
        rows.where("code is not null and id is not null")
        .groupBy("label", "code")
        .agg(F.min("id").alias("rep"), F.count(F.lit(1)).alias("copies"), F.any_value("vector").alias("vector"))
        .checkpoint()
    )
    sized = classes.withColumn("size", F.size("vector"))
    tiles = sized.groupBy("label", "size").agg(F.ceil(F.count(F.lit(1)) * F.col("size") * 8 / tile_bytes).alias("tiles"))
    members = sized.join(tiles, ["label", "size"]).withColumn("tile", F.pmod(F.xxhash64("rep"), "tiles"))
    met = members.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
    met = met.withColumns({"i": F.least("tile", "other"), "j": F.greatest("tile", "other"), "side": F.expr("int(tile > other)")})
    cells = met.select("label", "size", "i", "j", "side", "rep", "copies", "vector").groupBy("label", "size", "i", "j")
    links = cells.applyInArrow(_tile_links(least), "rep long, n long, root long").checkpoint()
    groups = connected_components(links.select("rep", "root")).select(F.col("node").alias("rep"), "root")
    counted = links.groupBy("rep").agg(F.sum("n").alias("n"))

    known = classes.select("label", "code", "rep", "copies").join(groups, "rep", "left").join(counted, "rep", "left")
    found = rows.select("id", "label", "code").join(known, ["label", "code"], "left")
    group = F.coalesce("root", "rep", "id")
    return found.select(
        F.col("id").cast(vectors.schema[key].dataType).alias(key),
        (F.coalesce("n", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).cast("long").alias("n_links"),
        group.alias("component_id"),
        F.col("id").eqNullSafe(group).alias("kept"),
    )
