"""K-means sweeps and nearest-centre costs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def squared_distance(array_col: str, centre: Sequence[float]) -> Column:
    """Squared Euclidean distance of an array column to a literal centre."""
    total = F.lit(0.0)
    for i, c in enumerate(centre):
        d = F.col(array_col)[i] - F.lit(float(c))
        total = total + d * d
    return total


def nearest_centre_cost(
    df: DataFrame, array_col: str, centres: Sequence[Sequence[float]], ids: Sequence[int] | None = None
) -> DataFrame:
    """Assign rows to the nearest centre (lowest id on ties); size and cost per centre.

    Centres are model-sized and enter the plan as literals, so assignment is
    a projection and the result one grouped aggregation.
    """
    if not centres:  # no rows to take them from
        nothing = df.where("false").groupBy(F.lit(0).alias("centre"))
        return nothing.agg(F.count(F.lit(1)).alias("n"), F.sum(F.lit(0.0)).alias("cost"))
    ids = list(ids) if ids is not None else list(range(len(centres)))
    dists = [squared_distance(array_col, c) for c in centres]
    best_d, best_id = dists[0], F.lit(ids[0])
    for d, i in zip(dists[1:], ids[1:]):
        closer = d < best_d
        best_id = F.when(closer, F.lit(i)).otherwise(best_id)
        best_d = F.when(closer, d).otherwise(best_d)
    assigned = df.select(best_id.alias("centre"), best_d.alias("_d"))
    return assigned.groupBy("centre").agg(F.count(F.lit(1)).alias("n"), F.sum("_d").alias("cost"))


def _fit_one(data: DataFrame, vector_col: str, array_col: str, k: int, seed: int, max_iter: int) -> list[tuple]:
    model = KMeans(featuresCol=vector_col, k=k, maxIter=max_iter, seed=seed, initMode="k-means||").fit(data)
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    sq = F.lit(0.0)
    for i in range(len(centres[0])):
        cc = F.element_at(F.array(*[F.lit(c[i]) for c in centres]), F.col("prediction") + 1)
        d = F.col(array_col)[i] - cc
        sq = sq + d * d
    per = model.transform(data).groupBy("prediction").agg(
        F.count(F.lit(1)).alias("n"), F.sum(sq).alias("cost")
    ).collect()
    cost = float(sum(r["cost"] for r in per))
    return [(int(k), int(r["prediction"]), int(r["n"]), cost) for r in per]


def kmeans_sweep(
    df: DataFrame,
    vector_col: str,
    array_col: str,
    ks: Iterable[int],
    seed: int = 42,
    max_iter: int = 20,
    parallel_fits: int = 4,
) -> DataFrame:
    """Fit Euclidean k-means for each k; cluster sizes and the cost of each k.

    The input is persisted once for the whole sweep and released at the end.
    The fits are independent, so up to ``parallel_fits`` of them are
    submitted at once from driver threads and share the cluster.  Each fit
    keeps only its k centres on the driver.  The cost is recomputed from the
    final centres (sum of squared distances of every row to its assigned
    centre), because the solver's own training cost is measured against the
    centres of its last iteration, before their final update.
    """
    from concurrent.futures import ThreadPoolExecutor

    data = df.select(vector_col, array_col).persist(StorageLevel.MEMORY_AND_DISK)
    spark = df.sparkSession
    try:
        if not data.count():
            ks = []
        with ThreadPoolExecutor(max_workers=max(1, parallel_fits)) as pool:
            parts = list(pool.map(lambda k: _fit_one(data, vector_col, array_col, k, seed, max_iter), list(ks)))
    finally:
        data.unpersist()
    rows = [r for part in parts for r in part]
    return spark.createDataFrame(rows, "k int, cluster int, n bigint, cost double")


def cluster_counts_by(
    df: DataFrame, vector_col: str, group_col: str, ks: Iterable[int], seed: int = 42, max_iter: int = 20
) -> DataFrame:
    """Rows per (k, cluster, ``group_col``) after fitting k-means for each k.

    Each fit caches its own training vectors while it iterates (the solver
    does so for uncached input); the counts stay lazy, one grouped
    aggregation per k, unioned.
    """
    data = df.select(vector_col, group_col)
    if data.isEmpty():
        nothing = df.groupBy(F.lit(0).alias("k"), F.lit(0).alias("cluster"), group_col)
        return nothing.agg(F.count(F.lit(1)).alias("n"))
    parts = []
    for k in ks:
        model = KMeans(featuresCol=vector_col, k=k, maxIter=max_iter, seed=seed).fit(data)
        parts.append(
            model.transform(data)
            .groupBy(F.col("prediction").cast("int").alias("cluster"), group_col)
            .agg(F.count(F.lit(1)).alias("n"))
            .select(F.lit(int(k)).alias("k"), "cluster", group_col, "n")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
