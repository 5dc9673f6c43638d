"""Intrusion session jobs: origin profiles, scaling and k-means segmentation.

Input table ``hack_sessions``: six numeric measures on very different scales
plus a reported ``location`` that is not a feature.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.models.clustering import cluster_counts_by, kmeans_sweep, nearest_centre_cost
from quarry.models.features import assembler, std_scaler
from quarry.sources import read_table

MEASURES = [
    "session_connection_time", "bytes_transferred", "kali_trace_used",
    "servers_corrupted", "pages_corrupted", "wpm_typing_speed",
]


def load_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The intrusion session table ``hack_sessions``."""
    return read_table(spark, tables_dir, "hack_sessions")


def hack_location_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Session counts and mean measures per reported origin (null is a group)."""
    s = load_sessions(spark, tables_dir)
    return s.groupBy("location").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("session_connection_time").alias("mean_connection_time"),
        F.avg("bytes_transferred").alias("mean_bytes"),
        F.avg("kali_trace_used").alias("share_kali"),
        F.avg("wpm_typing_speed").alias("mean_wpm"),
    )


HACK_LOCATION_PROFILE_SQL = """
SELECT location, count(*) AS n, avg(session_connection_time) AS mean_connection_time,
       avg(bytes_transferred) AS mean_bytes, avg(kali_trace_used) AS share_kali,
       avg(wpm_typing_speed) AS mean_wpm
FROM hack_sessions GROUP BY location
"""


def scaled_sessions(sessions: DataFrame) -> DataFrame:
    """Complete sessions with ``scaled``: the six measures over their sample stddev.

    ``StandardScaler`` gathers the per-measure deviation with one distributed
    summary (a six-value model) and divides without centring; a constant
    measure becomes 0.
    """
    complete = sessions.na.drop(subset=MEASURES)
    vec = assembler(MEASURES, "raw").transform(complete)
    if vec.isEmpty():  # nothing to scale by, and nothing to scale
        return vec.withColumn("scaled_vec", F.col("raw")).withColumn("scaled", vector_to_array("raw"))
    scaler = std_scaler("raw", "scaled_vec").fit(vec)
    return scaler.transform(vec).withColumn("scaled", vector_to_array("scaled_vec"))


def session_feature_scaling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each complete session's six measures divided by their sample stddev."""
    return scaled_sessions(load_sessions(spark, tables_dir)).select("location", "scaled")


SESSION_FEATURE_SCALING_SQL = (
    "WITH s AS (SELECT * FROM hack_sessions WHERE "
    + " AND ".join(f"{m} IS NOT NULL" for m in MEASURES)
    + "), d AS (SELECT "
    + ", ".join(f"stddev_samp({m}) AS sd_{m}" for m in MEASURES)
    + " FROM s) SELECT location, ["
    + ", ".join(f"CASE WHEN sd_{m} = 0 THEN 0.0 ELSE {m} / sd_{m} END" for m in MEASURES)
    + "] AS scaled FROM s, d"
)


def session_cluster_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost and size of two fixed centres: mean scaled session without and with Kali.

    The two centres are a 2 x 6 model computed by one aggregation; each row
    is then assigned with plain column arithmetic (no join).
    """
    scaled = scaled_sessions(load_sessions(spark, tables_dir))
    centre_rows = (
        scaled.groupBy(F.col("kali_trace_used").alias("centre"))
        .agg(*[F.avg(F.col("scaled")[i]).alias(f"c{i}") for i in range(len(MEASURES))])
        .where(F.col("centre").isin(0, 1))
        .orderBy("centre")
        .collect()
    )
    centres = [[r[f"c{i}"] for i in range(len(MEASURES))] for r in centre_rows]
    return nearest_centre_cost(scaled, "scaled", centres, [int(r["centre"]) for r in centre_rows])


def intrusion_segmentation(
    spark: SparkSession, tables_dir: str, ks: range = range(2, 9), seed: int = 42
) -> DataFrame:
    """Cluster sizes and cost for k-means with k = 2..8 over scaled sessions."""
    scaled = scaled_sessions(load_sessions(spark, tables_dir)).select("scaled_vec", "scaled")
    return kmeans_sweep(scaled, "scaled_vec", "scaled", ks, seed)


def session_clusters_by_location(
    spark: SparkSession, tables_dir: str, ks: tuple[int, ...] = (2, 3), seed: int = 42
) -> DataFrame:
    """Sessions per (k, cluster, reported origin) for k-means at k = 2 and 3.

    The way to judge whether the clusters follow the reported origin: if
    sessions of one origin spread evenly over the clusters, origin does not
    explain the grouping.  Each fit keeps its k centres on the driver; the
    assignment and counting are one projection and one grouped aggregation.
    """
    scaled = scaled_sessions(load_sessions(spark, tables_dir)).select("scaled_vec", "scaled", "location")
    return cluster_counts_by(scaled, "scaled_vec", "location", ks, seed)
