"""Access to the Parquet tables the jobs read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<tables_dir>/<name>.parquet``.

    The read is lazy; Catalyst prunes columns and pushes filters into the
    Parquet scan for whatever the job later selects.
    """
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
