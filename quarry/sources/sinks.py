"""Table sinks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] | None = None,
    mode: str = "overwrite",
    whole: bool = False,
) -> None:
    """Write ``df`` as a Parquet table at ``path``.

    With ``partition_by`` the table is foldered by those columns and only the
    partitions present in ``df`` are replaced (dynamic partition overwrite),
    so re-running a job for the same keys leaves the table unchanged; with
    ``whole`` the rows replace the table, partitions that they lack included.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by).option(
            "partitionOverwriteMode", "static" if whole else "dynamic"
        )
    writer.parquet(path)


def write_tables(tables: Mapping[str, DataFrame], folder: str) -> None:
    """Write each table below ``folder`` under its name."""
    for name, df in tables.items():
        write_table(df, f"{folder}/{name}")
