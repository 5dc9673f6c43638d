"""Stream sources over Parquet tables and folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


#: Files of a table that one micro-batch takes at most, so that a restart repeats little.
FILES_PER_BATCH = 64


def folder_stream(
    spark: SparkSession, folder: str, schema: StructType, files_per_trigger: int | None = None, glob: str | None = None
) -> DataFrame:
    """Read Parquet files arriving in ``folder`` as a stream (no inference pass)."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(folder)


def table_stream(spark: SparkSession, tables_dir: str, name: str, files_per_trigger: int | None = FILES_PER_BATCH) -> DataFrame:
    """Read table ``<tables_dir>/<name>.parquet`` as a stream.

    The table may be a single Parquet file or a folder of part files.  The
    path is given as a glob that matches exactly that name (the last letter
    as a one-character class), which lets the file source resolve either
    layout; the schema comes from the table's footers, so there is no
    inference pass over the data.
    """
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path[:-1] + "[" + path[-1] + "]")
