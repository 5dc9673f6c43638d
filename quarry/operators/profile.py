"""Profile of every column of a table: missing, distinct and padded values, and repeated rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DoubleType, FloatType, MapType, StringType, StructType

#: Longer values are compared by their SHA-256 digest, so that texts don't travel whole.
LONGEST_KEY = 64

#: Bytes of its SHA-256 digest that tell a row from others.  Among a trillion rows, two meet with a chance below 1e-14.
ROW_KEY_BYTES = 16

#: Rows whose keys one task counts before they are shuffled, about.
ROWS_A_TASK = 250_000

PROFILE_SCHEMA = (
    "table_name string, column_name string, n_rows bigint, n_repeats bigint, n_missing bigint, n_distinct bigint, n_padded bigint"
)


def _key(name: str, kind: DataType) -> Column:
    """A value as text that equals another's only if the values are equal; null if it is missing."""
    c = F.col(f"`{name}`")
    if isinstance(kind, FloatType | DoubleType):
        # Adding 0 makes one zero of both.
        text = F.when(~F.isnan(c), (c + F.lit(0).cast(kind)).cast("string"))
    elif isinstance(kind, ArrayType | StructType | MapType):
        text = F.to_json(F.struct(c.alias("v")), {"ignoreNullFields": "false"})
        text = F.when(c.isNotNull(), text)
    else:
        text = c.cast("string")
    return F.when(F.length(text) > LONGEST_KEY, F.sha2(text, 256)).otherwise(text)


def _row_key(df: DataFrame) -> Column:
    """All values of a row as one key; NaN stays apart from null."""
    parts = []
    for field in df.schema:
        part = _key(field.name, field.dataType)
        if isinstance(field.dataType, FloatType | DoubleType):
            part = F.coalesce(part, F.col(f"`{field.name}`").cast("string"))
        parts.append(F.coalesce(F.concat(F.octet_length(part).cast("string"), F.lit(":"), part), F.lit("-")))
    return F.substring(F.unhex(F.sha2(F.concat(*parts), 256)), 1, ROW_KEY_BYTES)


def _dealt_evenly(df: DataFrame) -> DataFrame:
    parts = df.groupBy(F.spark_partition_id().alias("part")).agg(F.count(F.lit(1)).alias("n"))
    largest, rows = parts.agg(F.max("n"), F.sum("n")).first()
    if not rows or largest <= ROWS_A_TASK:
        return df
    # Places and not values decide, so copies of a row are spread too.  Neighbours, which often share values, stay together.
    place = F.floor(F.monotonically_increasing_id() / max(1, ROWS_A_TASK // 1000))
    return df.withColumn("_place", place).repartition(1 + rows // ROWS_A_TASK, "_place").drop("_place")


def profile_table(df: DataFrame, name: str) -> DataFrame:
    """One row per column of ``df``.

    Each row gives a key per column, and equal keys are counted together before
    and after the shuffle.  Whole rows are told apart by short keys of their
    own.  Rows are dealt out evenly first if a task would otherwise hold the
    keys of more than a bounded number of them.  A column of an empty table has
    a row of zeros.
    """
    padded = "^[ \\t\\r\\n]|[ \\t\\r\\n]\\z"
    texts = {f.name for f in df.schema if isinstance(f.dataType, StringType)}

    def entry(column: int, key: Column, pad: Column) -> Column:
        return F.struct(F.lit(column).alias("at"), key.alias("key"), pad.cast("int").alias("pad"))

    none = F.lit(0)
    entries = []
    for k, field in enumerate(df.schema):
        pad = F.coalesce(F.col(f"`{field.name}`").rlike(padded), F.lit(False)) if field.name in texts else none
        entries.append(entry(k, _key(field.name, field.dataType), pad))
    dealt = _dealt_evenly(df)
    seen = dealt.select(F.inline(F.array(*entries))).groupBy("at", "key").agg(F.count(F.lit(1)).alias("n"), F.sum("pad").alias("pad"))
    columns = seen.groupBy("at").agg(
        F.sum("n").alias("n_rows"),
        F.sum(F.when(F.col("key").isNull(), F.col("n")).otherwise(0)).alias("n_missing"),
        F.count("key").alias("n_distinct"),
        F.sum("pad").alias("n_padded"),
    )
    names = df.sparkSession.createDataFrame(
        [(k, c, c in texts) for k, c in enumerate(df.columns)], "at int, column_name string, is_text boolean"
    )
    counted = F.broadcast(names).join(columns, "at", "left").fillna(0)
    distinct_rows = dealt.select(_row_key(df).alias("key")).distinct().agg(F.count("key")).scalar()
    return counted.select(
        F.lit(name).alias("table_name"), "column_name", "n_rows", (F.col("n_rows") - distinct_rows).alias("n_repeats"), "n_missing", "n_distinct",
        F.when(F.col("is_text"), F.col("n_padded")).alias("n_padded"),
    )


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """The profiles of several tables.

    Each table is profiled by a query of its own, so that plans stay small
    however many tables there are; a row per column comes back.
    """
    rows = [row for name, df in tables.items() for row in profile_table(df, name).collect()]
    return next(iter(tables.values())).sparkSession.createDataFrame(rows, PROFILE_SCHEMA)
