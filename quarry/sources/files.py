"""Readers for row-oriented text inputs: JSON Lines, header CSV, delimited text."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_json_lines(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read JSON Lines, one object per line.

    With a declared ``schema`` the reader makes no inference pass and a
    missing key reads as null.  Without one, Spark infers types in an extra
    pass: integers become bigint and columns come out sorted by name.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_header_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    infer: bool = True,
) -> DataFrame:
    """Read CSV files with a header row; empty fields read as null.

    Pass ``schema`` to skip the inference scan, which costs a full extra read
    of the input on large data.
    """
    reader = spark.read.option("header", True)
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def read_headerless_delimited(
    spark: SparkSession,
    path: str,
    names: Sequence[str],
    sep: str = "\t",
    quote: str | None = "",
) -> DataFrame:
    """Read headerless delimited text and name the positional columns.

    ``quote=""`` turns quoting off, so a value that starts with a double quote
    keeps it.  Values are not trimmed; empty fields read as null.
    """
    reader = spark.read.option("header", False).option("sep", sep)
    if quote is not None:
        reader = reader.option("quote", quote)
    return reader.csv(path).toDF(*names)


_NON_WORD = re.compile(r"\s+")


def normalise_column_names(df: DataFrame) -> DataFrame:
    """Lower-case column names and replace runs of white space by ``_``.

    Names such as ``Adj Close`` are renamed through the DataFrame API, never by
    pasting them into SQL text, so spaces and brackets are safe.
    """
    mapping = {c: _NON_WORD.sub("_", c.strip()).lower() for c in df.columns}
    return df.withColumnsRenamed(mapping)
