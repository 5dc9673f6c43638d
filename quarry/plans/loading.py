"""Load jobs: read row-oriented text files into typed Parquet tables.

Each job reads files the caller points at, applies the reader settings the
format needs, and stores the rows as a table under ``out``; the stored table
is returned as read back.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources import (
    normalise_column_names,
    read_header_csv,
    read_headerless_delimited,
    read_json_lines,
    write_table,
)

PEOPLE_SCHEMA = "age int, name string"


@dataclass
class JsonLoad:
    """The stored table, an inferred-schema read of the same files, and the rows in which they differ."""
    table: DataFrame
    inferred: DataFrame
    differences: DataFrame


def load_people_records(spark: SparkSession, json_path: str, out: str) -> JsonLoad:
    """Read person JSON Lines with the declared schema and store them.

    The declared schema avoids an inference pass; the inferred read of the
    same files (age as bigint, columns in name order) is compared with it.
    Rows that only one read has are stored in ``<out>-differences``, with the
    ``read`` that has them: values that the declared types can't hold.
    """
    declared = read_json_lines(spark, json_path, PEOPLE_SCHEMA)
    write_table(declared, out)
    table, inferred = spark.read.parquet(out), read_json_lines(spark, json_path)
    # Files without any value of a column infer no such column.
    lacking = {c: F.lit(None) for c in table.columns if c not in inferred.columns}
    reads = {"declared": table, "inferred": inferred.withColumns(lacking) if lacking else inferred}
    texts = {name: df.select(*[F.col(c).cast("string") for c in table.columns]) for name, df in reads.items()}
    only = [texts[a].exceptAll(texts[b]).withColumn("read", F.lit(a)) for a, b in (("declared", "inferred"), ("inferred", "declared"))]
    write_table(only[0].unionByName(only[1]), f"{out}-differences")
    return JsonLoad(table=table, inferred=inferred, differences=spark.read.parquet(f"{out}-differences"))


BAR_SCHEMA_OUT = [
    ("symbol", "string"), ("date", "date"), ("open", "double"), ("high", "double"), ("low", "double"),
    ("close", "double"), ("volume", "bigint"), ("adj_close", "double"),
]


def load_bar_csv(spark: SparkSession, csv_path: str, out: str, schema: str | None = None) -> DataFrame:
    """Read header CSV daily bars (inferred types unless ``schema``), normalise names, store.

    Column names are lower-cased with spaces turned into underscores
    (``Adj Close`` becomes ``adj_close``).  An inferred date may come back as
    a date or a midnight timestamp; both are stored as a date.
    """
    raw = normalise_column_names(read_header_csv(spark, csv_path, schema=schema, infer=schema is None))
    typed = raw.select(*[F.col(name).cast(kind).alias(name) for name, kind in BAR_SCHEMA_OUT])
    write_table(typed, out)
    return spark.read.parquet(out)


def load_labelled_messages(spark: SparkSession, tsv_path: str, out: str) -> DataFrame:
    """Read headerless tab-separated (class, text) lines with quoting off, and store them."""
    df = read_headerless_delimited(spark, tsv_path, ["class", "text"], sep="\t", quote="")
    write_table(df, out)
    return spark.read.parquet(out)
