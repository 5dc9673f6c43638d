"""From raw documents to packed training sequences.

Five stages, each over all that the one before has kept: toxic documents go,
then poor ones; one document of each group of near copies stays; documents
that repeat benchmark passages go; the rest is packed into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.decontamination import find_items
from quarry.llm.jaccard_join import similar_groups
from quarry.llm.packing import pack_documents
from quarry.llm.quality import learn_quality, score_quality
from quarry.llm.queries import in_fold
from quarry.llm.toxicity import learn_toxicity, score_toxicity
from quarry.session import fresh_folder
from quarry.sources import read_table


def _with_text(docs: DataFrame) -> DataFrame:
    """Whole documents beside their key and text, so that no added column can replace one of theirs."""
    return docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("_document"), "doc_id", "text")


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject; it learns from the labels of the corpus.

    Null and empty texts have no toxic words and stay.
    """
    model = learn_toxicity(docs, read_table(spark, tables, "labels"), ~in_fold("doc_id", 4, 2))
    return score_toxicity(_with_text(docs), model).where("predicted = 0").select("_document.*")


def drop_poor(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the quality model predicts to be good ones; null and empty texts go."""
    model = learn_quality(docs, read_table(spark, tables, "labels"), ~in_fold("doc_id", 4, 2))
    return score_quality(_with_text(docs), model).where("predicted = 1").select("_document.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The document with the smallest id of each group of near copies.

    Rows that repeat both id and text count as one.  A document without an id
    is known by a hash of its text, above all ids, so it only stays if no
    near copy has one.  Texts without words are copies of nothing.
    """
    place = F.pmod(F.xxhash64(F.coalesce("text", F.lit(""))), F.lit(1 << 61)) + F.lit(1 << 62)
    keyed = _with_text(docs).withColumn("_key", F.coalesce(F.col("doc_id").cast("long"), place))
    groups = similar_groups(keyed, key="_key", width=5, percent=80)
    first = groups.where("_key = component_id").select("_key").distinct()
    return keyed.join(first, "_key", "left_semi").dropDuplicates(["_key", "text"]).select("_document.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without ten words in a row of a benchmark item; null and empty texts stay."""
    found = find_items(_with_text(docs), read_table(spark, tables, "benchmark"), width=10)
    return found.where("n_hit = 0").select("_document.*")


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Places of the remaining documents in sequences of 4096 tokens; null and empty texts are one end token."""
    return pack_documents(docs, capacity=4096)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored and read again for the next stage."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        folder = fresh_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, tables).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
