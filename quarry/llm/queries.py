"""Jobs over the corpus tables ``documents``, ``labels``, ``benchmark``, ``embeddings`` and ``pages``.

Each job applies one operator of this package to a whole table and returns one
row per document, piece, vector or page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.decontamination import find_items
from quarry.llm.divergence import source_differences
from quarry.llm.embedding_dedup import near_duplicates
from quarry.llm.html_extraction import extract_pages
from quarry.llm.jaccard_join import similar_groups
from quarry.llm.language_id import language_of, learn_languages
from quarry.llm.lm_scoring import score_texts
from quarry.llm.manifest import lower_ascii, verify_rows
from quarry.llm.packing import pack_documents
from quarry.llm.quality import learn_quality, score_quality
from quarry.llm.token_counts import count_tokens
from quarry.llm.toxicity import learn_toxicity, score_toxicity
from quarry.llm.training_order import write_training_order
from quarry.sources import read_table


def in_fold(key: str, folds: int, fold: int) -> Column:
    """Whether a key falls into a fold by the CRC-32 of its text; a null key never does."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds == fold, F.lit(False))


def language_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Log-probability of every document under a bigram model of six sevenths of them."""
    held_out = in_fold("doc_id", 7, 2)
    scored = score_texts(read_table(spark, tables, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Place of every document in training sequences of 4096 tokens."""
    return pack_documents(read_table(spark, tables, "documents"), capacity=4096)


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document, learned from three quarters of the labels."""
    held_out = in_fold("doc_id", 4, 2)
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    model = learn_quality(docs, read_table(spark, tables, "labels"), ~held_out)
    return score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Group of every document under links of 80 % of their five-word shingles."""
    return similar_groups(read_table(spark, tables, "documents"), width=5, percent=80)


def training_order_shards(spark: SparkSession, tables: str) -> DataFrame:
    """All documents as token ids in shuffled fixed-size slots, and where each slot lies."""
    return write_training_order(read_table(spark, tables, "documents"))


def near_duplicate_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Group of every embedding under links of a cosine of 0.98 within its label."""
    return near_duplicates(read_table(spark, tables, "embeddings"), least=0.98)


def benchmark_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Words of every document that repeat ten words in a row of a benchmark item."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    found = find_items(docs, read_table(spark, tables, "benchmark"), width=10)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "near_items",
    )


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 2048."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return count_tokens(docs, limit=2048).drop("text")


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity score of every document, learned from three quarters of the labels."""
    held_out = in_fold("doc_id", 4, 2)
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    model = learn_toxicity(docs, read_table(spark, tables, "labels"), ~held_out)
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every web page."""
    return extract_pages(read_table(spark, tables, "pages")).select("page_id", "url", "text", "n_chars")


def document_manifest(spark: SparkSession, tables: str) -> DataFrame:
    """Proof of every document in a hash tree by source, with the text of every fifth one tampered with.

    The tampered documents, chosen by a checksum of their id, present their
    text in lower case; unless that changes nothing, they must not verify.
    """
    docs = read_table(spark, tables, "documents").select("doc_id", "source", "lang", "n_chars", "text")
    tampered = F.when(in_fold("doc_id", 5, 0), lower_ascii("text")).otherwise(F.col("text"))
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    return verify_rows(docs, "doc_id", "source", [*fields, F.col("text")], [*fields, tampered])


def source_divergence(spark: SparkSession, tables: str) -> DataFrame:
    """How far the sources of each language lie apart in their words, and the words that set each one off."""
    return source_differences(read_table(spark, tables, "documents"), least_docs=3, top_terms=200)


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document, learned from three quarters of those that name theirs."""
    held_out = in_fold("doc_id", 4, 2)
    docs = read_table(spark, tables, "documents").select("doc_id", "text", "lang")
    model = learn_languages(docs, ~held_out)
    found = docs.select("doc_id", held_out.alias("held_out"), language_of(model)(F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
