"""Text features as distributed rows: tokens, term counts, TF-IDF.

Term statistics are computed as (document or label, term) rows with
``explode``/``inline`` and grouped aggregation rather than as dense vectors,
so nothing depends on a vocabulary held on the driver and a corpus with
millions of distinct terms partitions like any other grouping.
"""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover, Tokenizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import ensure_checkpoint_dir


#: Occurrences of terms that one task counts and weighs, about.
TERMS_A_TASK = 200_000


def english_stop_words() -> list[str]:
    """Spark's standard English stop-word list (181 words)."""
    return StopWordsRemover.loadDefaultStopWords("english")


def tokenize(df: DataFrame, text_col: str, tokens_col: str = "tokens", kept_col: str = "kept") -> DataFrame:
    """Lower-case whitespace tokens and the same tokens without English stop words.

    Text is split at every single white-space character, so leading or
    repeated white space yields empty tokens while trailing ones are dropped;
    empty text gives one empty token and null text counts as empty.  Stop
    words are removed case-insensitively, keeping order and repeats.  Both
    stages are JVM transformers evaluated inside the scan's stage.
    """
    staged = df.withColumn("_text", F.coalesce(F.col(text_col), F.lit("")))
    tokens = Tokenizer(inputCol="_text", outputCol=tokens_col).transform(staged)
    kept = StopWordsRemover(
        inputCol=tokens_col, outputCol=kept_col, stopWords=english_stop_words(), caseSensitive=False
    ).transform(tokens)
    return kept.drop("_text")


def non_empty(tokens: str | Column) -> Column:
    """Tokens without the empty strings produced by leading or repeated spaces."""
    c = F.col(tokens) if isinstance(tokens, str) else tokens
    return F.filter(c, lambda t: t != F.lit(""))


def term_counts_by(df: DataFrame, key: str, terms: str | Column) -> DataFrame:
    """Per (key, term): total occurrences and number of documents containing it.

    Each document contributes (term, 1, 0) per occurrence and (term, 0, 1)
    per distinct term from one generator, so a single scan and a single
    shuffle of partially aggregated (key, term) counts produce both numbers.
    """
    t = F.col(terms) if isinstance(terms, str) else terms
    marks = F.concat(
        F.transform(t, lambda x: F.struct(x.alias("term"), F.lit(1).alias("o"), F.lit(0).alias("d"))),
        F.transform(F.array_distinct(t), lambda x: F.struct(x.alias("term"), F.lit(0).alias("o"), F.lit(1).alias("d"))),
    )
    return (
        df.select(key, F.inline(marks))
        .groupBy(key, "term")
        .agg(F.sum("o").cast("bigint").alias("n_occurrences"), F.sum("d").cast("bigint").alias("n_documents"))
    )


def tf_idf_rows(texts: DataFrame, text_col: str) -> DataFrame:
    """(text, term, tf, weight) for every distinct text over the whole corpus.

    Every input row is a document; identical texts give identical rows and
    are reported once.  weight = tf * ln((N + 1) / (df + 1)), unnormalised,
    where N is the number of rows and df the rows containing the term.
    Texts are deduplicated first and tokenised; document frequencies are the
    copy counts summed per term.  Texts are then dealt out in parts, each with
    the frequencies of its own vocabulary.  A vocabulary grows far slower than
    its texts, so this moves less than sending every occurrence of a term to
    the term's frequency and back to its text.
    """
    docs = texts.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    distinct = docs.groupBy("text").agg(F.count(F.lit(1)).alias("copies"))
    # The distinct, tokenised texts feed several branches.  A reliable
    # checkpoint in the shared checkpoint folder computes the deduplicating
    # shuffle once and cuts the lineage, so a lost executor does not replay
    # the scan.
    ensure_checkpoint_dir(texts.sparkSession)
    stored = F.spark_partition_id().alias("stored")
    numbered = tokenize(distinct, "text").select(stored, F.monotonically_increasing_id().alias("id"), "text", "copies", "kept")
    tokenised = numbered.checkpoint(eager=True)
    n_docs, n_terms, last = (n or 0 for n in tokenised.agg(F.sum("copies"), F.sum(F.size("kept")), F.max("stored")).first())
    # Texts stored together share a part, or a few if they have many terms.
    split = 1 + n_terms // ((last + 1) * TERMS_A_TASK)
    n_parts = (last + 1) * split
    parted = tokenised.withColumn("part", (F.col("stored") * split + F.col("id") % split).cast("int"))
    vocabularies = parted.select("part", "copies", F.explode(F.array_distinct("kept")).alias("term")).groupBy("part", "term").agg(
        F.sum("copies").alias("copies")
    )
    df = F.sum("copies").over(Window.partitionBy("term")).alias("df")
    frequencies = vocabularies.select("part", "term", df).repartitionById(n_parts, F.col("part"))
    # What follows stays within a part, without another shuffle.  A part's vocabulary is small enough to be hashed.
    dealt = parted.select("part", "id", "text").repartitionById(n_parts, F.col("part"))
    # The outer form reads all texts, as the last join does, so both share one shuffle; texts without terms meet no frequency.
    terms = tokenize(dealt, "text").select("part", "id", F.explode_outer("kept").alias("term"))
    tf = terms.groupBy("part", "id", "term").agg(F.count(F.lit(1)).alias("tf"))
    return tf.join(frequencies.hint("shuffle_hash"), ["part", "term"]).join(dealt, ["part", "id"]).select(
        "text", "term", "tf",
        (F.col("tf") * F.ln((n_docs + 1) / (F.col("df") + 1))).alias("weight"),
    )
