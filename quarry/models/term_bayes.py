"""Multinomial Naive Bayes for two labels over TF-IDF weights and message length.

The vocabulary is a table with a row per term, so it may be as large as the
messages make it; fitting groups and scoring joins.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import char_length
from quarry.operators.text import term_counts_by, tokenize
from quarry.session import ensure_checkpoint_dir
from quarry.sources import write_table


@dataclass(frozen=True)
class TermModel:
    """``terms``: weight and log likelihoods (negative, positive) per term; ``scalars``: one row for prior and length."""
    terms: DataFrame
    scalars: DataFrame

    def save(self, path: str) -> None:
        write_table(self.terms, f"{path}/terms")
        write_table(self.scalars, f"{path}/scalars")


def load_term_model(spark: SparkSession, path: str) -> TermModel:
    """A model that ``TermModel.save`` wrote."""
    return TermModel(spark.read.parquet(f"{path}/terms"), spark.read.parquet(f"{path}/scalars"))


def _documents(df: DataFrame, text: str, positive: Column) -> DataFrame:
    return tokenize(df.select(positive.alias("positive"), F.col(text).alias("text")), "text")


def fit_term_model(train: DataFrame, text: str, positive: Column, weigh_on: DataFrame | None = None) -> TermModel:
    """Fit with smoothing 1; null text counts as empty.

    Vocabulary and document frequencies come from ``weigh_on`` if given, else
    from the training rows.
    """
    spark = train.sparkSession
    ensure_checkpoint_dir(spark)
    docs = _documents(train, text, positive)
    length = F.coalesce(char_length("text"), F.lit(0))
    sizes = {r["positive"]: r for r in docs.groupBy("positive").agg(F.count(F.lit(1)).alias("n"), F.sum(length).alias("length")).collect()}
    rows, lengths = ([sizes[k][c] if k in sizes else 0 for k in (False, True)] for c in ("n", "length"))

    def occurrences(label: bool) -> Column:
        return F.coalesce(F.sum(F.when(F.col("positive") == F.lit(label), F.col("n_occurrences"))), F.lit(0))

    terms = term_counts_by(docs, "positive", "kept").groupBy("term").agg(
        F.sum("n_documents").alias("documents"), occurrences(False).alias("n0"), occurrences(True).alias("n1")
    )
    n_weighed = sum(rows)
    if weigh_on is not None:
        n_weighed = weigh_on.count()
        weighed = term_counts_by(_documents(weigh_on, text, positive), "positive", "kept")
        weighed = weighed.groupBy("term").agg(F.sum("n_documents").alias("documents"))
        terms = weighed.join(terms.drop("documents"), "term", "left").na.fill(0, ["n0", "n1"])
    weight = F.ln(F.lit(n_weighed + 1) / (F.col("documents") + 1))
    terms = terms.withColumn("weight", weight).checkpoint()
    sums = terms.agg(
        F.count(F.lit(1)).alias("v"),
        *[F.coalesce(F.sum(F.col("weight") * F.col(c)), F.lit(0.0)).alias(c) for c in ("n0", "n1")],
    ).first()
    totals = [sums[f"n{k}"] + lengths[k] + sums["v"] + 1 for k in (0, 1)]
    likelihoods = [F.ln((F.col("weight") * F.col(f"n{k}") + 1) / F.lit(float(totals[k]))).alias(name) for k, name in enumerate(("negative", "positive"))]
    ratio = [F.ln(F.lit((x[1] + 1) / (x[0] + 1))) for x in (rows, lengths)]
    scalars = spark.range(1).select(
        ratio[0].alias("prior_odds"), (ratio[1] - F.ln(F.lit(totals[1] / totals[0]))).alias("character_odds")
    )
    return TermModel(terms.select("term", "weight", *likelihoods), scalars)


def score_terms(df: DataFrame, text: str, model: TermModel, probability: str) -> DataFrame:
    """``df`` with the probability of the positive label; terms outside the vocabulary don't count.

    Each distinct text is scored once, so a message that floods the table costs
    one row in the joins with the vocabulary.
    """
    scalars = model.scalars.first()
    rows = df.withColumn("_digest", F.sha2(F.coalesce(F.col(text), F.lit("")), 256))
    texts = rows.select("_digest", F.col(text).alias("text")).dropDuplicates(["_digest"])
    found = tokenize(texts, "text").select("_digest", F.explode("kept").alias("term")).groupBy("_digest", "term").count()
    gain = F.col("count") * F.col("weight") * (F.col("positive") - F.col("negative"))
    odds = found.join(model.terms, "term").groupBy("_digest").agg(F.sum(gain).alias("_odds"))
    length = F.coalesce(char_length(text), F.lit(0))
    total = F.coalesce("_odds", F.lit(0.0)) + scalars["prior_odds"] + length * scalars["character_odds"]
    return rows.join(odds, "_digest", "left").withColumn(probability, 1 / (1 + F.exp(-total))).drop("_digest", "_odds")
