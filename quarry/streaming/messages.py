"""Message stream: score arriving messages with previously trained spam models."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.models.term_bayes import TermModel, load_term_model, score_terms
from quarry.plans.messages import fit_spam_model, labelled, load_messages
from quarry.session import fresh_folder
from quarry.sources import write_table
from quarry.streaming.sinks import run_available
from quarry.streaming.sources import table_stream


def text_fold(folds: int) -> Column:
    """A number below ``folds`` that is the same for equal texts."""
    return F.pmod(F.xxhash64(F.coalesce("text", F.lit(""))), F.lit(folds))


def score_messages(messages: DataFrame, models: Sequence[TermModel]) -> DataFrame:
    """Predicted label and spam probability per message; model k scores the texts of fold k."""
    parts = [
        score_terms(messages.where(text_fold(len(models)) == k), "text", model, "spam_probability")
        for k, model in enumerate(models)
    ]
    label = F.when(F.col("spam_probability") > 0.5, "spam").otherwise("ham")
    return reduce(DataFrame.unionByName, parts).select("class", "text", label.alias("predicted_label"), "spam_probability")


def start_scoring(stream: DataFrame, models: Sequence[TermModel], sink: str, checkpoint: str) -> StreamingQuery:
    """Store each batch's scored messages in a folder of its own, which a repeated batch replaces."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_table(score_messages(batch, models), f"{sink}/batch={batch_id}")

    return run_available(stream.writeStream.foreachBatch(write), checkpoint)


def sms_stream_scoring(
    spark: SparkSession, tables_dir: str, work: str | None = None, model: str | None = None
) -> DataFrame:
    """Score the message table, read as a stream.

    ``model`` is the folder of a saved spam model.  Without one, two models are
    trained on half of the texts each, and each scores the half it hasn't seen.
    """
    work = work or fresh_folder(spark, "stream-sms")
    paths = [model] if model else [f"{work}/model-{k}" for k in range(2)]
    if not model:
        known = labelled(load_messages(spark, tables_dir))
        for k, path in enumerate(paths):
            fit_spam_model(known.where(text_fold(2) != k)).save(path)
    models = [load_term_model(spark, path) for path in paths]
    start_scoring(table_stream(spark, tables_dir, "sms_messages"), models, f"{work}/table", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/table").drop("batch")
