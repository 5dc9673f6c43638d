"""Stored rows of a stream, foldered by calendar month and micro-batch.

A late row, or a late copy of one, is compared with the months that its own
batch touches only, however long the stream has run.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.sources import write_table


def month_number(time: str | Column) -> Column:
    """Calendar month as a number such as 201907."""
    return F.year(time) * 100 + F.month(time)


def in_months(rows: DataFrame) -> Column:
    """Condition on a stored table: the months that ``rows`` touch (a short list, whatever their number)."""
    months = [r["month"] for r in rows.select("month").distinct().collect()]
    known = F.col("month").isin([m for m in months if m is not None])
    return known | F.col("month").isNull() if None in months else known


def store_arrivals(batch: DataFrame, batch_id: int, store: str, time: str) -> None:
    """Store the rows of a micro-batch by the month of ``time``; a repeated batch replaces its own rows."""
    rows = batch.withColumn("month", month_number(time)).withColumn("batch_id", F.lit(batch_id))
    write_table(rows, store, partition_by=["month", "batch_id"])


def store_unseen(batch: DataFrame, batch_id: int, store: str, time: str) -> None:
    """Store each distinct row of a micro-batch that no other batch has stored yet.

    Rows are compared in all columns, nulls as equal.
    """
    fresh = batch.distinct().withColumn("month", month_number(time))
    try:
        stored = batch.sparkSession.read.parquet(store)
    except AnalysisException:  # nothing is stored yet
        stored = None
    if stored is not None:
        stored = stored.where(in_months(fresh) & (F.col("batch_id") != batch_id))
        same = [fresh[c].eqNullSafe(stored[c]) for c in batch.columns]
        fresh = fresh.join(stored, functools.reduce(Column.__and__, same), "left_anti")
    write_table(fresh.withColumn("batch_id", F.lit(batch_id)), store, partition_by=["month", "batch_id"])
