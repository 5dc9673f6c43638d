"""Bulk mail in a message stream: bursts of texts that differ only in numbers, case or spacing.

Each micro-batch is reduced to cells of one template and one clock hour.  All
messages of a cell lie less than an hour apart, so they belong to one burst
whatever arrives later; a late message only adds to its cell.  Bursts are
chains of cells, joined on reading, so a late message can extend a burst or
join two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.functions import wall_clock_micros
from quarry.session import fresh_folder
from quarry.streaming.arrivals import store_arrivals, store_unseen
from quarry.streaming.sinks import run_available
from quarry.streaming.sources import table_stream

_HOUR = 3_600_000_000


def message_template(text: str | Column) -> Column:
    """Text in lower case, with ``#`` for each number and one space for each run of white space."""
    marked = F.regexp_replace(F.lower(text), "[0-9]+", "#")
    return F.trim(F.regexp_replace(marked, "[ \t\r\n]+", " "))


def start_bulk_bursts(stream: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Keep the cells of a stream of ``message_id``, ``arrived_at`` and ``text``; copies of a message count once."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("message_id", "arrived_at", message_template("text").alias("template"))
        store_unseen(rows.where("template <> ''"), batch_id, f"{sink}/messages", "arrived_at")
        fresh = batch.sparkSession.read.parquet(f"{sink}/messages").where(F.col("batch_id") == batch_id)
        hour = F.floor(wall_clock_micros("arrived_at") / _HOUR).alias("hour")
        cells = fresh.groupBy("template", hour).agg(
            F.min(F.struct("arrived_at", "message_id")).alias("first"),
            F.max("arrived_at").alias("last_at"),
            F.count(F.lit(1)).alias("n_messages"),
        )
        cells = cells.select("template", "hour", "first.*", "last_at", "n_messages")
        store_arrivals(cells, batch_id, f"{sink}/cells", "arrived_at")

    return run_available(stream.writeStream.foreachBatch(write), checkpoint)


def bursts_table(spark: SparkSession, sink: str, gap_minutes: int = 60, least: int = 2) -> DataFrame:
    """Bursts of at least ``least`` messages in which each follows the last within ``gap_minutes``.

    The gap can't be shorter than the hour of a cell.  A template has one row
    per hour of the stream here, however many messages it has.
    """
    if gap_minutes < 60:
        raise ValueError("messages are stored by the hour; gap_minutes must be 60 or more")
    cells = spark.read.parquet(f"{sink}/cells").groupBy("template", "hour").agg(
        F.min(F.struct("arrived_at", "message_id")).alias("first"),
        F.max("last_at").alias("last_at"),
        F.sum("n_messages").alias("n_messages"),
    )
    order = Window.partitionBy("template").orderBy("hour")
    pause = wall_clock_micros("first.arrived_at") - wall_clock_micros(F.lag("last_at").over(order))
    starts = F.when(pause <= gap_minutes * 60_000_000, 0).otherwise(1)
    chained = cells.withColumn("_starts", starts).withColumn("_burst", F.sum("_starts").over(order))
    bursts = chained.groupBy("template", "_burst").agg(
        F.min("first").alias("first"),
        F.max("last_at").alias("last_at"),
        F.sum("n_messages").cast("bigint").alias("n_messages"),
    )
    return bursts.where(F.col("n_messages") >= least).select(
        "template",
        F.col("first.arrived_at").alias("first_at"),
        "last_at",
        "n_messages",
        F.col("first.message_id").alias("first_message_id"),
    )


def sms_bulk_bursts(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Bursts of bulk mail in the inbox, read as a stream."""
    work = work or fresh_folder(spark, "stream-bursts")
    start_bulk_bursts(table_stream(spark, tables_dir, "sms_inbox"), f"{work}/table", f"{work}/checkpoint")
    return bursts_table(spark, f"{work}/table")


SMS_BULK_BURSTS_SQL = r"""
WITH m AS (
    SELECT DISTINCT message_id, arrived_at,
           trim(regexp_replace(regexp_replace(lower(text), '[0-9]+', '#', 'g'), '[ \t\r\n]+', ' ', 'g'), ' ') AS template
    FROM sms_inbox
), marked AS (
    SELECT *, CASE WHEN arrived_at - lag(arrived_at) OVER w <= INTERVAL 60 MINUTE THEN 0 ELSE 1 END AS starts
    FROM m WHERE template <> '' WINDOW w AS (PARTITION BY template ORDER BY arrived_at, message_id)
), chained AS (
    SELECT *, sum(starts) OVER (PARTITION BY template ORDER BY arrived_at, message_id) AS burst FROM marked
)
SELECT template, min(arrived_at) AS first_at, max(arrived_at) AS last_at, count(*) AS n_messages,
       arg_min(message_id, (arrived_at, message_id)) AS first_message_id
FROM chained GROUP BY template, burst HAVING count(*) >= 2
"""
