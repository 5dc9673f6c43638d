"""Bar stream: each ticker's most recent bar."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.operators.merge import current_table
from quarry.session import fresh_folder
from quarry.streaming.sinks import latest_state_merge, run_available
from quarry.streaming.sources import table_stream

LATEST_VALUES = ["date", "close", "volume", "n_days"]


def latest_bar_plan(stream: DataFrame) -> DataFrame:
    """Per symbol: the bar with the greatest date and the number of distinct dates.

    Copies of a bar are dropped first (state per symbol and day, the size of
    the clean bar table), then a per-symbol aggregate keeps the newest bar and
    the day count.  Arrival order does not matter.
    """
    bars = stream.where(F.col("close").isNotNull()).dropDuplicates(["symbol", "date"])
    return bars.groupBy("symbol").agg(
        F.max("date").alias("date"),
        F.max_by("close", "date").alias("close"),
        F.max_by("volume", "date").alias("volume"),
        F.count(F.lit(1)).alias("n_days"),
    )


def start_latest_bar(stream: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Run the latest-bar stream into a keyed table (update mode, merged per micro-batch)."""
    writer = latest_bar_plan(stream).writeStream.outputMode("update").foreachBatch(
        latest_state_merge(sink, ["symbol"], LATEST_VALUES)
    )
    return run_available(writer, checkpoint)


def latest_bar_table(spark: SparkSession, sink: str) -> DataFrame:
    """Each ticker's latest bar as stored in the keyed table."""
    return current_table(spark, sink, ["symbol"], ["_epoch"], LATEST_VALUES, None).select(
        "symbol", "date", "close", "volume", "n_days"
    )


def stock_stream_latest_bar(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Each ticker's most recent bar with a close, kept from the bar stream."""
    work = work or fresh_folder(spark, "stream-latest-bar")
    start_latest_bar(table_stream(spark, tables_dir, "stock_bars"), f"{work}/table", f"{work}/checkpoint")
    return latest_bar_table(spark, f"{work}/table")


STOCK_STREAM_LATEST_BAR_SQL = """
WITH b AS (SELECT DISTINCT symbol, date, close, volume FROM stock_bars WHERE close IS NOT NULL)
SELECT symbol, max(date) AS date, arg_max(close, date) AS close, arg_max(volume, date) AS volume,
       count(*) AS n_days
FROM b GROUP BY symbol
"""
