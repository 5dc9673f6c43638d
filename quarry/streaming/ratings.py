"""Rating streams: per-movie statistics, daily activity, deduplication, current rating.

Each job has three parts: a function that turns a rating stream into the
streaming plan, a ``start_*`` function that runs it against a sink and a
checkpoint folder, and a ``*_table`` reader for the result.  The
``(spark, tables_dir)`` functions run the whole table through the stream
and return the result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.operators.merge import current_table
from quarry.plans.ratings import (
    CURRENT_KEYS,
    CURRENT_ORDER,
    RATING_COLUMNS,
    current_rank,
    current_ratings,
    valid_events,
    valid_rating,
)
from quarry.session import fresh_folder
from quarry.sources import write_table
from quarry.streaming.arrivals import in_months, store_arrivals, store_unseen
from quarry.streaming.sinks import keyed_merge, latest_state_merge, run_available
from quarry.streaming.sources import table_stream

# --- per-movie statistics ---------------------------------------------------


def movie_stats_plan(stream: DataFrame) -> DataFrame:
    """Running valid/invalid counts and valid-rating sum per movie (state per movie)."""
    ok = valid_rating()
    return stream.groupBy("movie_id").agg(
        F.count_if(ok).alias("n_ratings"),
        F.count_if(~ok).alias("n_invalid"),
        F.sum(F.when(ok, F.col("rating"))).alias("sum_valid"),
    )


def start_movie_stats(stream: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Run the per-movie statistics stream into a keyed table (update mode)."""
    writer = movie_stats_plan(stream).writeStream.outputMode("update").foreachBatch(
        latest_state_merge(sink, ["movie_id"], ["n_ratings", "n_invalid", "sum_valid"])
    )
    return run_available(writer, checkpoint)


def movie_stats_table(spark: SparkSession, sink: str) -> DataFrame:
    """Per-movie counts and mean rating as stored in the keyed table."""
    t = current_table(spark, sink, ["movie_id"], ["_epoch"], ["n_ratings", "n_invalid", "sum_valid"], None)
    return t.select(
        "movie_id", "n_ratings", "n_invalid",
        F.try_divide(F.col("sum_valid"), F.col("n_ratings")).alias("mean_rating"),
    )


def ratings_stream_movie_stats(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Per-movie valid and invalid counts and mean rating, maintained from the rating stream."""
    work = work or fresh_folder(spark, "stream-movie-stats")
    start_movie_stats(table_stream(spark, tables_dir, "movie_ratings"), f"{work}/table", f"{work}/checkpoint")
    return movie_stats_table(spark, f"{work}/table")


# --- daily activity -----------------------------------------------------------

#: A day is finished once a row dated more than this many days after it has arrived.
DAYS_OPEN = 30

DAY_COLUMNS = ["day", "n_rows", "n_users", "mean_rating"]


def _day_totals(per_user: DataFrame) -> DataFrame:
    """Per-day rows, distinct users and mean valid rating from stored totals per day and user."""
    added = per_user.groupBy("day", "user_id").agg(*[F.sum(c).alias(c) for c in ("n_rows", "n_valid", "sum_valid")])
    return added.groupBy("day").agg(
        F.sum("n_rows").cast("bigint").alias("n_rows"),
        F.count("user_id").alias("n_users"),
        F.try_divide(F.sum("sum_valid"), F.sum("n_valid")).alias("mean_rating"),
    )


def _since(first: dt.date | None) -> Column:
    """Condition on stored totals: from a day on, reading only its month and later ones; all if there is none."""
    if first is None:
        return F.lit(True)
    return (F.col("month") >= first.year * 100 + first.month) & (F.col("day") >= F.lit(first))


def _finished_before(spark: SparkSession, sink: str, batch_id: int) -> dt.date | None:
    """The day before which all days are finished after a batch; batches are numbered without gaps."""
    if batch_id < 0:
        return None
    return spark.read.parquet(f"{sink}/progress/batch_id={batch_id}").first()["finished_before"]


def start_daily_activity(stream: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Keep daily totals of a rating stream and a log of finished days.

    Each micro-batch appends its totals per day and user to ``totals``, however
    late its rows are.  The newest day seen decides which days are finished.
    A day that a batch finishes is appended to ``finished`` once; if a later
    batch brings rows for it, the day is appended again, as a correction, with
    its new totals.  A repeated batch replaces what its first attempt wrote.
    """
    ok = valid_rating()

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        totals = batch.groupBy(F.to_date("rated_at").alias("day"), "user_id").agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(ok).alias("n_valid"),
            F.sum(F.when(ok, F.col("rating"))).alias("sum_valid"),
        )
        store_arrivals(totals, batch_id, f"{sink}/totals", "day")

        stored = spark.read.parquet(f"{sink}/totals").where(F.col("batch_id") <= batch_id)
        own = stored.where(F.col("batch_id") == batch_id).select("day", "month").distinct()
        before = _finished_before(spark, sink, batch_id - 1)
        newest = own.agg(F.max("day")).first()[0]
        after = max((d for d in (before, newest and newest - dt.timedelta(days=DAYS_OPEN)) if d), default=None)
        progress = spark.createDataFrame([(after,)], "finished_before date")
        write_table(progress, f"{sink}/progress/batch_id={batch_id}")

        # Days that this batch finishes, and finished days for which it has brought rows.
        closing = (F.col("day") < F.lit(after)) & _since(before)
        corrected = own.where(F.col("day") < F.lit(before))
        late = stored.where(in_months(corrected)).join(corrected.select("day"), "day", "left_semi")
        log = _day_totals(stored.where(closing)).withColumn("correction", F.lit(False))
        log = log.unionByName(_day_totals(late).withColumn("correction", F.lit(True)))
        write_table(log, f"{sink}/finished/batch_id={batch_id}")

    return run_available(stream.writeStream.foreachBatch(write), checkpoint)


def finished_days(spark: SparkSession, sink: str) -> DataFrame:
    """The log: every finished day when it was finished and whenever it was corrected since, by ``batch_id``."""
    return spark.read.parquet(f"{sink}/finished").select(*DAY_COLUMNS, "correction", "batch_id")


def daily_activity_table(spark: SparkSession, sink: str) -> DataFrame:
    """All days so far: finished ones by their latest entry in the log, open ones from the stored totals."""
    latest = F.max_by(F.struct(*DAY_COLUMNS), "batch_id").alias("d")
    finished = finished_days(spark, sink).groupBy("day").agg(latest).select("d.*")
    border = spark.read.parquet(f"{sink}/progress").agg(F.max("finished_before")).first()[0]
    totals = spark.read.parquet(f"{sink}/totals").where(_since(border) | F.col("day").isNull())
    return finished.unionByName(_day_totals(totals))


def ratings_stream_daily_activity(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Ratings, active users and mean valid rating per calendar day, from the stream."""
    work = work or fresh_folder(spark, "stream-daily")
    start_daily_activity(table_stream(spark, tables_dir, "movie_ratings"), f"{work}/table", f"{work}/checkpoint")
    return daily_activity_table(spark, f"{work}/table")


# --- deduplication ------------------------------------------------------------


def start_dedup(stream: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Append each distinct event once, however late its copies arrive."""

    def write(batch: DataFrame, batch_id: int) -> None:
        store_unseen(batch.select(*RATING_COLUMNS), batch_id, sink, "rated_at")

    return run_available(stream.writeStream.foreachBatch(write), checkpoint)


def distinct_events(spark: SparkSession, sink: str) -> DataFrame:
    """The stored events without the batches that brought them."""
    return spark.read.parquet(sink).select(*RATING_COLUMNS)


def ratings_stream_dedup(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Each distinct rating event once, from the rating stream."""
    work = work or fresh_folder(spark, "stream-dedup")
    start_dedup(table_stream(spark, tables_dir, "movie_ratings"), f"{work}/table", f"{work}/checkpoint")
    return distinct_events(spark, f"{work}/table")


# --- current rating -------------------------------------------------------------


def start_current(stream: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Merge every micro-batch of valid events into the current-rating table."""
    writer = valid_events(stream).writeStream.foreachBatch(
        keyed_merge(sink, CURRENT_KEYS, CURRENT_ORDER, ["rating"], "n_events", current_rank())
    )
    return run_available(writer, checkpoint)


def ratings_stream_current(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Current rating per (user, movie), upserted from the rating stream."""
    work = work or fresh_folder(spark, "stream-current")
    start_current(table_stream(spark, tables_dir, "movie_ratings"), f"{work}/table", f"{work}/checkpoint")
    return current_ratings(spark, f"{work}/table", with_counts=False)


# SQL statements of the final results over the whole table, as the batch answer.
_VALID = "rating BETWEEN 1 AND 5 AND rating * 2 = floor(rating * 2)"

RATINGS_STREAM_MOVIE_STATS_SQL = f"""
SELECT movie_id,
       count(*) FILTER (WHERE {_VALID}) AS n_ratings,
       count(*) FILTER (WHERE NOT ({_VALID}) OR rating IS NULL) AS n_invalid,
       avg(rating) FILTER (WHERE {_VALID}) AS mean_rating
FROM movie_ratings GROUP BY movie_id
"""

RATINGS_STREAM_DAILY_ACTIVITY_SQL = f"""
SELECT CAST(rated_at AS DATE) AS day, count(*) AS n_rows, count(DISTINCT user_id) AS n_users,
       avg(rating) FILTER (WHERE {_VALID}) AS mean_rating
FROM movie_ratings GROUP BY CAST(rated_at AS DATE)
"""

RATINGS_STREAM_DEDUP_SQL = "SELECT DISTINCT movie_id, rating, user_id, rated_at FROM movie_ratings"

RATINGS_STREAM_CURRENT_SQL = f"""
SELECT user_id, movie_id, arg_max(rating, (rated_at, rating)) AS rating, max(rated_at) AS rated_at
FROM movie_ratings WHERE user_id IS NOT NULL AND {_VALID} GROUP BY user_id, movie_id
"""
