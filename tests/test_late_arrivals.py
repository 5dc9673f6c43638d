"""Finished days and message bursts of a stream whose rows arrive late, between stops."""

import datetime as dt

from pyspark.sql import functions as F

from quarry.streaming import bursts
from quarry.streaming import ratings as rstream
from quarry.streaming.sources import folder_stream
from tests.oracle import assert_same

RATINGS = "movie_id int, rating double, user_id int, rated_at timestamp_ntz"


def rating(day, user, value=4.0):
    return (1, value, user, dt.datetime(2017, 1, 1, 23, 59) + dt.timedelta(days=day))


def day(number):
    return dt.date(2017, 1, 1) + dt.timedelta(days=number)


def test_finished_day_is_logged_once_and_corrected_after_a_restart(spark, tmp_path):
    inbox, sink, progress = (str(tmp_path / n) for n in ("inbox", "sink", "progress"))
    schema = spark.createDataFrame([], RATINGS).schema

    def arrive(*rows):
        spark.createDataFrame(rows, RATINGS).coalesce(1).write.mode("append").parquet(inbox)
        rstream.start_daily_activity(folder_stream(spark, inbox, schema), sink, progress)
        return [tuple(r) for r in rstream.finished_days(spark, sink).orderBy("batch_id", "day").collect()]

    assert arrive(rating(0, 1), rating(0, 1, 2.0), rating(2, 5)) == []
    # 30 days after the first day it is still open, 31 days after it isn't.
    assert arrive(rating(30, 2)) == []
    done = [(day(0), 2, 1, 3.0, False, 2)]
    assert arrive(rating(31, 2)) == done
    assert arrive(rating(31, 3)) == done
    corrected = [*done, (day(0), 3, 2, 3.0, True, 4)]
    assert arrive(rating(0, 9, None), rating(2, 6)) == corrected
    # A day that is late and finished from the start is a correction of nothing.
    assert arrive(rating(-400, 3), rating(33, 1)) == [*corrected, (day(-400), 1, 1, 4.0, True, 5), (day(2), 2, 2, 4.0, False, 5)]
    table = {r.day: (r.n_rows, r.n_users, r.mean_rating) for r in rstream.daily_activity_table(spark, sink).collect()}
    assert table == {
        day(-400): (1, 1, 4.0), day(0): (3, 2, 3.0), day(2): (2, 2, 4.0),
        day(30): (1, 1, 4.0), day(31): (2, 2, 4.0), day(33): (1, 1, 4.0),
    }


def test_bursts_equal_a_batch_query(spark, sf_mid):
    assert_same(bursts.sms_bulk_bursts(spark, sf_mid), sf_mid, bursts.SMS_BULK_BURSTS_SQL)


def test_bursts_do_not_depend_on_arrival(spark, sf_small, tmp_path):
    """Messages in no order of time, copies apart from each other, with stops in between."""
    source = spark.read.parquet(f"{sf_small}/sms_inbox.parquet")
    inbox, sink, progress = (str(tmp_path / n) for n in ("inbox", "sink", "progress"))
    for k in range(3):
        source.where(F.pmod(F.hash("message_id", F.lit("made up")), F.lit(3)) == k).unionByName(source.limit(20 * k)).repartition(
            2, F.rand(k)
        ).write.mode("append").parquet(inbox)
        bursts.start_bulk_bursts(folder_stream(spark, inbox, source.schema, files_per_trigger=1), sink, progress)
    assert_same(bursts.bursts_table(spark, sink), sf_small, bursts.SMS_BULK_BURSTS_SQL)


def test_late_message_joins_two_bursts(spark, tmp_path):
    """Made-up offers that differ only in numbers, case and spaces."""
    schema = "message_id long, arrived_at timestamp_ntz, text string"
    inbox, sink, progress = (str(tmp_path / n) for n in ("inbox", "sink", "progress"))

    def at(minute):
        return dt.datetime(2019, 1, 31, 23, 0) + dt.timedelta(minutes=minute)

    def arrive(*rows):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(inbox)
        bursts.start_bulk_bursts(folder_stream(spark, inbox, spark.createDataFrame([], schema).schema), sink, progress)
        return sorted(tuple(r)[1:] for r in bursts.bursts_table(spark, sink).collect())

    first = (9, at(0), "Win 100 now"), (8, at(0), "WIN 7  now "), (3, at(100), "win 1\tnow"), (4, at(101), "win 1 now"), (5, at(5), None)
    assert arrive(*first) == [(at(0), at(0), 2, 8), (at(100), at(101), 2, 3)]
    assert arrive((3, at(100), "win 1\tnow"), (6, at(61), "win 2 now"), (7, at(9), "  ")) == [(at(0), at(0), 2, 8), (at(61), at(101), 3, 6)]
    assert arrive((2, at(60), "win 3 now")) == [(at(0), at(101), 6, 8)]
