"""Operators on small made-up tables with nulls, NaN, repeats and odd names."""

import math

import pytest
from pyspark.sql import functions as F

from quarry.functions import  hash_bucket
from quarry.models.metrics import regression_metrics, weighted_f1
from quarry.operators.grouping import aggregate_by_spec
from quarry.operators.missing import (
    drop_below_threshold,
    drop_empty,
    drop_incomplete,
    fill_constant,
    impute_mean,
)
from quarry.operators.ordering import with_global_position
from quarry.operators.summary import describe_table, formatted_summary
from quarry.sources import normalise_column_names

NAN = float("nan")


@pytest.fixture()
def gaps(spark):
    rows = [("e1", "Ann", 10.0), ("e2", None, 20.0), ("e3", "Bo", None), ("e4", None, None), ("e5", "Cy", NAN)]
    return spark.createDataFrame(rows, "id string, name string, sales double")


def test_drop_rules_count_nan_as_missing(gaps):
    assert drop_incomplete(gaps).count() == 1
    assert drop_below_threshold(gaps, 2).count() == 4
    assert drop_empty(gaps.select("name", "sales")).count() == 4
    assert drop_incomplete(gaps, ["sales"]).count() == 2


def test_fills_touch_only_matching_types(gaps):
    s = {r.id: (r.name, r.sales) for r in fill_constant(gaps, "Fill Values").collect()}
    assert s["e2"][0] == "Fill Values" and s["e3"][1] is None
    n = {r.id: (r.name, r.sales) for r in fill_constant(gaps, 0).collect()}
    assert n["e3"] == ("Bo", 0.0) and n["e2"][0] is None


def test_impute_mean_skips_nan_and_flags(gaps):
    got = {r.id: (r.sales, r.sales_imputed) for r in impute_mean(gaps, ["sales"], "_imputed").collect()}
    assert got["e1"] == (10.0, False)
    for k in ("e3", "e4", "e5"):
        assert got[k] == (15.0, True)


def test_impute_mean_all_null_stays_null(spark):
    df = spark.createDataFrame([(1, None), (2, None)], "id int, age double")
    assert [r.age for r in impute_mean(df, ["age"]).collect()] == [None, None]


def test_describe_table_types(spark):
    df = spark.createDataFrame([(1, "b", 2.5), (3, "B", None), (None, "a", 0.5)], "n int, s string, x double")
    rows = {r.column: r for r in describe_table(df).collect()}
    assert rows["n"].n == 2 and rows["n"].mean == 2.0 and rows["n"].min_value == "1" and rows["n"].max_value == "3"
    assert math.isclose(rows["n"].stddev, math.sqrt(2))
    assert rows["s"].mean is None and rows["s"].min_value == "B" and rows["s"].max_value == "b"
    assert rows["x"].min_value == "0.5"
    single = describe_table(spark.createDataFrame([(1.0,)], "v double")).first()
    assert single.stddev is None


def test_formatted_summary(spark):
    df = spark.createDataFrame([("A", 1234.125, 10), ("A", 2.0, 21)], "k string, p double, v bigint")
    rows = {r.statistic: r for r in formatted_summary(df, ["p"], ["v"], keys=["k"]).collect()}
    assert rows["max"].p == "1,234.12" and rows["count"].p == "2.00" and rows["mean"].v == 15


def test_hash_bucket_is_partition_independent(spark):
    df = spark.range(2000).withColumnRenamed("id", "k")
    a = {r.k: r.b for r in df.repartition(1).select("k", hash_bucket(7, "k").alias("b")).collect()}
    b = {r.k: r.b for r in df.repartition(13).select("k", hash_bucket(7, "k").alias("b")).collect()}
    assert a == b and min(a.values()) >= 0 and max(a.values()) <= 99
    import hashlib

    assert a[5] == int(hashlib.md5(b"7:5").hexdigest()[:8], 16) % 100


def test_global_position_is_dense_and_ordered(spark):
    rows = [(float(i % 17) if i % 5 else None, f"c{i % 3}") for i in range(500)]
    df = spark.createDataFrame(rows, "x double, c string").repartition(7)
    got = with_global_position(df, [F.col("x").asc_nulls_first(), F.col("c")]).collect()
    assert sorted(r.position for r in got) == list(range(1, 501))
    ordered = [(r.x, r.c) for r in sorted(got, key=lambda r: r.position)]
    key = [((0 if x is None else 1), x or 0.0, c) for x, c in ordered]
    assert key == sorted(key)


def test_aggregate_by_spec(spark):
    df = spark.createDataFrame([("A", 1.0), ("A", 3.0), ("B", None)], "k string, v double")
    got = {r.k: (r.max_v, r.avg_v) for r in aggregate_by_spec(df, {"v": "max"}, ["k"]).join(
        aggregate_by_spec(df, {"v": "avg"}, ["k"]), "k").collect()}
    assert got == {"A": (3.0, 2.0), "B": (None, None)}
    with pytest.raises(ValueError):
        aggregate_by_spec(df, {"v": "median"})


def test_normalise_column_names(spark):
    df = spark.createDataFrame([(1, 2)], "`Adj Close` int, `Bytes  Transferred` int")
    assert normalise_column_names(df).columns == ["adj_close", "bytes_transferred"]


def test_regression_metrics_constant_label(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 0.0)], "y double, p double")
    r = regression_metrics(df, "y", "p").first()
    assert r.n == 2 and r.mse == 1.0 and r.mae == 1.0 and r.r2 is None


def test_weighted_f1_with_absent_class(spark):
    df = spark.createDataFrame([("a", "a"), ("a", "b"), ("b", "b"), ("c", "b")], "y string, p string")
    r = weighted_f1(df, "y", "p").first()
    f1_a, f1_b, f1_c = 2 * 1 / (2 + 1), 2 * 1 / (1 + 3), 0.0
    assert math.isclose(r.weighted_f1, (2 * f1_a + f1_b + f1_c) / 4)
    assert math.isclose(r.accuracy, 0.5) and r.n_rows == 4


def test_all_null_and_spaced_columns(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 3.0)], "`Bytes Transferred` double, `Adj Close` double")
    d = {r.column: r for r in describe_table(df).collect()}
    assert d["Bytes Transferred"].n == 0 and d["Bytes Transferred"].mean is None
    assert d["Adj Close"].mean == 2.0
    filled = impute_mean(df, ["Bytes Transferred", "Adj Close"]).collect()
    assert [r["Bytes Transferred"] for r in filled] == [None, None]
    got = aggregate_by_spec(df, {"Adj Close": "sum"}).first()
    assert got["sum_Adj Close"] == 4.0
    summary = {r.statistic: r for r in formatted_summary(df, ["Adj Close"], ["Bytes Transferred"]).collect()}
    assert summary["max"]["Adj Close"] == "3.00" and summary["max"]["Bytes Transferred"] is None
