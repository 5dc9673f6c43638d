"""Adjusted prices, risk, genres and table profiles against plain loops or SQL."""

import datetime as dt
import math
from collections import defaultdict

import pytest

from quarry.operators.profile import profile_table
from quarry.plans import adjustments, genres, profile
from tests.oracle import assert_rows_close, assert_same, duckdb_rows

BARS = "symbol string, date date, open double, high double, low double, close double, volume long, adj_close double"
ACTIONS = "action_id long, symbol string, ex_date date, kind string, amount double"


def plain_adjustments(bars, actions):
    days = defaultdict(dict)
    for symbol, date, *_, close, _, adjusted in bars:
        days[symbol][date] = (close, adjusted)
    for symbol, prices in days.items():
        factors = []
        for _, _, date, kind, amount in (a for a in actions if a[1] == symbol):
            past = [d for d, (c, _) in prices.items() if d < date and c and c > 0]
            c = prices[max(past)][0] if past else None
            if c and amount and amount > 0 and (kind == "split" or kind == "dividend" and amount < c):
                factors.append((date, 1 / amount if kind == "split" else 1 - amount / c))
        for date, (close, adjusted) in prices.items():
            if close and close > 0 and adjusted != close:
                later = [f for d, f in factors if d > date]
                expected = close * math.prod(later)
                yield symbol, date, close, adjusted, len(later), expected, abs(expected - adjusted) <= 0.015


def test_adjustments_equal_a_plain_loop(spark, sf_small):
    bars, actions = (duckdb_rows(sf_small, f"SELECT * FROM {t}")[1] for t in ("stock_bars", "stock_actions"))
    found = adjustments.stock_bars_adjustments(spark, sf_small)
    expected = list(plain_adjustments(bars, actions))
    assert_rows_close([tuple(r) for r in found.collect()], expected)
    assert {r[-1] for r in expected} == {True, False}


def test_adjustments_of_odd_actions(spark):
    def bar(day, close, adjusted, symbol="AAAA"):
        return symbol, dt.date(2015, 1, day), 1.0, 1.0, 1.0, close, 1, adjusted

    bars = [bar(2, 10.0, 1.0), bar(3, None, 2.0), bar(5, 8.0, 4.0), bar(6, 9.0, 9.0), bar(7, -1.0, 3.0), bar(7, 5.0, 4.0, "BBBB")]
    on = [(5, "dividend", 1.0), (5, "split", 2.0), (6, "dividend", 8.0), (6, "other", 1.0), (1, "split", 3.0), (6, "split", 0.0), (6, "split", None)]
    actions = [(k, "AAAA", dt.date(2015, 1, day), kind, amount) for k, (day, kind, amount) in enumerate(on)]
    table = spark.createDataFrame(bars + bars[:2], BARS), spark.createDataFrame(actions, ACTIONS)
    found = [tuple(r) for r in adjustments.explained_adjustments(*table).collect()]
    assert_rows_close(found, list(plain_adjustments(bars, actions)))
    assert sorted(r[4] for r in found) == [0, 0, 2]
    assert adjustments.explained_adjustments(table[0], table[1].where("false")).count() == 3


def test_risk_report(spark, sf_mid):
    assert_same(adjustments.stock_risk_report(spark, sf_mid), sf_mid, adjustments.STOCK_RISK_REPORT_SQL)


def test_deepest_fall_with_ties(spark):
    def report(*prices):
        rows = [("AAAA", dt.date(2015, 1, 1 + k), 1.0, 1.0, 1.0, 1.0, 1, p) for k, p in enumerate(prices)]
        return tuple(adjustments.risk_report(spark.createDataFrame(rows + rows[:1], BARS)).first())[4:]

    assert report(4.0, 8.0, 8.0, 6.0, 4.0, 8.0, 4.0, 10.0) == (1.5, -0.5, dt.date(2015, 1, 2), dt.date(2015, 1, 5))
    assert report(1.0, float("nan"), -3.0, 2.0) == (1.0, 0.0, None, None)
    assert report(3.0) == (0.0, 0.0, None, None)


def test_genre_report(spark, sf_mid):
    assert_same(genres.movie_genre_report(spark, sf_mid), sf_mid, genres.MOVIE_GENRE_REPORT_SQL)


def test_no_rating_is_lost_between_genres(spark):
    ratings = spark.createDataFrame(
        [(1, 5.0, 1), (1, 4.0, 1), (1, 9.0, 1), (2, 1.0, None), (3, 2.0, 2), (4, 3.0, 2)], "movie_id int, rating double, user_id int"
    )
    movies = [(1, "One", ["a", "a", None, "B"]), (2, None, [None]), (3, "Three", []), (9, "Unseen", ["c"])]
    movies = spark.createDataFrame(movies, "movie_id long, title string, genres array<string>")
    found = {tuple(r) for r in genres.genre_report(ratings, movies).collect()}
    assert found == {("a", 2, 4.5, 1, 1, 1, "One"), ("B", 2, 4.5, 1, 1, 1, "One"), (None, 3, 2.0, 3, 1, 2, None)}


def plain_profile(name, schema, rows):
    def same(value):
        return "NaN" if isinstance(value, float) and math.isnan(value) else tuple(value) if isinstance(value, list) else value

    repeats = len(rows) - len({tuple(map(same, r)) for r in rows})
    for k, part in enumerate(schema.split(", ")):
        column, kind = part.split(" ")
        values = [same(r[k]) for r in rows]
        known = [v for v in values if v is not None and not (kind == "double" and v == "NaN")]
        padded = sum(v[:1] in tuple(" \t\r\n") or v[-1:] in tuple(" \t\r\n") for v in known if v) if kind == "string" else None
        yield name, column, len(rows), repeats, len(rows) - len(known), len(set(known)), padded


def test_profile_of_odd_values(spark):
    schema = "t string, x double, a array<string>, at timestamp_ntz, n long"
    at = dt.datetime(2019, 1, 1, 5, 0, 0, 7)
    rows = [
        (" a", 0.0, ["x", None], at, 1), (" a", -0.0, ["x", None], at, 1), ("a\n", float("nan"), [], at.replace(microsecond=8), 2),
        ("A", None, None, None, None), ("A", float("nan"), None, None, None), ("A", None, None, None, None), (None, 1e300, ["x,"], at, 2**60),
        ("", 0.1, ["x", ""], at, 2**60 + 1), ("NaN", 0.1, ["null"], at, 0), ("y" * 90, 1.0, ["z" * 99], at, 0), ("y" * 91, 1.0, ["z" * 98], at, 0),
    ]
    found = profile_table(spark.createDataFrame(rows, schema), "odd")
    assert sorted(map(tuple, found.collect())) == sorted(plain_profile("odd", schema, rows))
    empty = profile_table(spark.createDataFrame([], schema), "odd")
    assert sorted(map(tuple, empty.collect())) == sorted(plain_profile("odd", schema, []))


@pytest.mark.parametrize("table", ["people", "movies", "stock_bars"])
def test_profile_of_a_stored_table(spark, sf_small, table):
    df = profile.raw_table_profile(spark, sf_small).where(f"table_name = '{table}'")
    columns, rows = duckdb_rows(sf_small, f"SELECT * FROM {table}")
    kinds = dict(spark.read.parquet(f"{sf_small}/{table}.parquet").dtypes)
    schema = ", ".join(f"{c} {kinds[c]}" for c in columns)
    assert sorted(map(tuple, df.collect())) == sorted(plain_profile(table, schema, rows))
