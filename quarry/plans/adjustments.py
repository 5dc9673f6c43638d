"""Jobs over adjusted closing prices: what explains them, and what they say about risk.

Input tables ``stock_bars`` and ``stock_actions`` (dividends and splits).  All
windows run within one ticker, whose rows are its trading days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.plans.stocks import load_bars, one_bar_per_day
from quarry.sources import read_table


def _number(col: str) -> Column:
    """A double column with NaN as null."""
    return F.when(~F.isnan(col), F.col(col))


def action_factors(bars: DataFrame, actions: DataFrame) -> DataFrame:
    """The factor by which each dividend or split lowers the adjusted closes before it.

    A dividend counts against the latest close before its date.  Actions
    without such a close, and those with an impossible amount, are left out.
    """
    closes = bars.where("close > 0").select("symbol", "date", "close", F.lit(1).alias("is_bar"))
    dated = actions.select("symbol", F.col("ex_date").alias("date"), F.lit(0).alias("is_bar"), "kind", _number("amount").alias("amount"))
    # On its own day an action sorts before the bar, so it only sees earlier ones.
    before = Window.partitionBy("symbol").orderBy("date", "is_bar")
    joined = closes.unionByName(dated, allowMissingColumns=True).withColumn("c", F.last("close", ignorenulls=True).over(before))
    factor = F.when((F.col("kind") == "dividend") & (F.col("amount") < F.col("c")), 1 - F.col("amount") / F.col("c"))
    factor = factor.when(F.col("kind") == "split", 1 / F.col("amount"))
    priced = joined.where("is_bar = 0 AND c > 0 AND amount > 0")
    return priced.select("symbol", "date", factor.alias("factor")).where("factor IS NOT NULL")


def explained_adjustments(bars: DataFrame, actions: DataFrame, tolerance: float = 0.015) -> DataFrame:
    """Bars whose adjusted close departs from the close, with what later actions would make of it."""
    prices = one_bar_per_day(bars).select("symbol", "date", _number("close").alias("close"), _number("adj_close").alias("adj_close"))
    factors = action_factors(prices, actions).withColumn("is_bar", F.lit(0))
    # Backwards in time; a bar comes before the actions of its day, which don't affect it.
    later = Window.partitionBy("symbol").orderBy(F.desc("date"), F.desc("is_bar")).rowsBetween(Window.unboundedPreceding, 0)
    both = prices.withColumn("is_bar", F.lit(1)).unionByName(factors, allowMissingColumns=True)
    expected = F.col("close") * F.coalesce(F.product("factor").over(later), F.lit(1.0))
    return (
        both.withColumn("n_actions", F.count("factor").over(later))
        .withColumn("expected_adj_close", expected)
        .where("is_bar = 1 AND close > 0 AND adj_close <> close")
        .withColumn("explained", F.abs(F.col("expected_adj_close") - F.col("adj_close")) <= tolerance)
        .select("symbol", "date", "close", "adj_close", "n_actions", "expected_adj_close", "explained")
    )


def stock_bars_adjustments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which a ticker's adjusted close isn't its close, and whether dividends and splits explain it."""
    return explained_adjustments(load_bars(spark, tables_dir), read_table(spark, tables_dir, "stock_actions"))


def risk_report(bars: DataFrame) -> DataFrame:
    """Returns, volatility and deepest fall of each ticker from its positive adjusted closes.

    A fall is measured from the highest close up to that day; the highest
    close and its first date are carried along the days, so one pass in order
    of date does it.
    """
    days = one_bar_per_day(bars).select("symbol", "date", _number("adj_close").alias("price")).where("price > 0")
    order = Window.partitionBy("symbol").orderBy("date")
    high = F.max(F.struct("price", (-F.unix_date("date")).alias("at"))).over(order)
    falls = days.withColumn("high", high).select(
        "symbol",
        "date",
        "price",
        (F.col("price") / F.lag("price").over(order) - 1).alias("change"),
        F.struct((F.col("price") / F.col("high.price") - 1).alias("fall"), "date", F.date_from_unix_date(-F.col("high.at")).alias("peak")).alias("low"),
    )
    result = falls.groupBy("symbol").agg(
        F.count("change").alias("n_returns"),
        F.avg("change").alias("mean_return"),
        F.stddev_samp("change").alias("volatility"),
        (F.max_by("price", "date") / F.min_by("price", "date") - 1).alias("total_return"),
        F.min("low").alias("low"),
    )
    fell = F.col("low.fall") < 0
    return result.select(
        "symbol", "n_returns", "mean_return", "volatility", "total_return",
        F.col("low.fall").alias("max_drawdown"),
        F.when(fell, F.col("low.peak")).alias("peak_date"),
        F.when(fell, F.col("low.date")).alias("trough_date"),
    )


def stock_risk_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return and risk of each ticker."""
    return risk_report(load_bars(spark, tables_dir))


STOCK_RISK_REPORT_SQL = """
WITH b AS (
    SELECT DISTINCT symbol, date, adj_close AS price FROM stock_bars WHERE adj_close > 0 AND NOT isnan(adj_close)
), h AS (
    SELECT *, price / lag(price) OVER w - 1 AS change, max(price) OVER w AS high FROM b
    WINDOW w AS (PARTITION BY symbol ORDER BY date)
), f AS (SELECT *, price / high - 1 AS fall FROM h),
s AS (
    SELECT symbol, count(change) AS n_returns, avg(change) AS mean_return, stddev_samp(change) AS volatility,
           arg_max(price, date) / arg_min(price, date) - 1 AS total_return, min(fall) AS max_drawdown,
           CASE WHEN min(fall) < 0 THEN arg_min(date, (fall, date)) END AS trough_date, arg_min(high, (fall, date)) AS high
    FROM f GROUP BY symbol
)
SELECT symbol, n_returns, mean_return, volatility, total_return, max_drawdown,
       CASE WHEN max_drawdown < 0 THEN (SELECT min(date) FROM b WHERE b.symbol = s.symbol AND b.price = s.high) END AS peak_date,
       trough_date
FROM s
"""
