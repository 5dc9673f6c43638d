"""Sales-by-representative jobs: company reports, shares, top sales, ordering.

Input table ``rep_sales`` (company, person, sales).  One company holds about
30% of the rows, so every per-company aggregate relies on map-side partial
aggregation (and mergeable sketches for quantiles); company codes are
compared after trimming surrounding spaces.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import formatted
from quarry.operators.grouping import aggregate_by_spec
from quarry.operators.ordering import with_global_position
from quarry.session import fresh_folder
from quarry.sources import read_table, write_table, write_tables


def load_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """rep_sales with company codes trimmed of surrounding spaces."""
    s = read_table(spark, tables_dir, "rep_sales")
    return s.withColumn("company", F.trim("company"))


@dataclass
class SalesReport:
    """Per-company totals, whole-table statistics, both sort orders and a spec-driven rollup."""
    per_company: DataFrame
    whole_table: DataFrame
    ascending: DataFrame
    descending: DataFrame
    by_spec: DataFrame


def sales_report(sales: DataFrame) -> SalesReport:
    """Per-company totals, whole-table statistics and both sort orders."""
    per_company = sales.groupBy("company").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("sales").alias("total_sales"),
        F.avg("sales").alias("mean_sales"),
        F.max("sales").alias("max_sales"),
    )
    whole = sales.agg(
        F.count_distinct("sales").alias("n_distinct_sales"),
        F.avg("sales").alias("mean_sales"),
        F.stddev_samp("sales").alias("stddev_sales"),
    ).withColumn("stddev_text", formatted("stddev_sales", 2))
    return SalesReport(
        per_company=per_company,
        whole_table=whole,
        ascending=sales.orderBy(F.col("sales").asc_nulls_first()),
        descending=sales.orderBy(F.col("sales").desc_nulls_last()),
        by_spec=aggregate_by_spec(sales, {"sales": "max", "person": "count"}, ["company"]),
    )


def company_sales_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-company sales count, total, mean and maximum.

    Also written, below the output folder: whole_table, ascending, descending, by_spec.
    """
    result = sales_report(load_sales(spark, tables_dir))
    write_tables({"whole_table": result.whole_table, "ascending": result.ascending, "descending": result.descending, "by_spec": result.by_spec}, out_dir or fresh_folder(spark, "sales-report"))
    return result.per_company


COMPANY_SALES_REPORT_SQL = """
SELECT trim(company, ' ') AS company, count(*) AS n_rows, sum(sales) AS total_sales,
       avg(sales) AS mean_sales, max(sales) AS max_sales
FROM rep_sales GROUP BY trim(company, ' ')
"""


def sales_amount_summary(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row of statistics of all sale amounts; NaN counts as null.

    Also written, below the output folder: all sales by ascending and by
    descending amount, as ``ascending`` and ``descending``.
    """
    sales = read_table(spark, tables_dir, "rep_sales")
    amount = F.when(~F.isnan("sales"), F.col("sales"))
    ordered = sales.withColumn("_amount", amount)
    orders = {"ascending": F.col("_amount").asc_nulls_first(), "descending": F.col("_amount").desc_nulls_last()}
    write_tables({name: ordered.orderBy(order).drop("_amount") for name, order in orders.items()}, out_dir or fresh_folder(spark, "sales-amounts"))
    spec = {"n_sales": F.count, "n_distinct": F.count_distinct, "max_sales": F.max, "mean_sales": F.avg, "stddev_sales": F.stddev_samp}
    whole = sales.agg(F.count(F.lit(1)).alias("n_rows"), *[fn(amount).alias(name) for name, fn in spec.items()])
    return whole.withColumn("stddev_text", formatted("stddev_sales", 2))


SALES_AMOUNT_SUMMARY_SQL = """
WITH s AS (SELECT CASE WHEN NOT isnan(sales) THEN sales END AS x FROM rep_sales)
SELECT count(*) AS n_rows, count(x) AS n_sales, count(DISTINCT x) AS n_distinct, max(x) AS max_sales,
       avg(x) AS mean_sales, stddev_samp(x) AS stddev_sales, format('{:,.2f}', stddev_samp(x)) AS stddev_text
FROM s
"""


def sales_share_by_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each company's share of rows and of the sales amount, with distinct people."""
    s = load_sales(spark, tables_dir)
    per = s.groupBy("company").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("sales").alias("total"),
        F.count_distinct("person").alias("n_people"),
    )
    totals = per.select(
        F.struct(F.sum("n_rows").alias("n"), F.sum("total").alias("amount")).alias("t")
    ).scalar()
    return per.select(
        "company", "n_rows",
        (100.0 * F.col("n_rows") / totals.getField("n")).alias("pct_rows"),
        "total",
        F.try_divide(100.0 * F.col("total"), totals.getField("amount")).alias("pct_amount"),
        "n_people",
    )


SALES_SHARE_BY_COMPANY_SQL = """
SELECT trim(company, ' ') AS company, count(*) AS n_rows,
       100.0 * count(*) / (SELECT count(*) FROM rep_sales) AS pct_rows,
       sum(sales) AS total,
       100.0 * sum(sales) / (SELECT sum(sales) FROM rep_sales) AS pct_amount,
       count(DISTINCT person) AS n_people
FROM rep_sales GROUP BY trim(company, ' ')
"""


def approx_sales_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate deciles of sale amounts per company (rank error <= n/accuracy)."""
    s = load_sales(spark, tables_dir).where(F.col("sales").isNotNull())
    deciles = [d / 10 for d in range(1, 10)]
    per = s.groupBy("company").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("sales", deciles, accuracy).alias("_q"),
    )
    return per.select(
        "company", F.posexplode("_q").alias("_i", "value"), "n"
    ).select("company", (F.col("_i") + 1).alias("decile"), "value", "n")


def largest_sales(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` largest individual sales, ranked (distributed top-k)."""
    s = load_sales(spark, tables_dir).where(F.col("sales").isNotNull())
    order = [F.col("sales").desc(), F.col("company").asc(), F.col("person").asc_nulls_last()]
    top = s.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "company", "person", "sales"
    )


LARGEST_SALES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY sales DESC, trim(company, ' '), person NULLS LAST) AS INTEGER) AS rank,
       trim(company, ' ') AS company, person, sales
FROM rep_sales WHERE sales IS NOT NULL
ORDER BY sales DESC, trim(company, ' '), person NULLS LAST LIMIT 10
"""


def sales_sorted(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every sales row with its 1-based position in one global order, written in order.

    Order: sales ascending with nulls first, then company, then person (nulls
    first), by binary comparison.  The positioned rows are written so that
    the files follow position order; the written table is returned.
    """
    s = read_table(spark, tables_dir, "rep_sales")
    order = [
        F.col("sales").asc_nulls_first(),
        F.col("company").asc_nulls_first(),
        F.col("person").asc_nulls_first(),
    ]
    # The row number spreads identical rows over the sorted ranges.
    numbered = s.withColumn("_row", F.monotonically_increasing_id())
    positioned = with_global_position(numbered, [*order, F.col("_row")]).drop("_row")
    out = out_dir or fresh_folder(spark, "sales-sorted")
    write_table(positioned, out)
    return spark.read.parquet(out)


SALES_SORTED_SQL = """
SELECT row_number() OVER (ORDER BY sales NULLS FIRST, company NULLS FIRST, person NULLS FIRST) AS position,
       company, person, sales
FROM rep_sales
"""
