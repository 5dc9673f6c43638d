"""Ledger jobs over a table with missing names and sales.

Input table ``gap_ledger`` (id, name, sales); ``id`` is unique and never null,
``sales`` may be null or NaN.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.missing import (
    drop_below_threshold,
    drop_empty,
    drop_incomplete,
    fill_constant,
    impute_mean,
)
from quarry.session import fresh_folder
from quarry.sources import read_table, write_tables


def load_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger table ``gap_ledger``."""
    return read_table(spark, tables_dir, "gap_ledger")


def ledger_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per pattern of missing name and missing (null or NaN) sales."""
    g = load_ledger(spark, tables_dir)
    total = g.select(F.count(F.lit(1))).scalar()
    return g.groupBy(
        F.col("name").isNull().alias("name_missing"),
        (F.col("sales").isNull() | F.isnan("sales")).alias("sales_missing"),
    ).agg(F.count(F.lit(1)).alias("n")).withColumn("percent", 100.0 * F.col("n") / total)


LEDGER_COMPLETENESS_SQL = """
SELECT name IS NULL AS name_missing, (sales IS NULL OR isnan(sales)) AS sales_missing,
       count(*) AS n, 100.0 * count(*) / (SELECT count(*) FROM gap_ledger) AS percent
FROM gap_ledger GROUP BY 1, 2
"""


@dataclass
class LedgerCleaning:
    """Filled ledger, rows kept by the four drop rules, and whole-table fill views."""
    cleaned: DataFrame
    kept_counts: DataFrame
    strings_filled: DataFrame
    numbers_filled: DataFrame


def clean_ledger(ledger: DataFrame, placeholder: str = "No Name") -> LedgerCleaning:
    """Fill names with a placeholder and sales with the mean of present sales.

    Side outputs: row counts kept by the four drop rules (any missing, at
    least two present, all missing, missing sales) computed in one pass, and
    whole-table fills of every string and every numeric column.
    """
    cleaned = impute_mean(ledger.na.fill(placeholder, ["name"]), ["sales"]).select("id", "name", "sales")
    present = sum(
        (F.when(c.isNotNull() & ~(F.isnan(c) if numeric else F.lit(False)), 1).otherwise(0)
         for c, numeric in ((F.col("id"), False), (F.col("name"), False), (F.col("sales"), True))),
        F.lit(0),
    )
    kept_counts = ledger.agg(
        F.count_if(present == 3).alias("kept_drop_any"),
        F.count_if(present >= 2).alias("kept_threshold_2"),
        F.count_if(present >= 1).alias("kept_drop_all"),
        F.count_if(F.col("sales").isNotNull() & ~F.isnan("sales")).alias("kept_drop_on_sales"),
    )
    return LedgerCleaning(
        cleaned=cleaned,
        kept_counts=kept_counts,
        strings_filled=fill_constant(ledger, "Fill Values"),
        numbers_filled=fill_constant(ledger, 0),
    )


def drop_rule_counts(ledger: DataFrame) -> dict[str, int]:
    """The four drop rules applied with Spark's ``na.drop`` (for cross-checking)."""
    return {
        "kept_drop_any": drop_incomplete(ledger).count(),
        "kept_threshold_2": drop_below_threshold(ledger, 2).count(),
        "kept_drop_all": drop_empty(ledger).count(),
        "kept_drop_on_sales": drop_incomplete(ledger, ["sales"]).count(),
    }


def ledger_null_handling(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ledger with missing names and sales filled.

    Also written, below the output folder: kept_counts, strings_filled, numbers_filled.
    """
    result = clean_ledger(load_ledger(spark, tables_dir))
    write_tables({"kept_counts": result.kept_counts, "strings_filled": result.strings_filled, "numbers_filled": result.numbers_filled}, out_dir or fresh_folder(spark, "ledger"))
    return result.cleaned


LEDGER_NULL_HANDLING_SQL = """
SELECT id, coalesce(name, 'No Name') AS name,
       CASE WHEN sales IS NULL OR isnan(sales)
            THEN (SELECT avg(sales) FROM gap_ledger WHERE NOT isnan(sales)) ELSE sales END AS sales
FROM gap_ledger
"""


def ledger_rules(ledger: DataFrame) -> dict[str, DataFrame]:
    """What each way to drop or fill missing values leaves of the ledger; NaN counts as missing."""
    rows = ledger.select("id", "name", F.when(~F.isnan("sales"), F.col("sales")).alias("sales"))
    return {
        "drop_any": drop_incomplete(rows),
        "keep_two": drop_below_threshold(rows, 2),
        "drop_all": drop_empty(rows),
        "drop_sales": drop_incomplete(rows, ["sales"]),
        "fill_text": fill_constant(rows, "Fill Values"),
        "fill_zero": fill_constant(rows, 0),
    }


def ledger_rule_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rows and missing values that each rule leaves; the rows themselves are written under the rule's name."""
    out = out_dir or fresh_folder(spark, "ledger-rules")
    rules = ledger_rules(load_ledger(spark, tables_dir))
    write_tables(rules, out)
    counts = [
        spark.read.parquet(f"{out}/{rule}").agg(
            F.lit(rule).alias("rule"),
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col("name").isNull()).alias("n_missing_name"),
            F.count_if(F.col("sales").isNull()).alias("n_missing_sales"),
        )
        for rule in rules
    ]
    return reduce(DataFrame.unionByName, counts)


LEDGER_RULE_REPORT_SQL = """
WITH g AS (SELECT id, name, CASE WHEN NOT isnan(sales) THEN sales END AS sales FROM gap_ledger),
r AS (
    SELECT 'drop_any' AS rule, * FROM g WHERE id IS NOT NULL AND name IS NOT NULL AND sales IS NOT NULL
    UNION ALL SELECT 'keep_two', * FROM g WHERE (id IS NULL)::INT + (name IS NULL)::INT + (sales IS NULL)::INT <= 1
    UNION ALL SELECT 'drop_all', * FROM g WHERE id IS NOT NULL OR name IS NOT NULL OR sales IS NOT NULL
    UNION ALL SELECT 'drop_sales', * FROM g WHERE sales IS NOT NULL
    UNION ALL SELECT 'fill_text', coalesce(id, 'Fill Values'), coalesce(name, 'Fill Values'), sales FROM g
    UNION ALL SELECT 'fill_zero', id, name, coalesce(sales, 0) FROM g
)
SELECT rule, count(*) AS n_rows, count(*) - count(name) AS n_missing_name, count(*) - count(sales) AS n_missing_sales
FROM r GROUP BY rule
"""
