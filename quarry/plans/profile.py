"""Profile of the raw tables, to look at before any of them is cleaned."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators.profile import profile_tables
from quarry.sources import read_table

RAW_TABLES = [
    "people", "rep_sales", "gap_ledger", "stock_bars", "ships", "food_batches", "hack_sessions", "movie_ratings",
    "sms_messages", "passengers", "churn_accounts", "new_accounts", "stock_actions", "movies", "sms_inbox",
]


def raw_table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing, distinct and padded values of every column of the raw tables, and the tables' repeated rows."""
    return profile_tables({name: read_table(spark, tables_dir, name) for name in RAW_TABLES})
