"""Lookups, formatted summaries and holdout reports against SQL or plain counts."""

import pytest

from quarry.plans import accounts, passengers, sales
from tests.oracle import duckdb_rows


def test_sales_are_written_in_both_orders(spark, sf_small, tmp_path):
    sales.sales_amount_summary(spark, sf_small, str(tmp_path))
    amounts = [r[0] for r in duckdb_rows(sf_small, "SELECT sales FROM rep_sales ORDER BY sales NULLS FIRST")[1]]
    up, down = ([r.sales for r in spark.read.parquet(f"{tmp_path}/{n}").collect()] for n in ("ascending", "descending"))
    assert up == amounts and down == amounts[::-1]


def test_churn_report(spark, sf_mid):
    report = {r.metric: r.value for r in accounts.churn_holdout_report(spark, sf_mid).collect()}
    known = " AND ".join(f"{c} IS NOT NULL" for c in accounts.CHURN_FEATURES)
    usable = duckdb_rows(sf_mid, f"SELECT count(*) FROM churn_accounts WHERE {known}")[1][0][0]
    assert report["n_train"] + report["n_test"] == usable and 0.25 < report["n_test"] / usable < 0.35
    assert report["auc"] >= 0.85 and report["auc_hard_label"] >= 0.65 and len(report) == 12


def test_survival_model_has_no_slot_for_the_last_category(spark, sf_mid):
    rows = passengers.load_passengers(spark, sf_mid).na.drop(subset=["survived", *passengers.SURVIVAL_NUMERIC, *passengers.SURVIVAL_CATEGORICAL])
    model = passengers.survival_pipeline(rows).fit(rows)
    # Five numbers, one of two sexes, two of three ports.
    assert len(model.stages[-1].coefficients) == 8
    unseen = rows.limit(5).drop("sex").selectExpr("*", "'unknown' AS sex")
    assert all(r.features[5] == 0 for r in model.transform(unseen).collect())
