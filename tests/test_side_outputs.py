"""Side outputs of the report jobs, checked against DuckDB over the same tables."""

import math

from pyspark.sql import functions as F

from quarry.plans import accounts, ledger, messages, people, sales
from tests.oracle import assert_same, duckdb_rows


def test_ledger_drop_counts_match_na_drop(spark, sf_mid):
    g = ledger.load_ledger(spark, sf_mid)
    counts = ledger.clean_ledger(g).kept_counts.first().asDict()
    assert counts == ledger.drop_rule_counts(g)
    _, ((n_any, n_two, n_all, n_sales),) = duckdb_rows(
        sf_mid,
        """
        WITH p AS (SELECT (id IS NOT NULL)::INT + (name IS NOT NULL)::INT
                          + (sales IS NOT NULL AND NOT isnan(sales))::INT AS k,
                          sales IS NOT NULL AND NOT isnan(sales) AS has_sales FROM gap_ledger)
        SELECT count(*) FILTER (WHERE k = 3), count(*) FILTER (WHERE k >= 2),
               count(*) FILTER (WHERE k >= 1), count(*) FILTER (WHERE has_sales) FROM p
        """,
    )
    assert counts == {"kept_drop_any": n_any, "kept_threshold_2": n_two, "kept_drop_all": n_all, "kept_drop_on_sales": n_sales}


def test_ledger_fill_views(spark, sf_mid):
    result = ledger.clean_ledger(ledger.load_ledger(spark, sf_mid))
    assert result.strings_filled.where(F.col("name").isNull()).count() == 0
    assert result.numbers_filled.where(F.col("sales").isNull() | F.isnan("sales")).count() == 0


def test_walkthrough_view_lookup_and_summary(spark, sf_mid):
    w = people.records_walkthrough(people.load_people(spark, sf_mid))
    assert_same(w.aged_30, sf_mid, "SELECT age, name FROM people WHERE age = 30")
    s = w.age_summary.first()
    _, ((n, mean, sd, lo, hi),) = duckdb_rows(
        sf_mid, "SELECT count(age), avg(age), stddev_samp(age), min(age), max(age) FROM people"
    )
    assert s.n == n and math.isclose(s.mean, mean) and math.isclose(s.stddev, sd)
    assert s.min_value == str(lo) and s.max_value == str(hi)


def test_sales_whole_table_statistics(spark, sf_mid):
    r = sales.sales_report(sales.load_sales(spark, sf_mid))
    w = r.whole_table.first()
    _, ((nd, mean, sd, text),) = duckdb_rows(
        sf_mid,
        "SELECT count(DISTINCT sales), avg(sales), stddev_samp(sales), format('{:,.2f}', stddev_samp(sales)) FROM rep_sales",
    )
    assert w.n_distinct_sales == nd and math.isclose(w.mean_sales, mean) and math.isclose(w.stddev_sales, sd)
    assert w.stddev_text == text
    asc = [x.sales for x in r.ascending.collect()]
    assert asc[: sum(1 for v in asc if v is None)] == [None] * sum(1 for v in asc if v is None)
    non_null = [v for v in asc if v is not None]
    assert non_null == sorted(non_null)
    desc = [x.sales for x in r.descending.collect() if x.sales is not None]
    assert desc == sorted(desc, reverse=True)


def test_spam_length_side_output(spark, sf_mid):
    ev = messages.evaluate_spam_classifier(messages.load_messages(spark, sf_mid))
    assert_same(
        ev.length_by_label, sf_mid,
        """SELECT lower(regexp_replace(class, '^\\s+|\\s+$', '', 'g')) AS label,
                  avg(CAST(length(coalesce(text, '')) AS DOUBLE)) AS mean_length
           FROM sms_messages WHERE lower(regexp_replace(class, '^\\s+|\\s+$', '', 'g')) IN ('ham', 'spam') GROUP BY 1""",
    )


def test_churn_workflow_summary(spark, sf_mid):
    result = accounts.churn_workflow(
        accounts.load_accounts(spark, sf_mid), spark.read.parquet(f"{sf_mid}/new_accounts.parquet")
    )
    rows = {x.column: x for x in result.training_summary.collect()}
    _, ((n, rate),) = duckdb_rows(
        sf_mid,
        "SELECT count(*), avg(churn) FROM churn_accounts WHERE age IS NOT NULL AND years IS NOT NULL AND num_sites IS NOT NULL",
    )
    assert rows["churn"].n == n and math.isclose(rows["churn"].mean, rate)
