"""Relational jobs over the people, ledger, sales, ships, passengers, accounts and sessions tables."""

import pytest

from quarry.plans import accounts, ledger, passengers, people, sales, sessions, ships
from tests.oracle import assert_same

CASES = [
    (people.people_records_walkthrough, people.PEOPLE_RECORDS_WALKTHROUGH_SQL),
    (people.people_age_profile, people.PEOPLE_AGE_PROFILE_SQL),
    (ledger.ledger_completeness, ledger.LEDGER_COMPLETENESS_SQL),
    (ledger.ledger_null_handling, ledger.LEDGER_NULL_HANDLING_SQL),
    (sales.company_sales_report, sales.COMPANY_SALES_REPORT_SQL),
    (sales.sales_share_by_company, sales.SALES_SHARE_BY_COMPANY_SQL),
    (sales.largest_sales, sales.LARGEST_SALES_SQL),
    (sales.sales_sorted, sales.SALES_SORTED_SQL),
    (ships.cruise_line_summary, ships.CRUISE_LINE_SUMMARY_SQL),
    (ships.cruise_line_index, ships.CRUISE_LINE_INDEX_SQL),
    (ships.crew_correlation_by_line, ships.CREW_CORRELATION_BY_LINE_SQL),
    (ships.crew_rule_metrics, ships.CREW_RULE_METRICS_SQL),
    (passengers.family_size_survival, passengers.FAMILY_SIZE_SURVIVAL_SQL),
    (passengers.survival_rates, passengers.SURVIVAL_RATES_SQL),
    (passengers.describe_passengers, passengers.DESCRIBE_PASSENGERS_SQL),
    (passengers.impute_passenger_age, passengers.IMPUTE_PASSENGER_AGE_SQL),
    (passengers.passenger_holdout_split, passengers.PASSENGER_HOLDOUT_SPLIT_SQL),
    (accounts.churn_by_onboard_year, accounts.CHURN_BY_ONBOARD_YEAR_SQL),
    (accounts.churn_score_auc, accounts.CHURN_SCORE_AUC_SQL),
    (sessions.hack_location_profile, sessions.HACK_LOCATION_PROFILE_SQL),
    (sessions.session_feature_scaling, sessions.SESSION_FEATURE_SCALING_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_mid, job, sql):
    assert_same(job(spark, sf_mid), sf_mid, sql)


def test_sales_deciles_rank_error(spark, sf_mid):
    import math

    from tests.oracle import duckdb_rows

    got = sales.approx_sales_quantiles(spark, sf_mid).collect()
    _, exact = duckdb_rows(
        sf_mid,
        "SELECT trim(company, ' '), list(sales ORDER BY sales) FROM rep_sales WHERE sales IS NOT NULL GROUP BY 1",
    )
    values = dict(exact)
    by_company = {}
    for r in got:
        by_company.setdefault(r.company, []).append(r)
    assert set(by_company) == set(values)
    for company, rows in by_company.items():
        vals = values[company]
        n = len(vals)
        rows.sort(key=lambda r: r.decile)
        assert [r.decile for r in rows] == list(range(1, 10))
        assert all(r.n == n for r in rows)
        assert all(a.value <= b.value for a, b in zip(rows, rows[1:]))
        for r in rows:
            target = math.ceil(r.decile / 10 * n)
            lo = vals.index(r.value) + 1
            hi = n - vals[::-1].index(r.value)
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1
