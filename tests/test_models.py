"""Model jobs checked against independent recomputation and invariants."""

import math

import numpy as np
import pytest

from quarry.plans import accounts, batches, passengers, sessions, ships
from tests.oracle import duckdb_rows


def test_crew_coefficients_equal_exact_least_squares(spark, sf_mid):
    got = {r.term: r.coefficient for r in ships.crew_linear_coefficients(spark, sf_mid).collect()}
    _, rows = duckdb_rows(
        sf_mid,
        """
        WITH s AS (SELECT * FROM ships WHERE crew IS NOT NULL AND age IS NOT NULL AND tonnage IS NOT NULL
                   AND passengers IS NOT NULL AND length IS NOT NULL AND cabins IS NOT NULL
                   AND passenger_density IS NOT NULL),
        idx AS (SELECT cruise_line, row_number() OVER (ORDER BY count(*) DESC, cruise_line) - 1 AS i
                FROM s GROUP BY cruise_line)
        SELECT age, tonnage, passengers, length, cabins, passenger_density, i, crew
        FROM s JOIN idx USING (cruise_line)
        """,
    )
    a = np.array(rows, dtype=float)
    x = np.column_stack([a[:, :7], np.ones(len(a))])
    beta, *_ = np.linalg.lstsq(x, a[:, 7], rcond=None)
    for term, b in zip(ships.FEATURES + ["intercept"], beta):
        assert math.isclose(got[term], b, rel_tol=1e-6, abs_tol=1e-6), (term, got[term], b)


def test_crew_size_regression_quality(spark, sf_mid):
    m = {r.metric: r.value for r in ships.crew_size_regression(spark, sf_mid).collect()}
    assert m["r2"] >= 0.9
    assert math.isclose(m["mse"], m["rmse"] ** 2, rel_tol=1e-9)
    _, ((usable,),) = duckdb_rows(
        sf_mid,
        "SELECT count(*) FROM ships WHERE crew IS NOT NULL AND length IS NOT NULL AND cabins IS NOT NULL",
    )
    assert 0.25 * usable <= m["n_test"] <= 0.35 * usable


def test_churn_fit_is_at_the_optimum(spark, sf_mid):
    coef = {r.term: r.coefficient for r in accounts.churn_logistic_fit(spark, sf_mid).collect()}
    _, rows = duckdb_rows(
        sf_mid,
        "SELECT age, total_purchase, account_manager, years, num_sites, churn FROM churn_accounts "
        "WHERE age IS NOT NULL AND years IS NOT NULL AND num_sites IS NOT NULL",
    )
    a = np.array(rows, dtype=float)
    x = np.column_stack([a[:, :5], np.ones(len(a))])
    w = np.array([coef[t] for t in accounts.CHURN_FEATURES] + [coef["intercept"]])
    p = 1 / (1 + np.exp(-x @ w))
    grad = x.T @ (p - a[:, 5]) / len(a)
    assert np.all(np.abs(grad) < 1e-4), grad
    assert coef["years"] > 0 and coef["num_sites"] > 0


def test_churn_training_summary(spark, sf_mid):
    fit = accounts.fit_churn(accounts.load_accounts(spark, sf_mid))
    rows = {r.column: r for r in fit.training_summary.collect()}
    assert set(rows) == {"churn", "prediction"}
    assert rows["churn"].n == rows["prediction"].n


def test_churn_scoring(spark, sf_mid):
    scored = accounts.churn_scoring(spark, sf_mid)
    rows = scored.collect()
    _, ((n_new,),) = duckdb_rows(sf_mid, "SELECT count(*) FROM new_accounts")
    _, ((rate,),) = duckdb_rows(sf_mid, "SELECT avg(churn) FROM churn_accounts")
    assert len(rows) == n_new
    preds = [r.prediction for r in rows if r.prediction is not None]
    for r in rows:
        if r.prediction is not None:
            assert r.prediction == (1.0 if r.probability > 0.5 else 0.0)
        else:
            assert r.probability is None
    assert abs(sum(preds) / len(preds) - rate) <= 0.08
    result = accounts.churn_workflow(
        accounts.load_accounts(spark, sf_mid), spark.read.parquet(f"{sf_mid}/new_accounts.parquet")
    )
    assert result.holdout_auc >= 0.85


def test_survival_classifier(spark, sf_mid):
    m = {r.metric: r.value for r in passengers.survival_classifier(spark, sf_mid).collect()}
    assert m["auc"] >= 0.75 and m["auc_hard_label"] >= 0.65
    assert m["auc"] >= m["auc_hard_label"] - 0.02


@pytest.mark.parametrize("job,floor", [(batches.spoilage_key_factor, 0.8), (batches.spoilage_forest_importances, 0.6)])
def test_spoilage_importances(spark, sf_mid, job, floor):
    imp = {r.feature: r.importance for r in job(spark, sf_mid).collect()}
    assert set(imp) == {"a", "b", "c", "d"}
    assert all(v >= 0 for v in imp.values())
    assert abs(sum(imp.values()) - 1) < 1e-9
    assert max(imp, key=imp.get) == "c" and imp["c"] >= floor


def test_segmentation_sizes_and_costs(spark, sf_mid):
    rows = sessions.intrusion_segmentation(spark, sf_mid).collect()
    usable = sessions.scaled_sessions(sessions.load_sessions(spark, sf_mid)).count()
    by_k = {}
    for r in rows:
        by_k.setdefault(r.k, []).append(r)
    assert sorted(by_k) == list(range(2, 9))
    for k, rs in by_k.items():
        assert sum(r.n for r in rs) == usable
        assert len({r.cost for r in rs}) == 1
    scaled = np.array(
        [r.scaled for r in sessions.scaled_sessions(sessions.load_sessions(spark, sf_mid)).select("scaled").collect()]
    )
    one_cluster = float(((scaled - scaled.mean(axis=0)) ** 2).sum())
    assert by_k[2][0].cost < one_cluster


def test_session_cluster_cost(spark, sf_mid):
    rows = sessions.session_cluster_cost(spark, sf_mid).collect()
    pdf = sessions.scaled_sessions(sessions.load_sessions(spark, sf_mid)).select("kali_trace_used", "scaled").toPandas()
    x = np.array(pdf["scaled"].tolist())
    kali = pdf["kali_trace_used"].to_numpy()
    c0, c1 = x[kali == 0].mean(axis=0), x[kali == 1].mean(axis=0)
    d0, d1 = ((x - c0) ** 2).sum(axis=1), ((x - c1) ** 2).sum(axis=1)
    assign = np.where(d1 < d0, 1, 0)
    want = {0: (int((assign == 0).sum()), float(d0[assign == 0].sum())), 1: (int((assign == 1).sum()), float(d1[assign == 1].sum()))}
    got = {r.centre: (r.n, r.cost) for r in rows}
    for c in (0, 1):
        assert got[c][0] == want[c][0]
        assert math.isclose(got[c][1], want[c][1], rel_tol=1e-9)


def test_embarked_one_hot(spark, sf_mid):
    rows = passengers.embarked_one_hot(spark, sf_mid).collect()
    _, counts = duckdb_rows(
        sf_mid, "SELECT embarked, count(*) FROM passengers WHERE embarked IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1"
    )
    index = {p: float(i) for i, (p, _) in enumerate(counts)}
    k = len(counts)
    assert len(rows) == sum(c for _, c in counts)
    for r in rows:
        assert r.port_index == index[r.embarked]
        want = [1.0 if i == r.port_index else 0.0 for i in range(k - 1)]
        assert list(r.vector) == want


def test_passenger_vector_index(spark, sf_mid):
    rows = passengers.passenger_vector_index(spark, sf_mid).collect()
    _, data = duckdb_rows(
        sf_mid,
        "SELECT pclass, age, sibsp, parch, fare FROM passengers WHERE age IS NOT NULL AND fare IS NOT NULL",
    )
    a = np.array(data, dtype=float)
    expect = set()
    for slot in range(5):
        values = sorted(set(a[:, slot]))
        if len(values) <= 20:
            ordered = ([0.0] if 0.0 in values else []) + [v for v in values if v != 0.0]
            expect |= {(slot, v, i) for i, v in enumerate(ordered)}
    assert {(r.slot, r.value, r.category) for r in rows} == expect


def test_crew_regression_side_outputs(spark, sf_mid):
    result = ships.crew_regression_workflow(ships.load_ships(spark, sf_mid))
    terms = [r.term for r in result.coefficients.collect()]
    assert terms == ships.FEATURES + ["intercept"]
    corr = result.correlations.first()
    assert -1 <= corr.corr_crew_passengers <= 1 and -1 <= corr.corr_crew_cabins <= 1


def test_session_clusters_by_location(spark, sf_mid):
    rows = sessions.session_clusters_by_location(spark, sf_mid).collect()
    usable = sessions.scaled_sessions(sessions.load_sessions(spark, sf_mid)).count()
    for k in (2, 3):
        assert sum(r.n for r in rows if r.k == k) == usable
        assert {r.cluster for r in rows if r.k == k} <= set(range(k))


def test_churn_feature_correlations(spark, sf_mid):
    from tests.oracle import assert_same

    assert_same(accounts.churn_feature_correlations(spark, sf_mid), sf_mid, accounts.CHURN_FEATURE_CORRELATIONS_SQL)
