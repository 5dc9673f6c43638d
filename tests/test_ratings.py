import pytest

from quarry.plans import ratings
from tests.oracle import assert_same, duckdb_rows

CASES = [
    (ratings.ratings_by_hour, ratings.RATINGS_BY_HOUR_SQL),
    (ratings.yearly_mean_rating, ratings.YEARLY_MEAN_RATING_SQL),
    (ratings.month_of_year_mean_rating, ratings.MONTH_OF_YEAR_MEAN_RATING_SQL),
    (ratings.rerated_pairs, ratings.RERATED_PAIRS_SQL),
    (ratings.rating_value_counts, ratings.RATING_VALUE_COUNTS_SQL),
    (ratings.movie_rating_stats, ratings.MOVIE_RATING_STATS_SQL),
    (ratings.user_activity, ratings.USER_ACTIVITY_SQL),
    (ratings.distinct_raters, ratings.DISTINCT_RATERS_SQL),
    (ratings.most_rated_movies, ratings.MOST_RATED_MOVIES_SQL),
    (ratings.rating_baseline_rmse, ratings.RATING_BASELINE_RMSE_SQL),
    (ratings.validate_ratings, ratings.VALIDATE_RATINGS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_mid, job, sql):
    assert_same(job(spark, sf_mid), sf_mid, sql)


def test_approx_distinct_raters_within_tolerance(spark, sf_mid):
    got = {r.movie_id: (r.approx_users, r.n_rows) for r in ratings.approx_distinct_raters(spark, sf_mid).collect()}
    _, exact = duckdb_rows(
        sf_mid,
        "SELECT movie_id, count(DISTINCT user_id), count(*) FROM movie_ratings "
        "WHERE user_id IS NOT NULL GROUP BY movie_id",
    )
    assert len(got) == len(exact)
    for movie, users, n in exact:
        approx, rows = got[movie]
        assert rows == n
        assert abs(approx - users) <= max(0.15 * users, 2)


def test_approx_quantiles_rank_error(spark, sf_mid):
    got = ratings.approx_rating_quantiles(spark, sf_mid)
    rows = got.collect()
    _, exact = duckdb_rows(
        sf_mid,
        f"SELECT movie_id, list(rating ORDER BY rating) FROM movie_ratings "
        f"WHERE {ratings.VALID_SQL} GROUP BY movie_id",
    )
    values = dict(exact)
    assert len(rows) == len(values)
    import math

    for r in rows:
        vals = values[r.movie_id]
        n = len(vals)
        assert r.n == n and r.q25 <= r.q50 <= r.q75
        for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            target = math.ceil(p * n)
            lo = vals.index(q) + 1
            hi = n - vals[::-1].index(q)
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_valid_rating_grid(spark):
    df = spark.createDataFrame(
        [(1.0,), (1.5,), (5.0,), (0.5,), (5.5,), (3.3,), (None,), (float("nan"),), (-1.0,)], "rating double"
    )
    got = [r[0] for r in df.select(ratings.valid_rating()).collect()]
    assert got == [True, True, True, False, False, False, False, False, False]


def test_current_upsert_matches_sql(spark, sf_mid):
    assert_same(ratings.ratings_current_upsert(spark, sf_mid), sf_mid, ratings.RATINGS_CURRENT_UPSERT_SQL)


def test_current_upsert_batches_in_any_order_and_replayed(spark, tmp_path):
    import datetime as dt

    t = dt.datetime(2016, 5, 1, 12, 0)
    day = dt.timedelta(days=1)
    rows = [
        (1, 4.0, 10, t), (1, 4.0, 10, t),            # exact repeat: both count as events
        (1, 2.0, 10, t + day),                       # later re-rating wins
        (1, 5.0, 10, t - day),                       # late, older row: does not win
        (2, 3.0, 10, t), (2, 3.5, 10, t),            # same time: higher rating wins
        (3, 6.0, 10, t), (3, None, 10, t), (3, 4.0, None, t),  # invalid rows are ignored
        (3, 1.0, 11, t),
    ]
    df = spark.createDataFrame(rows, "movie_id int, rating double, user_id int, rated_at timestamp_ntz")
    path = str(tmp_path / "current")
    batches = [df.limit(0)] + [spark.createDataFrame([r], df.schema) for r in rows]
    order = list(range(1, len(batches)))[::-1]
    for i in order:
        ratings.merge_ratings(path, batches[i], i)
    ratings.merge_ratings(path, batches[3], 3)  # replay of an already merged batch
    got = {(r.user_id, r.movie_id): (r.rating, r.rated_at, r.n_events) for r in ratings.current_ratings(spark, path).collect()}
    assert got == {
        (10, 1): (2.0, t + day, 4),
        (10, 2): (3.5, t, 2),
        (11, 3): (1.0, t, 1),
    }
    single = str(tmp_path / "single")
    ratings.merge_ratings(single, df, "all")
    one_shot = {(r.user_id, r.movie_id): (r.rating, r.rated_at, r.n_events) for r in ratings.current_ratings(spark, single).collect()}
    assert one_shot == got


def test_recommender_holdout(spark, sf_mid):
    import math

    r = ratings.load_ratings(spark, sf_mid)
    result = ratings.held_out_predictions(r)
    assert result.rmse is not None and math.isfinite(result.rmse) and result.rmse < 1.5
    n_pairs = ratings.factorisation_input(r).count()
    assert 0.15 * n_pairs <= result.n_test <= 0.25 * n_pairs
    ranked = ratings.movie_recommender(spark, sf_mid).collect()
    assert ranked and len({x.user_id for x in ranked}) == 1
    assert sorted(x.rank for x in ranked) == list(range(1, len(ranked) + 1))
    by_rank = sorted(ranked, key=lambda x: x.rank)
    assert all(math.isfinite(x.prediction) for x in by_rank)
    assert all(a.prediction >= b.prediction for a, b in zip(by_rank, by_rank[1:]))


def test_prediction_is_factor_dot_product(spark, sf_small):
    import numpy as np

    result = ratings.held_out_predictions(ratings.load_ratings(spark, sf_small))
    users = {r.id: np.array(r.features) for r in result.model.userFactors.collect()}
    items = {r.id: np.array(r.features) for r in result.model.itemFactors.collect()}
    for row in result.scorable.collect():
        assert abs(float(users[row.user_id] @ items[row.movie_id]) - row.prediction) < 1e-4


def test_compaction_keeps_results_and_idempotency(spark, sf_small, tmp_path):
    from pyspark.sql import functions as F

    r = ratings.load_ratings(spark, sf_small).withColumn("_b", F.abs(F.hash("movie_id", "user_id", "rated_at")) % 5)
    batches = [r.where(F.col("_b") == i).drop("_b") for i in range(5)]
    path, compacted = str(tmp_path / "t"), str(tmp_path / "t2")
    for i in range(4):
        ratings.merge_ratings(path, batches[i], i)
    ratings.compact_ratings(spark, path, compacted)
    ratings.merge_ratings(compacted, batches[2], 2)  # already folded: skipped
    ratings.merge_ratings(compacted, batches[4], 4)
    assert spark.read.parquet(compacted).select("batch_id").distinct().count() == 2
    once = str(tmp_path / "once")
    ratings.merge_ratings(once, ratings.load_ratings(spark, sf_small), "all")
    got = [tuple(x) for x in ratings.current_ratings(spark, compacted).collect()]
    want = [tuple(x) for x in ratings.current_ratings(spark, once).collect()]
    assert sorted(got) == sorted(want)
