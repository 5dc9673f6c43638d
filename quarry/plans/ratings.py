"""Movie rating jobs: rollups, per-movie and per-user statistics, validation.

Input table ``movie_ratings`` (movie_id, rating, user_id, rated_at).  It is the
largest table and it is skewed: one movie holds about a tenth of the rows and
a few users are very active.  Every grouping here is a hash aggregate with a
map-side partial step, so a hot movie or user is pre-reduced inside each task
before the shuffle and no single task receives its raw rows.  Shares divide by
a scalar subquery (one row, computed once) rather than a join or a window over
the whole table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import formatted, on_half_star_grid, wall_clock_micros
from quarry.models.fits import metric_table
from quarry.models.recommend import HeldOutPredictions, fit_and_predict, rank_top_user
from quarry.models.split import quantile_split
from quarry.operators.merge import compact_table, current_table, latest_per_key, merge_batch
from quarry.sources import read_table, write_table
from quarry.session import ensure_checkpoint_dir, fresh_folder

RATING_COLUMNS = ["movie_id", "rating", "user_id", "rated_at"]


def load_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rating table ``movie_ratings``."""
    return read_table(spark, tables_dir, "movie_ratings")


def valid_rating() -> F.Column:
    """Rating on the half-star grid from 1 to 5."""
    return on_half_star_grid("rating")


VALID_SQL = "rating BETWEEN 1 AND 5 AND rating * 2 = floor(rating * 2)"


def ratings_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating rows and mean valid rating per hour of day (wall-clock)."""
    r = load_ratings(spark, tables_dir)
    return r.groupBy(F.hour("rated_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(F.when(valid_rating(), F.col("rating"))).alias("mean_rating"),
    )


RATINGS_BY_HOUR_SQL = f"""
SELECT CAST(hour(rated_at) AS INTEGER) AS hour, count(*) AS n_rows,
       avg(rating) FILTER (WHERE {VALID_SQL}) AS mean_rating
FROM movie_ratings GROUP BY hour(rated_at)
"""


def yearly_mean_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean valid rating per calendar year, as text with two decimals."""
    r = load_ratings(spark, tables_dir).where(valid_rating())
    return r.groupBy(F.year("rated_at").alias("year")).agg(
        formatted(F.avg("rating"), 2).alias("avg_rating"),
        F.count(F.lit(1)).alias("n_rows"),
    )


YEARLY_MEAN_RATING_SQL = f"""
SELECT CAST(year(rated_at) AS INTEGER) AS year, format('{{:,.2f}}', avg(rating)) AS avg_rating,
       count(*) AS n_rows
FROM movie_ratings WHERE {VALID_SQL} GROUP BY year(rated_at)
"""


def month_of_year_mean_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean valid rating per month of year pooled across years, in month order."""
    r = load_ratings(spark, tables_dir).where(valid_rating())
    return (
        r.groupBy(F.month("rated_at").alias("month"))
        .agg(F.avg("rating").alias("mean_rating"), F.count(F.lit(1)).alias("n_rows"))
        .orderBy("month")
    )


MONTH_OF_YEAR_MEAN_RATING_SQL = f"""
SELECT CAST(month(rated_at) AS INTEGER) AS month, avg(rating) AS mean_rating, count(*) AS n_rows
FROM movie_ratings WHERE {VALID_SQL} GROUP BY month(rated_at) ORDER BY month
"""


def rerated_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User-movie pairs rated more than once, with first and latest rating.

    Exact repeats count once.  They go before the first shuffle already, so a
    flood of copies of one event doesn't land in one task.
    """
    # Time and rating as one 64-bit number: wall-clock microseconds times 16
    # plus a rating code (twice the rating is 2..10 on the valid grid), so ties
    # in time go to the higher rating.  Tasks hold their distinct events in
    # memory, and one number takes less of it than two columns.  Events without
    # a time are distinct too, but neither first nor latest.
    code, untimed = (F.col("rating") * 2).cast("long"), F.lit(-(1 << 63))
    event = F.coalesce(wall_clock_micros("rated_at") * 16 + code, untimed + code)
    r = (
        load_ratings(spark, tables_dir)
        .where(F.col("user_id").isNotNull() & valid_rating())
        .select("user_id", "movie_id", event.alias("event"))
        .distinct()
    )
    timed, code = F.when(F.col("event") >= untimed + 16, F.col("event")), F.pmod("event", F.lit(16))
    pairs = r.groupBy("user_id", "movie_id").agg(
        F.count(F.lit(1)).alias("n_distinct"),
        # The higher rating counts among those of one time, here too.
        F.min(timed + 15 - 2 * code).alias("first"),
        F.max(timed).alias("latest"),
    )
    pairs = pairs.where(F.col("n_distinct") >= 2).select(
        "user_id", "movie_id", "n_distinct",
        ((15 - F.pmod("first", F.lit(16))) / 2).alias("first_rating"),
        (F.pmod("latest", F.lit(16)) / 2).alias("latest_rating"),
    )
    return pairs.withColumn(
        "changed", F.col("first_rating") != F.col("latest_rating")
    )


RERATED_PAIRS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM movie_ratings WHERE user_id IS NOT NULL AND {VALID_SQL}),
p AS (
  SELECT user_id, movie_id, count(*) AS n_distinct,
         arg_min(rating, (rated_at, -rating)) AS first_rating,
         arg_max(rating, (rated_at, rating)) AS latest_rating
  FROM d GROUP BY user_id, movie_id)
SELECT *, first_rating <> latest_rating AS changed FROM p WHERE n_distinct >= 2
"""


def approx_distinct_raters(spark: SparkSession, tables_dir: str, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct raters per movie, plus exact row count.

    Each task keeps a fixed-size sketch per movie and only sketches cross the
    shuffle, so the hot movie costs no more network than a cold one.
    """
    r = load_ratings(spark, tables_dir).where(F.col("user_id").isNotNull())
    return r.groupBy("movie_id").agg(
        F.approx_count_distinct("user_id", rsd).alias("approx_users"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def approx_rating_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and median of valid ratings per movie.

    ``percentile_approx`` keeps a mergeable quantile sketch per movie whose
    rank error is at most n / accuracy, and it always returns a value that
    occurs in the data.
    """
    r = load_ratings(spark, tables_dir).where(valid_rating())
    q = F.percentile_approx("rating", [0.25, 0.5, 0.75], accuracy)
    return (
        r.groupBy("movie_id")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "movie_id", "n",
            F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"),
        )
    )


def rating_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per rating value (null as its own group) and their share of all rows."""
    r = load_ratings(spark, tables_dir).select("rating")
    total = r.select(F.count(F.lit(1))).scalar()
    return (
        r.groupBy("rating")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("share", F.col("n") / total)
    )


RATING_VALUE_COUNTS_SQL = """
SELECT rating, count(*) AS n, count(*) / (SELECT count(*) FROM movie_ratings) AS share
FROM movie_ratings GROUP BY rating
"""


def movie_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-movie count, mean, max, min of valid ratings and distinct raters."""
    r = load_ratings(spark, tables_dir).where(valid_rating())
    return r.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.avg("rating").alias("mean_rating"),
        F.max("rating").alias("max_rating"),
        F.min("rating").alias("min_rating"),
        F.count_distinct("user_id").alias("n_users"),
    )


MOVIE_RATING_STATS_SQL = f"""
SELECT movie_id, count(*) AS n_ratings, avg(rating) AS mean_rating, max(rating) AS max_rating,
       min(rating) AS min_rating, count(DISTINCT user_id) AS n_users
FROM movie_ratings WHERE {VALID_SQL} GROUP BY movie_id
"""


def user_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-user rows, distinct movies, and first and last rating time."""
    r = load_ratings(spark, tables_dir).where(F.col("user_id").isNotNull())
    return r.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("movie_id").alias("n_movies"),
        F.min("rated_at").alias("first_at"),
        F.max("rated_at").alias("last_at"),
    )


USER_ACTIVITY_SQL = """
SELECT user_id, count(*) AS n_rows, count(DISTINCT movie_id) AS n_movies,
       min(rated_at) AS first_at, max(rated_at) AS last_at
FROM movie_ratings WHERE user_id IS NOT NULL GROUP BY user_id
"""


def distinct_raters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct users, movies and user-movie pairs, and the row count."""
    r = load_ratings(spark, tables_dir)
    return r.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("movie_id").alias("n_movies"),
        F.count_distinct("user_id", "movie_id").alias("n_pairs"),
    )


DISTINCT_RATERS_SQL = """
SELECT count(*) AS n_rows, count(DISTINCT user_id) AS n_users,
       count(DISTINCT movie_id) AS n_movies,
       count(DISTINCT (user_id, movie_id)) FILTER (WHERE user_id IS NOT NULL) AS n_pairs
FROM movie_ratings
"""


def top_k_by_count(df: DataFrame, key: str, k: int) -> DataFrame:
    """The ``k`` keys with the most rows, ranked 1..k (ties: smaller key first).

    ``orderBy(...).limit(k)`` plans as a distributed top-k: each task keeps
    its k best groups and only those reach the final merge.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))
    top = counts.orderBy(F.col("n_rows").desc(), F.col(key).asc()).limit(k)
    order = Window.orderBy(F.col("n_rows").desc(), F.col(key).asc())
    return top.select(F.row_number().over(order).alias("rank"), key, "n_rows")


def most_rated_movies(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The movies with the most rating rows, ranked, with their share of rows."""
    r = load_ratings(spark, tables_dir).select("movie_id")
    total = r.select(F.count(F.lit(1))).scalar()
    return top_k_by_count(r, "movie_id", k).withColumn("share", F.col("n_rows") / total)


MOST_RATED_MOVIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, movie_id) AS INTEGER) AS rank,
       movie_id, count(*) AS n_rows,
       count(*) / (SELECT count(*) FROM movie_ratings) AS share
FROM movie_ratings GROUP BY movie_id ORDER BY n_rows DESC, movie_id LIMIT 10
"""


def rating_baseline_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RMSE of predicting each rating by its movie's mean, and by the global mean.

    The squared error around a group mean is the group's population variance
    times its size, so the per-movie prediction needs no join back to the
    rows: one aggregate per movie (Spark's numerically stable central
    moments), then one aggregate over the movies.  The error around the
    global mean follows from the same per-movie rows by the law of total
    variance (within-movie plus between-movie sums of squares), so the table
    is scanned once.
    """
    r = load_ratings(spark, tables_dir).where(F.col("user_id").isNotNull() & valid_rating())
    per_movie = r.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg("rating").alias("m"), F.var_pop("rating").alias("v")
    )
    n, m, v = F.col("n"), F.col("m"), F.col("v")
    totals = per_movie.agg(
        F.sum(n).alias("n"),
        F.sum(v * n).alias("within"),
        F.sum(n * m * m).alias("sum_nm2"),
        F.sum(n * m).alias("sum_nm"),
    )
    between = F.greatest(F.col("sum_nm2") - F.try_divide(F.col("sum_nm") * F.col("sum_nm"), F.col("n")), F.lit(0.0))
    return totals.select(
        F.col("n").cast("bigint").alias("n"),
        F.sqrt(F.try_divide(F.col("within"), F.col("n"))).alias("rmse"),
        F.sqrt(F.try_divide(F.col("within") + between, F.col("n"))).alias("rmse_global"),
    )


RATING_BASELINE_RMSE_SQL = f"""
WITH v AS (SELECT * FROM movie_ratings WHERE user_id IS NOT NULL AND {VALID_SQL}),
m AS (SELECT movie_id, avg(rating) AS mu FROM v GROUP BY movie_id),
g AS (SELECT avg(rating) AS mu FROM v)
SELECT count(*) AS n,
       sqrt(avg((v.rating - m.mu) * (v.rating - m.mu))) AS rmse,
       sqrt(avg((v.rating - g.mu) * (v.rating - g.mu))) AS rmse_global
FROM v JOIN m USING (movie_id), g
"""


# --- validation -------------------------------------------------------------


@dataclass
class ValidatedRatings:
    """Valid rating rows and failing rows tagged with a reason."""
    valid: DataFrame
    quarantined: DataFrame


def validate_rating_rows(ratings: DataFrame) -> ValidatedRatings:
    """Split rows into valid ones and failures tagged with the first failed rule."""
    reason = (
        F.when(F.col("user_id").isNull(), "missing_user")
        .when(F.col("rating").isNull(), "missing_rating")
        .when(~valid_rating(), "bad_rating")
    )
    tagged = ratings.select(*RATING_COLUMNS, reason.alias("reason"))
    return ValidatedRatings(
        valid=tagged.where(F.col("reason").isNull()).drop("reason"),
        quarantined=tagged.where(F.col("reason").isNotNull()),
    )


def validate_ratings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write valid ratings and quarantined failures; return the failures."""
    out = out_dir or fresh_folder(spark, "validated-ratings")
    checked = validate_rating_rows(load_ratings(spark, tables_dir))
    write_table(checked.valid, f"{out}/valid")
    write_table(checked.quarantined, f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


VALIDATE_RATINGS_SQL = f"""
SELECT movie_id, rating, user_id, rated_at,
       CASE WHEN user_id IS NULL THEN 'missing_user'
            WHEN rating IS NULL THEN 'missing_rating'
            ELSE 'bad_rating' END AS reason
FROM movie_ratings WHERE user_id IS NULL OR rating IS NULL OR NOT ({VALID_SQL})
"""


# --- current rating per user and movie ----------------------------------------

CURRENT_KEYS = ["user_id", "movie_id"]
CURRENT_ORDER = ["rated_at", "rating"]


def current_rank() -> F.Column:
    """(rated_at, rating) ordering as one 64-bit key for valid ratings.

    Wall-clock microseconds times 16 plus twice the rating (2..10), so a
    later time wins and, at equal times, the higher rating.
    """
    return wall_clock_micros("rated_at") * 16 + (F.col("rating") * 2).cast("long")


def valid_events(ratings: DataFrame) -> DataFrame:
    """Rows with a user and a rating on the half-star grid."""
    return ratings.where(F.col("user_id").isNotNull() & valid_rating())


def merge_ratings(table_path: str, batch: DataFrame, batch_id: int | str) -> None:
    """Merge a batch of rating events into the current-rating table.

    Invalid rows are ignored.  Re-merging a batch under the same id replaces
    it, so n_events counts every input row exactly once.
    """
    merge_batch(
        table_path, valid_events(batch), batch_id, CURRENT_KEYS, CURRENT_ORDER, ["rating"], "n_events", current_rank()
    )


def compact_ratings(spark: SparkSession, table_path: str, new_path: str) -> None:
    """Fold every merged batch of the current-rating table into one base partition at ``new_path``."""
    compact_table(spark, table_path, new_path, CURRENT_KEYS, CURRENT_ORDER, ["rating"], "n_events", current_rank())


def current_ratings(spark: SparkSession, table_path: str, with_counts: bool = True) -> DataFrame:
    """Each user's current rating of each movie: latest rated_at, higher rating on ties."""
    return current_table(
        spark, table_path, CURRENT_KEYS, CURRENT_ORDER, ["rating"], "n_events" if with_counts else None,
        current_rank(),
    )


def ratings_current_upsert(
    spark: SparkSession, tables_dir: str, table_path: str | None = None, batch_id: str = "movie_ratings"
) -> DataFrame:
    """Merge the rating table into the current-rating table and return that table."""
    path = table_path or fresh_folder(spark, "current-ratings")
    merge_ratings(path, load_ratings(spark, tables_dir), batch_id)
    return current_ratings(spark, path)


RATINGS_CURRENT_UPSERT_SQL = f"""
SELECT user_id, movie_id, arg_max(rating, (rated_at, rating)) AS rating, max(rated_at) AS rated_at,
       count(*) AS n_events
FROM movie_ratings WHERE user_id IS NOT NULL AND {VALID_SQL}
GROUP BY user_id, movie_id
"""


# --- recommender ------------------------------------------------------------


def factorisation_input(ratings: DataFrame) -> DataFrame:
    """Valid ratings reduced to the latest per (user, movie), higher rating on ties."""
    return latest_per_key(valid_events(ratings), CURRENT_KEYS, CURRENT_ORDER, ["rating"], None, current_rank())


def held_out_predictions(ratings: DataFrame, seed: int = 42) -> HeldOutPredictions:
    """Split pairs 80/20 by a seeded hash, factorise the 80, predict the 20.

    The deduplicated pairs feed the split cut, the fit and the scoring, so
    they are checkpointed once to the shared checkpoint folder; that also
    cuts the lineage before the iterative solver.
    """
    ensure_checkpoint_dir(ratings.sparkSession)
    data = factorisation_input(ratings).select("user_id", "movie_id", "rating").checkpoint(eager=True)
    train, test = quantile_split(data, seed, CURRENT_KEYS, 0.8)
    return fit_and_predict(train, test, "user_id", "movie_id", "rating", seed)


def ratings_als_predictions(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Predicted rating of every held-out user-movie pair (null for cold pairs)."""
    result = held_out_predictions(load_ratings(spark, tables_dir), seed)
    return result.predictions.select("user_id", "movie_id", "rating", "prediction")


def movie_recommender(
    spark: SparkSession, tables_dir: str, seed: int = 42, out_dir: str | None = None
) -> DataFrame:
    """Ranked held-out movies of the user with the most scorable test rows.

    RMSE, test pairs and those without a prediction go to ``<out>/holdout``.
    """
    result = held_out_predictions(load_ratings(spark, tables_dir), seed)
    holdout = metric_table(spark, {"rmse": result.rmse, "n_test": result.n_test, "n_cold": result.n_cold})
    write_table(holdout, f"{out_dir or fresh_folder(spark, 'recommender')}/holdout")
    return rank_top_user(result.scorable, "user_id", "movie_id").select(
        "user_id", "movie_id", "prediction", "rank"
    )
