"""Ratings rolled up by the genres of the movie catalogue.

Input tables ``movie_ratings`` and ``movies``.  One movie may hold a large share
of all ratings, so they are counted per movie before the catalogue joins, and
the movie's raters spread over several copies of its catalogue row.  The number
of tasks that look up genres follows the number of ratings, so that each holds
the raters of a bounded number of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.ratings import load_ratings, valid_rating
from quarry.sources import read_table

#: Copies of a movie's genres for its raters to meet.
SPREAD = 16
#: Ratings whose genres one task looks up, about.
RATINGS_A_TASK = 250_000


def movie_genres(movies: DataFrame) -> DataFrame:
    """The distinct genres of each movie; a movie without any has none."""
    genres = F.array_distinct(F.filter("genres", lambda g: g.isNotNull()))
    return movies.select("movie_id", "title", genres.alias("genres"))


def genre_report(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Valid ratings, their mean, movies and raters of each genre, and its most rated movie.

    A rating counts once in each genre of its movie, and under a null genre if
    the movie has none or isn't listed.
    """
    valid = ratings.where(valid_rating())
    catalogue = movie_genres(movies)
    per_movie = valid.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("stars"))
    listed = per_movie.join(catalogue, "movie_id", "left").select("movie_id", "n", "stars", "title", F.explode_outer("genres").alias("genre"))
    top = F.max_by(F.struct("movie_id", "title"), F.struct("n", -F.col("movie_id")))
    totals = listed.groupBy("genre").agg(
        F.sum("n").alias("n_ratings"),
        (F.sum("stars") / F.sum("n")).alias("mean_rating"),
        F.count(F.lit(1)).alias("n_movies"),
        top.alias("top"),
    )
    # Both sides are dealt out alike, by keys of the same type, so that the join doesn't shuffle them again.
    tasks = 1 + ratings.count() // RATINGS_A_TASK
    copy = F.pmod("user_id", F.lit(SPREAD)).cast("int")
    raters = valid.where("user_id IS NOT NULL").select(F.col("movie_id").cast("bigint").alias("movie_id"), "user_id")
    raters = raters.repartition(tasks, "movie_id", copy)
    copies = catalogue.select(
        F.col("movie_id").cast("bigint").alias("_movie_id"), "genres", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("_copy")
    ).repartition(tasks, "_movie_id", "_copy")
    # Merged, since a catalogue that is small enough to broadcast isn't with all its copies.
    met = (F.col("movie_id") == F.col("_movie_id")) & (copy == F.col("_copy"))
    users = raters.join(copies.hint("merge"), met, "left").select("user_id", F.explode_outer("genres").alias("genre"))
    users = users.distinct().groupBy("genre").agg(F.count("user_id").alias("n_users"))
    return (
        totals.join(users.withColumnRenamed("genre", "_genre"), F.col("genre").eqNullSafe(F.col("_genre")), "left")
        .select(
            "genre", "n_ratings", "mean_rating", "n_movies", F.coalesce("n_users", F.lit(0)).alias("n_users"),
            F.col("top.movie_id").alias("top_movie_id"), F.col("top.title").alias("top_title"),
        )
    )


def movie_genre_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movie ratings rolled up by genre."""
    return genre_report(load_ratings(spark, tables_dir), read_table(spark, tables_dir, "movies"))


MOVIE_GENRE_REPORT_SQL = """
WITH g AS (
    SELECT movie_id, title, CASE WHEN len(g) > 0 THEN g ELSE [NULL] END AS genres
    FROM (SELECT *, list_distinct(list_filter(genres, lambda x: x IS NOT NULL)) AS g FROM movies)
), r AS (
    SELECT r.movie_id, user_id, rating, title, unnest(coalesce(g.genres, [NULL])) AS genre
    FROM movie_ratings r LEFT JOIN g ON g.movie_id = r.movie_id
    WHERE rating BETWEEN 1 AND 5 AND rating * 2 = floor(rating * 2)
), m AS (SELECT genre, movie_id, any_value(title) AS title, count(*) AS n FROM r GROUP BY genre, movie_id),
t AS (SELECT genre, arg_min(struct_pack(movie_id, title), (-n, movie_id)) AS top FROM m GROUP BY genre)
SELECT r.genre, count(*) AS n_ratings, avg(rating) AS mean_rating, count(DISTINCT r.movie_id) AS n_movies,
       count(DISTINCT user_id) AS n_users, any_value(t.top.movie_id) AS top_movie_id, any_value(t.top.title) AS top_title
FROM r JOIN t ON t.genre IS NOT DISTINCT FROM r.genre GROUP BY r.genre
"""
