"""What a task holds and what is shuffled stay bounded as the tables grow."""

import datetime as dt
import math
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from quarry.llm.divergence import _compare_paths
from quarry.llm.jaccard_join import COUNTERS, _describe, rank_classes, shingle_order
from quarry.llm.learning import ROWS_AT_A_TIME, fit_logistic
from quarry.llm.toxicity import learn_toxicity
from quarry.operators import profile, text
from quarry.operators.text import tf_idf_rows
from quarry.plans import genres, ratings
from quarry.streaming import ratings as rating_streams
from tests.test_plans import plan_text

RATINGS = "movie_id int, rating double, user_id int, rated_at timestamp_ntz"


def exchanged(df) -> list[str]:
    """The input columns of each shuffle."""
    parts = plan_text(df).split("\n\n")
    return [p.split("Input", 1)[1].split("\n")[0] for p in parts if ") Exchange\n" in p and "Input" in p]


def test_finished_days_are_not_gathered_in_one_task(spark, tmp_path, monkeypatch):
    plans = {}

    def write(df, path, **options):
        plans[path.split("/")[-2]] = plan_text(df)
        write_table(df, path, **options)

    write_table = rating_streams.write_table
    monkeypatch.setattr(rating_streams, "write_table", write)
    rows = [(1, 4.0, 1, dt.datetime(2017, m, 1)) for m in range(1, 6)]
    spark.createDataFrame(rows, RATINGS).write.parquet(str(tmp_path / "movie_ratings.parquet"))
    assert rating_streams.ratings_stream_daily_activity(spark, str(tmp_path), str(tmp_path / "work")).count() == 5
    assert "Coalesce" not in plans["finished"]


def test_genres_are_looked_up_by_a_number_of_tasks_that_follows_the_ratings(spark, monkeypatch):
    rows = spark.createDataFrame([(k % 3, 4.0, k) for k in range(20)], "movie_id int, rating double, user_id int")
    movies = spark.createDataFrame([(k, "t", ["a", "b"]) for k in range(2)], "movie_id int, title string, genres array<string>")
    monkeypatch.setattr(genres, "RATINGS_A_TASK", 3)
    report = genres.genre_report(rows, movies)
    assert "REPARTITION_BY_NUM" in plan_text(report) and "hashpartitioning(movie_id" in plan_text(report)
    assert {(r.genre, r.n_users) for r in report.collect()} == {("a", 14), ("b", 14), (None, 6)}


def test_raters_are_shuffled_once_to_meet_their_genres(spark, monkeypatch):
    rows = spark.createDataFrame([(k % 3, 4.0, k - 9 if k % 4 else None) for k in range(20)] * 2, "movie_id int, rating double, user_id int")
    movies = spark.createDataFrame([(k, "t", ["a", "b"]) for k in range(2)], "movie_id bigint, title string, genres array<string>")
    monkeypatch.setattr(genres, "RATINGS_A_TASK", 3)
    report = genres.genre_report(rows, movies)
    # The other shuffle has the distinct users of each genre.
    assert sum("user_id#" in i for i in exchanged(report)) == 2
    assert {(r.genre, r.n_ratings, r.n_users) for r in report.collect()} == {("a", 28, 10), ("b", 28, 10), (None, 12, 5)}


def test_texts_are_not_shuffled_with_their_terms(spark):
    texts = spark.createDataFrame([("lunch at noon",), ("lunch lunch",)], "text string")
    inputs = exchanged(tf_idf_rows(texts, "text"))
    assert inputs and not any("text#" in i and "term#" in i for i in inputs)


def test_terms_are_weighed_where_their_texts_are(spark, monkeypatch):
    monkeypatch.setattr(text, "TERMS_A_TASK", 2)
    rows = ["lunch at noon", "lunch lunch", "lunch lunch", None, "", "the", " Noon"] + [f"lunch {k}" for k in range(9)]
    texts = spark.createDataFrame([(t,) for t in rows], "text string")
    found = tf_idf_rows(texts, "text")
    assert not any("id#" in i and "term#" in i for i in exchanged(found))
    kept = {"lunch at noon": ["lunch", "noon"], "lunch lunch": ["lunch"] * 2, "": [""], "the": [], " Noon": ["", "noon"]}
    kept |= {f"lunch {k}": ["lunch", str(k)] for k in range(9)}
    df = Counter(term for t in rows for term in set(kept[t or ""]))
    expected = {(t, term): (n, n * math.log((len(rows) + 1) / (df[term] + 1))) for t, terms in kept.items() for term, n in Counter(terms).items()}
    result = found.collect()
    assert len(result) == len(expected)
    assert {(r.text, r.term): (r.tf, round(r.weight, 9)) for r in result} == {k: (n, round(w, 9)) for k, (n, w) in expected.items()}
    assert tf_idf_rows(texts.limit(0), "text").count() == 0


def test_large_tables_are_profiled_in_even_parts(spark, monkeypatch):
    rows = spark.createDataFrame([(k % 7, "x") for k in range(50)] + [(1, "x")] * 50, "n int, t string").coalesce(1)
    plain = profile.profile_table(rows, "t").collect()
    monkeypatch.setattr(profile, "ROWS_A_TASK", 10)
    dealt = profile._dealt_evenly(rows)
    sizes = [len(part) for part in dealt.rdd.glom().collect()]
    assert len(sizes) == 11 and max(sizes) < 30
    assert sorted(profile.profile_table(rows, "t").collect()) == sorted(plain)


def test_tables_stored_in_small_parts_are_not_dealt_out(spark, monkeypatch):
    rows = spark.range(100).repartition(5)
    monkeypatch.setattr(profile, "ROWS_A_TASK", 30)
    assert profile._dealt_evenly(rows) is rows
    assert profile._dealt_evenly(rows.coalesce(1)).rdd.getNumPartitions() == 4


def test_rows_are_told_apart_by_short_keys(spark):
    rows = spark.createDataFrame([(k % 40, "long " * 50, None) for k in range(60)] + [(None, None, 0.5)] * 2, "n int, t string, x double")
    keys = rows.select(F.octet_length(profile._row_key(rows)).alias("size"))
    assert {r["size"] for r in keys.collect()} == {16}
    assert {r.n_repeats for r in profile.profile_table(rows, "t").collect()} == {21}


def test_each_table_is_profiled_by_a_query_of_its_own(spark):
    tables = {"a": spark.range(3), "b": spark.createDataFrame([(None,), (" x",)], "t string"), "none": spark.range(0)}
    found = profile.profile_tables(tables)
    assert "Aggregate" not in plan_text(found)
    assert sorted(map(tuple, found.collect()), key=str) == [
        ("a", "id", 3, 0, 0, 3, None), ("b", "t", 2, 0, 1, 1, 1), ("none", "id", 0, 0, 0, 0, None),
    ]


def test_rerated_pairs_keep_time_and_rating_as_one_number(spark, tmp_path):
    early, late = dt.datetime(1969, 12, 31, 23, 59, 59, 999999), dt.datetime(2017, 1, 1)
    rows = [(1, 5.0, 1, early), (1, 1.5, 1, early), (1, 2.0, 1, late), (1, 4.5, 1, late), (1, 4.5, 1, late)]
    rows += [(2, 3.0, 1, None), (2, 4.0, 1, None), (2, 4.0, 1, None), (3, 3.0, 1, None), (3, 1.0, 1, late), (4, 1.0, 1, late)]
    spark.createDataFrame(rows, RATINGS).write.parquet(str(tmp_path / "movie_ratings.parquet"))
    found = ratings.rerated_pairs(spark, str(tmp_path))
    assert not any("rated_at" in i for i in exchanged(found))
    assert {tuple(r) for r in found.collect()} == {(1, 1, 4, 5.0, 4.5, True), (1, 2, 2, None, None, None), (1, 3, 2, 1.0, 1.0, False)}


def peak_mb(work) -> float:
    tracemalloc.start()
    try:
        work()
        return tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def test_comparing_many_sources_takes_little_memory():
    rng = np.random.default_rng(1)
    paths = [[{"no": int(k), "p": int(rng.integers(1, 9)) * 1000, "absent": 5} for k in np.flatnonzero(rng.random(40) < 0.7)] for _ in range(2000)]
    paths.sort(key=lambda path: [tuple(item.values()) for item in path])
    kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("no", "p", "absent")]))
    columns = {"lang": ["xx"] * len(paths), "path": pa.array(paths, kind), "times": pa.array([1] * len(paths), pa.int64())}
    batch = pa.RecordBatch.from_pydict(columns)
    assert peak_mb(lambda: list(_compare_paths(iter([batch])))) < 50


def test_ranking_shingles_copies_their_counters_once():
    counts = np.random.default_rng(1).poisson(5, COUNTERS).astype(float)
    counts[:3000] += 900
    assert peak_mb(lambda: rank_classes(counts)) < 1.5 * counts.nbytes / 1e6
    classes, length = rank_classes(counts)
    assert (classes[:3000] > 30).all() and not classes[3000:].any() and 0.9 < length < 1.1


def driver_peak(work) -> int:
    """Most bytes that Python held here at a time, apart from what the tasks held."""
    tracemalloc.start()
    try:
        work()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_driver_gets_ranks_of_shingles_not_their_counters(spark):
    texts = spark.createDataFrame([(k, f"a b c d e {k}") for k in range(20)], "_id long, _text string")
    described = texts.mapInArrow(_describe(5), "_id long, size long, print long, data binary, segment int")
    shingle_order(described, 80)
    # The counters alone take eight bytes each.
    assert driver_peak(lambda: shingle_order(described, 80)) < 8 * COUNTERS


def test_driver_gets_the_toxicity_model_not_the_words(spark):
    words = F.concat_ws(" ", F.transform(F.sequence(F.lit(1), F.lit(4000)), lambda k: F.concat(F.lit("w"), k * 1000 + F.col("id"))))
    docs = spark.range(400).select(F.col("id").alias("doc_id"), words.alias("text"))
    labels = spark.range(400).select(F.col("id").alias("doc_id"), (F.col("id") % 2).cast("int").alias("toxic"))
    learn_toxicity(docs.limit(5), labels, F.lit(True))
    # The texts have 1.6 million distinct words, with hashes of eight bytes.
    assert driver_peak(lambda: learn_toxicity(docs, labels, F.lit(True))) < 4_000_000


def test_logistic_fit_reads_small_integers_a_few_rows_at_a_time():
    rng = np.random.default_rng(5)
    features = rng.integers(0, 2, (20 * ROWS_AT_A_TIME + 7, 60), np.uint8)
    labels = (features[:, 0] + rng.random(len(features)) > 1.2).astype(float)
    found = []
    assert driver_peak(lambda: found.append(fit_logistic(features, labels, 1e-3))) < 4 * features.size
    np.testing.assert_allclose(found[0], fit_logistic(features.astype(float), labels, 1e-3), atol=1e-4)
