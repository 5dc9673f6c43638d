"""Rating jobs on a table where one movie holds a third of all rows."""

import datetime as dt
import random

import pytest

from quarry.operators.text import english_stop_words
from quarry.plans import messages, ratings, sales
from tests.oracle import assert_same


@pytest.fixture(scope="module")
def skewed_dir(spark, tmp_path_factory):
    rng = random.Random(3)
    base = dt.datetime(2016, 1, 1)
    grid = [1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0]
    rows = []
    for i in range(30000):
        movie = 1 if i % 3 == 0 else rng.randint(2, 400)
        user = None if i % 997 == 0 else rng.randint(1, 2000)
        rating = rng.choice(grid) if i % 501 else rng.choice([0.0, 3.3, 7.0, None])
        at = base + dt.timedelta(seconds=rng.randint(0, 3 * 365 * 86400))
        rows.append((movie, rating, user, at))
    rows += rows[:600]  # exact repeats
    folder = tmp_path_factory.mktemp("skewed")
    df = spark.createDataFrame(rows, "movie_id int, rating double, user_id int, rated_at timestamp_ntz")
    df.repartition(6).write.parquet(str(folder / "movie_ratings.parquet"))
    return str(folder)


@pytest.mark.parametrize(
    "job,sql",
    [
        (ratings.movie_rating_stats, ratings.MOVIE_RATING_STATS_SQL),
        (ratings.rerated_pairs, ratings.RERATED_PAIRS_SQL),
        (ratings.rating_baseline_rmse, ratings.RATING_BASELINE_RMSE_SQL),
        (ratings.ratings_current_upsert, ratings.RATINGS_CURRENT_UPSERT_SQL),
        (ratings.distinct_raters, ratings.DISTINCT_RATERS_SQL),
        (ratings.most_rated_movies, ratings.MOST_RATED_MOVIES_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_hot_movie(spark, skewed_dir, job, sql):
    assert_same(job(spark, skewed_dir), skewed_dir, sql)


@pytest.fixture(scope="module")
def skewed_sales_dir(spark, tmp_path_factory):
    rng = random.Random(5)
    codes = ["ACME", "BOLT", "CRUX", "DYNA", "EPIC"]
    rows = []
    for i in range(9000):
        company = "ACME" if i % 3 == 0 else rng.choice(codes[1:])
        if i % 211 == 0:
            company = " " + company + "  "  # padded code, same company after trimming
        person = None if i % 307 == 0 else f"rep{rng.randint(1, 60)}"
        sales = None if i % 199 == 0 else round(rng.uniform(1, 5000), rng.choice([0, 2]))
        rows.append((company, person, sales))
    rows += rows[:300]
    folder = tmp_path_factory.mktemp("skewed_sales")
    spark.createDataFrame(rows, "company string, person string, sales double").repartition(5).write.parquet(
        str(folder / "rep_sales.parquet")
    )
    return str(folder)


@pytest.mark.parametrize(
    "job,sql",
    [
        (sales.company_sales_report, sales.COMPANY_SALES_REPORT_SQL),
        (sales.sales_share_by_company, sales.SALES_SHARE_BY_COMPANY_SQL),
        (sales.largest_sales, sales.LARGEST_SALES_SQL),
        (sales.sales_sorted, sales.SALES_SORTED_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_hot_company(spark, skewed_sales_dir, job, sql):
    assert_same(job(spark, skewed_sales_dir), skewed_sales_dir, sql)


@pytest.fixture(scope="module")
def skewed_messages_dir(spark, tmp_path_factory):
    rng = random.Random(9)
    # made-up messages; one campaign text is a third of the corpus
    campaign = "WIN a FREE prize now, claim at once"
    words = ["hi", "see", "you", "later", "call", "me", "ok", "the", "lunch", "soon", "free"]
    rows = []
    for i in range(6000):
        if i % 3 == 0:
            rows.append(("spam" if i % 9 else "ham", campaign))
        else:
            text = " ".join(rng.choice(words) for _ in range(rng.randint(0, 8)))
            rows.append((rng.choice(["ham", "Ham", "spam ", "ham"]), None if i % 401 == 0 else text))
    folder = tmp_path_factory.mktemp("skewed_messages")
    spark.createDataFrame(rows, "class string, text string").repartition(4).write.parquet(
        str(folder / "sms_messages.parquet")
    )
    return str(folder)


@pytest.mark.parametrize(
    "job,sql",
    [
        (messages.dedupe_sms_corpus, messages.DEDUPE_SMS_CORPUS_SQL),
        (messages.conflicting_message_labels, messages.CONFLICTING_MESSAGE_LABELS_SQL),
        (messages.spam_keyword_f1, messages.SPAM_KEYWORD_F1_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_hot_text(spark, skewed_messages_dir, job, sql):
    assert_same(job(spark, skewed_messages_dir), skewed_messages_dir, sql)


def test_hot_text_tf_idf(spark, skewed_messages_dir):
    import math
    from collections import Counter

    rows = spark.read.parquet(f"{skewed_messages_dir}/sms_messages.parquet").collect()
    stop = {w.lower() for w in english_stop_words()}
    n = len(rows)
    df, per_text = Counter(), {}
    for r in rows:
        text = r.text or ""
        kept = [t for t in (text.lower().split(" ") if text else [""]) if t not in stop]
        while len(kept) > 1 and kept[-1] == "":
            kept.pop()
        df.update(set(kept))
        per_text[text] = Counter(kept)
    got = {(r.text, r.term): (r.tf, r.weight) for r in messages.sms_tf_idf(spark, skewed_messages_dir).collect()}
    want = {
        (text, term): (tf, tf * math.log((n + 1) / (df[term] + 1)))
        for text, counts in per_text.items()
        for term, tf in counts.items()
    }
    assert set(got) == set(want)
    for k, (tf, w) in want.items():
        assert got[k][0] == tf and math.isclose(got[k][1], w, rel_tol=1e-9, abs_tol=1e-12)


@pytest.fixture(scope="module")
def copied_bars_dir(spark, tmp_path_factory):
    rng = random.Random(11)
    rows = []
    start = dt.date(2012, 1, 2)
    for symbol in ["AAAA", "BBBB", "CCCC"]:
        price = 50.0
        for d in range(700):
            day = start + dt.timedelta(days=d)
            price = max(1.0, price + rng.uniform(-2, 2))
            high, low = price + rng.uniform(0, 2), price - rng.uniform(0, 2)
            close = None if d % 97 == 0 else round(rng.uniform(low, high), 2)
            volume = None if d % 89 == 0 else rng.randint(0, 10**6)
            rows.append((symbol, day, round(price, 2), round(high, 2), round(low, 2), close, volume, close or price))
    rows += [rows[10]] * (len(rows) // 2)  # one bar copied until it is a third of the table
    folder = tmp_path_factory.mktemp("copied_bars")
    schema = "symbol string, date date, open double, high double, low double, close double, volume bigint, adj_close double"
    spark.createDataFrame(rows, schema).repartition(6).write.parquet(str(folder / "stock_bars.parquet"))
    return str(folder)


def test_streams_on_a_folder_table(spark, skewed_dir):
    from quarry.streaming import ratings as rstream

    assert_same(rstream.ratings_stream_movie_stats(spark, skewed_dir), skewed_dir, rstream.RATINGS_STREAM_MOVIE_STATS_SQL)
    assert_same(rstream.ratings_stream_current(spark, skewed_dir), skewed_dir, rstream.RATINGS_STREAM_CURRENT_SQL)
