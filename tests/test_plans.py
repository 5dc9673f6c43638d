"""Physical-plan properties of the batch jobs: no cross joins, pruned and filtered scans."""

import contextlib
import io

import pytest

from quarry.__main__ import available_jobs

BATCH_JOBS = {name: fn for name, fn in available_jobs().items() if fn.__module__.startswith("quarry.plans.")}


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", sorted(BATCH_JOBS))
def test_no_cross_join(spark, sf_small, name):
    text = plan_text(BATCH_JOBS[name](spark, sf_small))
    assert "CartesianProduct" not in text
    assert "BroadcastNestedLoopJoin" not in text


@pytest.mark.parametrize(
    "name,read_schema,pushed",
    [
        ("ratings_by_hour", "struct<rating:double,rated_at:timestamp_ntz>", None),
        ("yearly_mean_rating", "struct<rating:double,rated_at:timestamp_ntz>", "GreaterThanOrEqual(rating,1.0)"),
        ("movie_rating_stats", "struct<movie_id:int,rating:double,user_id:int>", "LessThanOrEqual(rating,5.0)"),
        ("user_activity", "struct<movie_id:int,user_id:int,rated_at:timestamp_ntz>", "IsNotNull(user_id)"),
    ],
)
def test_scan_is_pruned_and_filtered(spark, sf_small, name, read_schema, pushed):
    text = plan_text(BATCH_JOBS[name](spark, sf_small))
    if read_schema:
        assert f"ReadSchema: {read_schema}" in text
    if pushed:
        assert pushed in text


def test_hot_key_groupings_aggregate_before_the_shuffle(spark, sf_small):
    text = plan_text(BATCH_JOBS["movie_rating_stats"](spark, sf_small))
    first_exchange = text.index("Exchange")
    assert "HashAggregate" in text[:first_exchange]


def test_rerated_pairs_drops_copies_before_the_shuffle(spark, sf_small):
    text = plan_text(BATCH_JOBS["rerated_pairs"](spark, sf_small))
    assert "HashAggregate" in text[: text.index("Exchange")]
    assert sum(1 for line in text.splitlines() if line.startswith("(") and " Exchange" in line) == 2
    assert "SortAggregate" not in text
