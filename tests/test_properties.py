"""Property checks of column functions against plain Python, over generated batches."""

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quarry.functions import on_half_star_grid

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def py_valid(x):
    return x is not None and not math.isnan(x) and 1 <= x <= 5 and (x * 2) == math.floor(x * 2)


ratings = st.one_of(
    st.none(),
    st.sampled_from([0.0, 0.5, 1.0, 1.5, 3.3, 4.5, 5.0, 5.5, -1.0, 10.0, float("nan")]),
    st.floats(min_value=-10, max_value=10, allow_nan=False),
)


@SETTINGS
@given(values=st.lists(ratings, min_size=1, max_size=40))
def test_half_star_grid_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "rating double")
    got = [r[0] for r in df.select(on_half_star_grid("rating")).collect()]
    assert got == [py_valid(v) for v in values]


times = st.datetimes(min_value=dt.datetime(1900, 1, 1), max_value=dt.datetime(2200, 12, 31))


@SETTINGS
@given(seed=st.integers(min_value=0, max_value=10**6), keys=st.lists(st.integers(min_value=-(2**62), max_value=2**62), min_size=1, max_size=40))
def test_hash_bucket_matches_python_md5(spark, seed, keys):
    import hashlib

    from quarry.functions import hash_bucket

    df = spark.createDataFrame([(k,) for k in keys], "k bigint")
    got = [r[0] for r in df.select(hash_bucket(seed, "k")).collect()]
    want = [int(hashlib.md5(f"{seed}:{k}".encode()).hexdigest()[:8], 16) % 100 for k in keys]
    assert got == want
