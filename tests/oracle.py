"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "people", "rep_sales", "gap_ledger", "stock_bars", "ships", "food_batches",
    "hack_sessions", "movie_ratings", "sms_messages", "passengers",
    "churn_accounts", "new_accounts", "stock_actions", "movies", "sms_inbox",
]


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    """Order rows by their values, with floats coarsened so tiny differences sort alike."""
    def coarse(v):
        if isinstance(v, float):
            return ("f", float(f"{v:.6g}"))
        if isinstance(v, tuple):
            return ("t", tuple(coarse(x) for x in v))
        return (type(v).__name__, v if v is not None else "")
    return repr(tuple(coarse(v) for v in row))


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_sort_key)


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-12)
    return a == b


def assert_same(spark_df, tables_dir: str, sql: str, rel: float = 1e-9) -> None:
    """Same columns, and the same rows as a multiset, floats equal within ``rel``."""
    cols, expected = duckdb_rows(tables_dir, sql)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    got = normalise([tuple(r) for r in spark_df.collect()])
    want = normalise(expected)
    assert len(got) == len(want), (len(got), len(want))
    mismatches = [(a, b) for a, b in zip(got, want) if not _close(a, b, rel)]
    assert not mismatches, mismatches[:5]


def assert_rows_close(got_rows, want_rows, rel: float = 1e-9) -> None:
    """Two row collections equal as multisets, floats equal within ``rel``."""
    got, want = normalise(got_rows), normalise(want_rows)
    assert len(got) == len(want), (len(got), len(want))
    mismatches = [(a, b) for a, b in zip(got, want) if not _close(a, b, rel)]
    assert not mismatches, mismatches[:5]
