"""Row predicates used by validation and filtering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def on_half_star_grid(col: str | Column, low: float = 1.0, high: float = 5.0) -> Column:
    """True for values in [low, high] that are a multiple of 0.5; false for null.

    Written as a plain conjunction so the range part reaches the Parquet scan
    as pushed filters; the leading null test makes the whole expression false
    (never null) for a missing value, so it can also be negated safely.  NaN
    compares above every number, so it fails the upper bound.
    """
    c = _c(col)
    doubled = c * 2
    return c.isNotNull() & (c >= low) & (c <= high) & (doubled == F.floor(doubled))


def is_missing(col: str | Column, numeric: bool = False) -> Column:
    """Null, or NaN for a numeric column."""
    c = _c(col)
    return c.isNull() | F.isnan(c) if numeric else c.isNull()
