"""Text column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def char_length(col: str | Column) -> Column:
    """Length in Unicode code points; trailing spaces count; null stays null."""
    return F.char_length(F.col(col) if isinstance(col, str) else col)


def normalised_label(col: str | Column) -> Column:
    """Class label with surrounding white space removed and lower-cased."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))
