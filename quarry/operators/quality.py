"""Rule-based validation: tag each row with the first rule it breaks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_failure(rules: Sequence[tuple[str, Column]]) -> Column:
    """Name of the first rule whose predicate is true, or null when none is.

    A predicate that evaluates to null does not count as a failure, so rules
    should test for null explicitly where a missing value must fail.
    """
    expr = None
    for name, failed in rules:
        cond = F.coalesce(failed, F.lit(False))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def split_by_rules(df: DataFrame, rules: Sequence[tuple[str, Column]], reason_col: str = "reason") -> tuple[DataFrame, DataFrame]:
    """(valid rows, failing rows with ``reason_col``) in one pass over ``df``."""
    tagged = df.withColumn(reason_col, first_failure(rules))
    return (
        tagged.where(F.col(reason_col).isNull()).drop(reason_col),
        tagged.where(F.col(reason_col).isNotNull()),
    )
