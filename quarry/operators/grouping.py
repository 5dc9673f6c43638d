"""Aggregates chosen by a column-to-function map."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_FUNCTIONS = {
    "count": F.count,
    "sum": F.sum,
    "avg": F.avg,
    "mean": F.avg,
    "min": F.min,
    "max": F.max,
    "stddev": F.stddev_samp,
    "count_distinct": F.count_distinct,
}


def aggregate_by_spec(df: DataFrame, spec: Mapping[str, str], keys: Sequence[str] = ()) -> DataFrame:
    """Aggregate each column of ``spec`` with its named function, per ``keys`` or overall.

    Output columns are named ``<function>_<column>``; all aggregates run in
    one grouped aggregation with a map-side partial step.
    """
    aggs = []
    for col, fn in spec.items():
        if fn not in _FUNCTIONS:
            raise ValueError(f"unknown aggregate {fn!r}; choose from {sorted(_FUNCTIONS)}")
        aggs.append(_FUNCTIONS[fn](F.col(col)).alias(f"{fn}_{col}"))
    return df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)
