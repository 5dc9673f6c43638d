"""Typed table summaries: one aggregation pass, then one row per column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from quarry.functions import formatted, whole_number


def _is_numeric(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, NumericType)


def describe_table(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Count, mean, sample stddev, min and max of each column, one row per column.

    Unlike ``DataFrame.describe`` the statistics keep their types: ``n`` is a
    bigint and ``mean``/``stddev`` are doubles (null for text).  Extremes are
    returned as text so numeric and text columns share one schema; a numeric
    extreme prints as the column's own value would (integers without a decimal
    point), text extremes compare by binary order.  Every statistic of every
    column comes from a single aggregation, so the table is scanned once.
    """
    names = list(cols) if cols is not None else list(df.columns)
    aggs: list[Column] = []
    for i, name in enumerate(names):
        c = F.col(name)
        numeric = _is_numeric(df, name)
        aggs += [
            F.count(c).alias(f"n{i}"),
            (F.avg(c) if numeric else F.lit(None).cast("double")).alias(f"mean{i}"),
            (F.stddev_samp(c) if numeric else F.lit(None).cast("double")).alias(f"sd{i}"),
            F.min(c).cast("string").alias(f"lo{i}"),
            F.max(c).cast("string").alias(f"hi{i}"),
        ]
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("column"),
                F.col(f"n{i}").alias("n"),
                F.col(f"mean{i}").alias("mean"),
                F.col(f"sd{i}").alias("stddev"),
                F.col(f"lo{i}").alias("min_value"),
                F.col(f"hi{i}").alias("max_value"),
            )
            for i, name in enumerate(names)
        ]
    )
    return df.agg(*aggs).select(F.inline(rows))


def formatted_summary(
    df: DataFrame,
    decimal_cols: Sequence[str],
    integer_cols: Sequence[str],
    keys: Sequence[str] = (),
    places: int = 2,
    label: str = "statistic",
) -> DataFrame:
    """count/mean/stddev/min/max per ``keys`` for display.

    Decimal columns, their count included, are text with ``places`` decimals
    and thousands separators; integer columns are whole numbers (truncated,
    never rounded up).  NaN counts as null.  Output: ``keys``, the statistic's
    name as ``label`` and one column per measure.
    """
    measures = list(decimal_cols) + list(integer_cols)
    stats = {
        "count": F.count,
        "mean": F.avg,
        "stddev": F.stddev_samp,
        "min": F.min,
        "max": F.max,
    }
    def present(m: str) -> Column:
        c = F.col(f"`{m}`")
        return F.when(~F.isnan(c), c) if df.schema[m].dataType.typeName() in ("double", "float") else c

    aggs = [fn(present(m)).alias(f"{s}__{m}") for s, fn in stats.items() for m in measures]
    grouped = df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)

    def render(stat: str, m: str) -> Column:
        value = F.col(f"{stat}__{m}")
        if m in integer_cols:
            return whole_number(value)
        return formatted(value.cast("double"), places)

    rows = F.array(
        *[
            F.struct(F.lit(s).alias(label), *[render(s, m).alias(m) for m in measures])
            for s in stats
        ]
    )
    return grouped.select(*keys, F.inline(rows))


__all__ = ["describe_table", "formatted_summary"]
