"""Missing-value handling: drop rules, constant fills and mean imputation.

Spark's ``na.drop`` and ``na.fill`` count NaN as missing, as these helpers do.
The mean used for imputation is a scalar subquery, so the whole operator is
one lazy plan: no value is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Keep rows with no missing value (in ``subset`` when given)."""
    return df.na.drop(how="any", subset=list(subset) if subset else None)


def drop_below_threshold(df: DataFrame, present: int, subset: Sequence[str] | None = None) -> DataFrame:
    """Keep rows with at least ``present`` non-missing values."""
    return df.na.drop(thresh=present, subset=list(subset) if subset else None)


def drop_empty(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows in which every value is missing."""
    return df.na.drop(how="all", subset=list(subset) if subset else None)


def fill_constant(df: DataFrame, value, subset: Sequence[str] | None = None) -> DataFrame:
    """Fill missing values of every column of the value's type, or of ``subset``."""
    return df.na.fill(value, list(subset) if subset else None)


def mean_of_present(df: DataFrame, col: str) -> Column:
    """Mean of the non-null, non-NaN values of ``col`` as a scalar subquery."""
    c = F.col(col).cast("double")
    return df.select(F.avg(F.when(~F.isnan(c), c)).alias("_m")).scalar()


def impute_mean(df: DataFrame, cols: Sequence[str], flag_suffix: str | None = None) -> DataFrame:
    """Replace null or NaN in numeric ``cols`` by the mean of the present values.

    Columns widen to double so a fractional mean is not truncated.  A column
    with no present value stays null.  With ``flag_suffix`` a boolean column
    ``<col><suffix>`` marks the filled rows.
    """
    out = df
    for col in cols:
        if not isinstance(df.schema[col].dataType, NumericType):
            raise TypeError(f"column {col!r} is not numeric")
        c = F.col(col).cast("double")
        missing = c.isNull() | F.isnan(c)
        if flag_suffix:
            out = out.withColumn(f"{col}{flag_suffix}", missing)
        out = out.withColumn(col, F.when(missing, mean_of_present(df, col)).otherwise(c))
    return out
