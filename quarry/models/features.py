"""Feature stages: category indices, one-hot vectors, assembly and scaling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import (
    OneHotEncoder,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
    VectorIndexer,
)
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def frequency_index(df: DataFrame, col: str, index_col: str = "index", count_col: str = "n") -> DataFrame:
    """One row per distinct value of ``col`` with its count and frequency index.

    Index 0 is the most frequent value; ties go to the smaller value in
    binary order, as ``StringIndexer(stringOrderType='frequencyDesc')``
    assigns them.  The window runs over the distinct values only, which is
    the size of the category dictionary a model would hold anyway.
    """
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias(count_col))
    order = Window.orderBy(F.col(count_col).desc(), F.col(col).asc())
    return counts.withColumn(index_col, (F.row_number().over(order) - 1).cast("double"))


def string_indexer(inputs: Sequence[str], outputs: Sequence[str], handle_invalid: str = "error") -> StringIndexer:
    """Frequency-ordered category indexer for several columns in one pass."""
    return StringIndexer(
        inputCols=list(inputs),
        outputCols=list(outputs),
        stringOrderType="frequencyDesc",
        handleInvalid=handle_invalid,
    )


def one_hot(inputs: Sequence[str], outputs: Sequence[str], drop_last: bool = True) -> OneHotEncoder:
    """Sparse one-hot vectors; with ``drop_last`` the last category is all zeros."""
    return OneHotEncoder(inputCols=list(inputs), outputCols=list(outputs), dropLast=drop_last)


def assembler(inputs: Sequence[str], output: str = "features", handle_invalid: str = "error") -> VectorAssembler:
    """Concatenate numeric and vector columns, in order, into one vector."""
    return VectorAssembler(inputCols=list(inputs), outputCol=output, handleInvalid=handle_invalid)


def std_scaler(input_col: str, output_col: str) -> StandardScaler:
    """Divide by the sample standard deviation without centring (constant -> 0)."""
    return StandardScaler(inputCol=input_col, outputCol=output_col, withStd=True, withMean=False)


def vector_indexer(input_col: str, output_col: str, max_categories: int = 20) -> VectorIndexer:
    """Mark vector slots with at most ``max_categories`` values as categorical."""
    return VectorIndexer(inputCol=input_col, outputCol=output_col, maxCategories=max_categories)
