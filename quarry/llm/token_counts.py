"""Exact token counts of whole texts by batched rank merging."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.tokens import TokenIds, vocabulary_path


def token_count(text: Column, tokenizer_path: str | None = None) -> Column:
    """Number of tokens of a text column; null and empty texts have none.

    Every task merges the words that it hasn't met before in batches, each
    word's lowest-ranked pair at the same time, and remembers the surviving
    symbols' number.  Counts equal those of the tokenizer library without
    begin, end or added special tokens; special strings inside a text count
    as one token each.
    """
    path = vocabulary_path(tokenizer_path)

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = TokenIds(path)
        for texts in batches:
            yield pa.array(encoder.counts(texts))

    return count(text)


def count_tokens(
    docs: DataFrame, text: str = "text", limit: int = 2048, tokenizer_path: str | None = None
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` to every row.

    Rows are neither dropped nor merged, so repeated rows stay repeated; an
    empty table gives an empty result.  Columns of these names are replaced.
    """
    return (
        docs.withColumn("n_bytes", F.octet_length(F.coalesce(text, F.lit(""))).cast("long"))
        .withColumn("n_tokens", token_count(F.col(text), tokenizer_path))
        .withColumn("over_limit", F.col("n_tokens") > limit)
    )
