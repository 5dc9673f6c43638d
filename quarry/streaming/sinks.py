"""Replay-safe stream sinks and a helper to run a stream over available data."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from quarry.operators.merge import merge_batch


def keyed_merge(
    table_path: str,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    count_col: str | None = None,
    rank: Column | None = None,
) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function merging each micro-batch into a keyed table.

    The micro-batch id names the stored partition, so Spark's replay of a
    batch after a failure overwrites its own earlier attempt.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        merge_batch(table_path, batch, batch_id, keys, order, values, count_col, rank)

    return write


def latest_state_merge(table_path: str, keys: Sequence[str], values: Sequence[str]) -> Callable[[DataFrame, int], None]:
    """Merge update-mode aggregate rows: the row of the latest micro-batch wins.

    In update mode each emitted row carries the key's full aggregate so far,
    so the newest row per key is the current value.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        stamped = batch.withColumn("_epoch", F.lit(int(batch_id)))
        merge_batch(table_path, stamped, batch_id, keys, ["_epoch"], values, None)

    return write


def run_available(writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Process everything available now, in as many micro-batches as the source
    limits allow, then stop; progress is kept in ``checkpoint``."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query
