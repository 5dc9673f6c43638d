"""Global ordering: consecutive positions without a single-partition window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import ensure_checkpoint_dir


def with_global_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Sort ``df`` globally and number the rows 1..N in that order.

    ``row_number()`` over an unpartitioned window would pull every row into
    one task.  Instead the sort range-partitions the rows; each row records
    its partition and its ``monotonically_increasing_id`` (consecutive inside
    a partition); the sorted rows are checkpointed to the shared checkpoint
    folder so both passes below see the same partitions; per-partition row
    counts (one row per partition, a size bounded by the partition count)
    become running offsets that are broadcast back.  The result keeps the
    sorted partitioning, so writing it produces files in position order.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ranked = (
        df.orderBy(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranked.groupBy("_pid")
        .agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
        .select("_pid", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    )
    position = F.col("_offset") + F.col("_mid") - F.col("_first") + 1
    return (
        ranked.join(F.broadcast(offsets), "_pid")
        .select(position.alias(name), *[F.col(c) for c in df.columns])
    )
