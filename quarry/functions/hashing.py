"""Deterministic hash buckets for reproducible splits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_bucket(seed: int, *keys: str | Column, buckets: int = 100) -> Column:
    """Bucket 0..buckets-1 from the MD5 of ``"<seed>:<key1>:<key2>..."``.

    The first eight hexadecimal digits of the digest are read as an unsigned
    number and taken modulo ``buckets``.  The value depends only on the seed
    and the keys, never on partitioning or row order, so a split built on it
    is the same on every run and every cluster size.
    """
    parts = [F.lit(str(seed))] + [
        (F.col(k) if isinstance(k, str) else k).cast("string") for k in keys
    ]
    digest = F.md5(F.concat_ws(":", *parts))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % buckets).cast("int")
