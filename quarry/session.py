"""Session-level helpers: where to keep durable intermediate data."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """Return the shared folder the cluster names for checkpoints.

    Durable intermediate tables (checkpoints, stream progress, job outputs
    that a query reads back) must live on storage every executor can reach,
    so this reads ``spark.checkpoint.dir`` from the session.  Only when the
    session names none and runs in local mode (a test session on one
    machine) is a private folder under the system temporary directory
    created and registered as the checkpoint dir; on a cluster a missing
    setting is an error rather than a machine-local fallback.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    context = _context(spark)
    current = context.getCheckpointDir() if context else None
    if current:
        return current.rstrip("/")
    if context is None or not context.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder on shared storage; jobs keep checkpoints, "
            "stream progress and outputs there"
        )
    import tempfile

    folder = tempfile.mkdtemp(prefix="quarry-")
    context.setCheckpointDir(folder)
    return folder


def _context(spark: SparkSession):
    """The session's SparkContext, or None for a remote (Spark Connect) session."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder to write to.

    A remote session has no local context to configure; its server reads
    ``spark.checkpoint.dir`` itself.
    """
    context = _context(spark)
    if context is not None and not context.getCheckpointDir():
        context.setCheckpointDir(work_root(spark))


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder below the shared work root for one job run."""
    return f"{work_root(spark)}/quarry/{label}-{uuid.uuid4().hex[:12]}"


__all__ = ["work_root", "ensure_checkpoint_dir", "fresh_folder"]
