"""Retry-safe streaming sinks."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN = "batch_id"


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{BATCH_COLUMN}={batch_id}"


def update_log_writer(root: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each micro-batch's rows to its own folder.

    A retried batch overwrites its own folder, so the log holds every batch
    exactly once.  Read it with :func:`read_update_log`.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_folder(root, batch_id))

    return write


def read_update_log(spark: SparkSession, root: str, keys: Sequence[str]) -> DataFrame:
    """The latest row per key across all batches of an update log."""
    log = spark.read.parquet(root)
    cols = [c for c in log.columns if c not in (*keys, BATCH_COLUMN)]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col(BATCH_COLUMN)).alias("__row"))
    return latest.select(*keys, *[F.col(f"__row.{c}").alias(c) for c in cols])
