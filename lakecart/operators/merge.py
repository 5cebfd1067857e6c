"""Keyed merges: keep the latest version of each record, apply status messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_latest(current: DataFrame, batch: DataFrame, key: str = "order_id", version: str = "drop_date") -> DataFrame:
    """Upsert ``batch`` into ``current``: one row per key, the one with the greatest version.

    Exact repeats collapse; among different rows tied on the greatest
    version the greatest whole row wins, so the result is the same whatever
    order drops are merged in and however often.  ``max`` of a struct is a
    partial aggregate: a key with many versions is reduced map-side.
    """
    cols = [c for c in current.columns]
    rest = [c for c in cols if c not in (key, version)]
    both = current.unionByName(batch.select(*cols))
    latest = both.groupBy(key).agg(F.max(F.struct(F.col(version), *[F.col(c) for c in rest])).alias("__row"))
    return latest.select(*[F.col(key) if c == key else F.col(f"__row.{c}").alias(c) for c in cols])


def latest_status(updates: DataFrame, key: str = "order_id") -> DataFrame:
    """Per order: the latest non-NULL status message by event time, then message id.

    Repeated message ids count once in ``updates``.
    """
    valid = updates.filter(F.col("order_status").isNotNull())
    return valid.groupBy(key).agg(
        F.max(F.struct("ts", "update_id", "order_status")).alias("__latest"),
        F.count_distinct("update_id").alias("updates"),
    ).select(
        key,
        F.col("__latest.order_status").alias("latest_status"),
        F.col("__latest.ts").alias("status_ts"),
        F.col("__latest.update_id").alias("latest_update_id"),
        "updates",
    )


def with_current_status(orders: DataFrame, updates: DataFrame, key: str = "order_id") -> DataFrame:
    """The orders with ``current_status``, ``status_ts`` and ``updates`` from their status messages.

    ``order_status`` stays as delivered, so merging a drop again finds it unchanged.
    Messages are reduced to one row per order before the join; messages for
    unknown orders fall out of the left join.
    """
    joined = orders.join(latest_status(updates, key), key, "left")
    return joined.select(
        *[F.col(c) for c in orders.columns],
        F.coalesce(F.col("latest_status"), F.col("order_status")).alias("current_status"),
        "status_ts",
        F.coalesce(F.col("updates"), F.lit(0)).cast("bigint").alias("updates"),
    )
