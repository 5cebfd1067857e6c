"""Upkeep jobs over the curated orders: replaying fixed rejects and staged publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakecart.jobs.common import RUN_TS, load
from lakecart.jobs.orders import SCORED_ORDERS_CTE, scored_orders
from lakecart.operators.orders import orders_accepted, orders_rejected
from lakecart.plans import upkeep
from lakecart.plans.curation import read_curated
from lakecart.schemas import RAW_ORDER_COLUMNS
from lakecart.session import work_dir
from lakecart.sources.sinks import append_batch

_FIXED_RAW = ", ".join(
    "CASE WHEN tax IS NULL AND subtotal IS NOT NULL THEN CAST(round(CAST(subtotal AS DECIMAL(20,8)) * 0.08, 2) AS DOUBLE) "
    "ELSE tax END AS tax" if c == "tax" else c
    for c in RAW_ORDER_COLUMNS
)

REPLAY_REJECTS_SQL = (
    "WITH rej AS (" + SCORED_ORDERS_CTE + " SELECT * FROM rejected), "
    "acc AS (" + SCORED_ORDERS_CTE + " SELECT * FROM accepted), "
    "fixed AS (SELECT " + _FIXED_RAW + " FROM rej), "
    "rescored AS (" + SCORED_ORDERS_CTE.replace("FROM raw_orders", "FROM fixed") + " SELECT * FROM scored) "
    "SELECT * FROM rescored WHERE data_quality_score >= 0.5 AND order_id NOT IN (SELECT order_id FROM acc)"
)


def replay_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected orders with a NULL tax filled at 8%, rescored; those that now pass are admitted.

    Admitted rows are appended to the curated table and the rejects are
    rewritten without them, at a new location.
    """
    scored = scored_orders(spark, tables_dir)
    out = work_dir(spark, "replay")
    orders_accepted(scored).write.mode("overwrite").parquet(f"{out}/curated")
    orders_rejected(scored).write.mode("overwrite").parquet(f"{out}/rejects_v1")
    curated = read_curated(spark, f"{out}/curated")
    rejects = read_curated(spark, f"{out}/rejects_v1")
    admitted, remaining = upkeep.replay_rejects(curated, rejects, upkeep.tax_fix(0.08), RUN_TS)
    admitted.write.mode("overwrite").parquet(f"{out}/admitted")
    admitted_back = read_curated(spark, f"{out}/admitted")
    append_batch(admitted_back, f"{out}/curated")
    remaining.write.mode("overwrite").parquet(f"{out}/rejects_v2")
    return admitted_back


PUBLISH_IF_CLEAN_SQL = SCORED_ORDERS_CTE + """, ids AS (
  SELECT drop_date, order_id, count(*) AS n FROM accepted GROUP BY 1, 2
), d AS (SELECT drop_date, count(*) FILTER (WHERE n > 1) AS duplicate_ids FROM ids GROUP BY 1),
r AS (
  SELECT s.drop_date, count(*) AS rows_in, count(*) FILTER (WHERE data_quality_score >= 0.5) AS rows_accepted,
         (count(*) - count(*) FILTER (WHERE data_quality_score >= 0.5)) / count(*) AS rejected_share,
         count(*) FILTER (WHERE data_quality_score >= 0.5 AND order_timestamp IS NULL) AS bad_dates
  FROM scored s GROUP BY s.drop_date
)
SELECT r.drop_date, rows_in, rows_accepted, rejected_share, coalesce(duplicate_ids, 0) AS duplicate_ids, bad_dates,
       rows_accepted >= 1 AND rejected_share <= 0.03 AND coalesce(duplicate_ids, 0) <= 0.01 * rows_accepted
         AND bad_dates <= 0.02 * rows_accepted AS published
FROM r LEFT JOIN d ON r.drop_date = d.drop_date"""


def publish_if_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per drop date: staged, checked, and published only when every check passes."""
    out = work_dir(spark, "publish")
    report = upkeep.publish_if_clean(
        spark, load(spark, tables_dir, "raw_orders"), f"{out}/staging", f"{out}/curated", RUN_TS
    )
    return report.select(
        "drop_date", "rows_in", "rows_accepted", "rejected_share", "duplicate_ids", "bad_dates", "published"
    )
