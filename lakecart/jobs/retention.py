"""History jobs: the periods of every order's status, and how many buyers come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakecart.jobs.common import load
from lakecart.jobs.orders import SCORED_ORDERS_CTE, accepted_orders
from lakecart.operators import history
from lakecart.session import work_dir

ORDER_STATUS_HISTORY_SQL = """
WITH u AS (
  SELECT order_id, ts, update_id,
         translate(order_status, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS order_status
  FROM order_updates WHERE order_status IS NOT NULL
), a AS (
  SELECT * FROM u QUALIFY row_number() OVER (PARTITION BY order_id, ts ORDER BY update_id DESC NULLS LAST, order_status DESC) = 1
), c AS (
  SELECT * FROM a QUALIFY order_status IS DISTINCT FROM lag(order_status) OVER (PARTITION BY order_id ORDER BY ts NULLS FIRST)
)
SELECT order_id, order_status, ts AS valid_from, lead(ts) OVER (PARTITION BY order_id ORDER BY ts NULLS FIRST) AS valid_to FROM c"""


def order_status_history(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write every order's status periods below ``out`` and return them read back."""
    path = f"{out or work_dir(spark, 'status-history')}/order_status_history"
    history.order_status_history(load(spark, tables_dir, "order_updates")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


COHORT_RETENTION_SQL = SCORED_ORDERS_CTE + """, versions AS (
  SELECT *, max(drop_date) OVER (PARTITION BY order_id) AS newest FROM accepted
), latest AS (
  SELECT DISTINCT * FROM versions WHERE drop_date IS NOT DISTINCT FROM newest
), o AS (
  SELECT customer_id, CAST(date_trunc('month', order_timestamp) AS DATE) AS month, order_total,
         min(CAST(date_trunc('month', order_timestamp) AS DATE)) OVER (PARTITION BY customer_id) AS cohort_month
  FROM latest WHERE customer_id IS NOT NULL AND order_timestamp IS NOT NULL
), sizes AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM o GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since, cohort_size,
       count(DISTINCT customer_id) AS buyers, count(*) AS orders, sum(order_total) AS revenue,
       count(DISTINCT customer_id) / cohort_size AS retention_rate
FROM o JOIN sizes USING (cohort_month) GROUP BY cohort_month, month, cohort_size"""


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month of first order: how many buyers order again in each later month, and for how much."""
    return history.cohort_retention(accepted_orders(spark, tables_dir))
