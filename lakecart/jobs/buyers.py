"""Buyer jobs: scores by recency, frequency and value, related products, and churn."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecart.jobs.common import AS_OF, load
from lakecart.jobs.customers import CUSTOMER_LTV_CTE
from lakecart.jobs.orders import SCORED_ORDERS_CTE, accepted_orders
from lakecart.operators import affinity, customers, rfm
from lakecart.plans import churn
from lakecart.session import Workspace, work_dir

# Buyers are scored as known at this moment.
CHURN_SCORE_AT = dt.datetime(2026, 1, 2, tzinfo=dt.timezone.utc)

RFM_SCORES_SQL = CUSTOMER_LTV_CTE + """, buyers AS (
  SELECT customer_id, recency_days, purchase_frequency, total_revenue,
    CAST(1 + floor(5 * (rank() OVER (ORDER BY recency_days DESC NULLS FIRST) - 1) / count(*) OVER ()) AS INTEGER) AS recency_score,
    CAST(1 + floor(5 * (rank() OVER (ORDER BY purchase_frequency NULLS FIRST) - 1) / count(*) OVER ()) AS INTEGER) AS frequency_score,
    CAST(1 + floor(5 * (rank() OVER (ORDER BY round(total_revenue, 2) NULLS FIRST) - 1) / count(*) OVER ()) AS INTEGER) AS monetary_score
  FROM labelled WHERE customer_id IS NOT NULL
)
SELECT *, concat(recency_score, frequency_score, monetary_score) AS rfm FROM buyers"""


def rfm_scores(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Every buyer's scores from 1 to 5; writes ``scores`` and the ``report`` of buyers per score below ``out``."""
    out = out or work_dir(spark, "rfm")
    metrics = customers.customer_order_metrics(accepted_orders(spark, tables_dir), with_order_ids=False)
    ltv = Workspace(spark, "rfm").store(customers.customer_ltv(metrics, AS_OF), "ltv")
    rfm.rfm_scores(ltv).write.parquet(f"{out}/scores")
    scored = spark.read.parquet(f"{out}/scores")
    rfm.rfm_report(scored).write.parquet(f"{out}/report")
    return scored


RELATED_PRODUCTS_SQL = SCORED_ORDERS_CTE + """,
held AS (
  SELECT DISTINCT order_id, item.product_id AS product_id FROM (SELECT order_id, unnest(items) AS item FROM accepted)
  WHERE item.product_id IS NOT NULL
), totals AS (SELECT product_id, count(*) AS baskets FROM held GROUP BY 1),
pairs AS (
  SELECT a.product_id, b.product_id AS related_id, count(*) AS together
  FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY 1, 2
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY product_id ORDER BY together DESC, related_id) AS INTEGER) AS rank FROM pairs
)
SELECT product_id, rank, related_id, together, baskets, together / baskets AS confidence
FROM ranked JOIN totals USING (product_id) WHERE rank <= 5"""


def related_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each product the five others most often bought in the same orders."""
    return affinity.related_products(accepted_orders(spark, tables_dir))


def train_churn_model(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Every buyer's churn probability at the scoring date, and whether the buyer did churn.

    Saves the ``model`` below ``out``, and a ``report`` of its quality beside
    that of the fixed churn risk.
    """
    out = out or work_dir(spark, "churn")
    orders = accepted_orders(spark, tables_dir).select("customer_id", "order_id", "order_timestamp", "drop_date", "order_total")
    clicks = churn.click_times(load(spark, tables_dir, "clickstream"), load(spark, tables_dir, "app_clicks"))
    work = Workspace(spark, "churn-inputs")
    orders, clicks = work.store(orders, "orders"), work.store(clicks, "clicks")
    model = churn.train(orders, clicks, CHURN_SCORE_AT)
    if model is not None:
        model.save(f"{out}/model")
    end = CHURN_SCORE_AT + dt.timedelta(days=churn.HORIZON_DAYS)
    rows = churn.with_outcome(churn.snapshot(orders, clicks, CHURN_SCORE_AT), orders, CHURN_SCORE_AT, end)
    scored = churn.score(model, rows).withColumn("churn_risk_score", churn.fixed_risk())
    scored.select("customer_id", "churn_probability", "churned", "churn_risk_score").write.parquet(f"{out}/scores")
    scored = spark.read.parquet(f"{out}/scores")
    churn.quality(scored, ["churn_probability", "churn_risk_score"]).write.parquet(f"{out}/report")
    return scored.select("customer_id", "churn_probability", F.col("churned"))
