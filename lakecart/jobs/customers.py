"""Customer jobs: order metrics, lifetime value, click behaviour and the 360 table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecart.jobs.common import AS_OF, RUN_TS, iso8601_sql, load
from lakecart.jobs.orders import SCORED_ORDERS_CTE, accepted_orders
from lakecart.operators import clickstream, customers
from lakecart.plans.customer360 import build_customer_360, write_customer_360
from lakecart.session import work_dir
from lakecart.sources.sinks import rebalanced

CUSTOMER_ORDER_METRICS_SELECT = """
  SELECT customer_id, count(order_id) AS total_orders, sum(order_total) AS total_revenue,
         avg(order_total) AS avg_order_value, max(order_timestamp) AS last_order_date,
         min(order_timestamp) AS first_order_date,
         coalesce(list_sort(list(order_id) FILTER (WHERE order_id IS NOT NULL)), []) AS order_ids
  FROM accepted GROUP BY customer_id"""

CUSTOMER_ORDER_METRICS_SQL = SCORED_ORDERS_CTE + CUSTOMER_ORDER_METRICS_SELECT

# Tenure in months from the first order to midnight UTC of the as-of date,
# with fractional months over a 31-day month.
_TENURE = """
  CASE WHEN first_order_date IS NULL THEN NULL
       WHEN day(first_order_date) = day(DATE '{as_of}')
            OR (CAST(first_order_date AS DATE) = last_day(first_order_date)
                AND DATE '{as_of}' = last_day(DATE '{as_of}'))
       THEN CAST((year(DATE '{as_of}') - year(first_order_date)) * 12
                 + month(DATE '{as_of}') - month(first_order_date) AS DOUBLE)
       ELSE round((year(DATE '{as_of}') - year(first_order_date)) * 12
                  + month(DATE '{as_of}') - month(first_order_date)
                  + ((day(DATE '{as_of}') - day(first_order_date)) * 86400
                     - (hour(first_order_date) * 3600 + minute(first_order_date) * 60
                        + floor(second(first_order_date)))) / 2678400.0, 8)
  END""".format(as_of=AS_OF)

CUSTOMER_LTV_CTE = SCORED_ORDERS_CTE + """, metrics AS (""" + CUSTOMER_ORDER_METRICS_SELECT + """
), rfm AS (
  SELECT *, CAST(datediff('day', CAST(last_order_date AS DATE), DATE '""" + AS_OF + """') AS INTEGER) AS recency_days,
         """ + _TENURE + """ AS customer_tenure_months
  FROM metrics
), freq AS (
  SELECT *, total_orders / nullif(customer_tenure_months + 1, 0) AS purchase_frequency FROM rfm
), ltv AS (
  SELECT *, avg_order_value * purchase_frequency * 24 AS predicted_ltv FROM freq
), labelled AS (
  SELECT *,
    CASE WHEN predicted_ltv >= 5000 THEN 'VIP' WHEN predicted_ltv >= 1000 THEN 'High Value'
         WHEN predicted_ltv >= 200 THEN 'Medium Value' ELSE 'Low Value' END AS customer_segment,
    CASE WHEN recency_days <= 30 THEN 'Active' WHEN recency_days <= 90 THEN 'At Risk'
         WHEN recency_days <= 180 THEN 'Dormant' ELSE 'Churned' END AS activity_status
  FROM ltv
)"""

CUSTOMER_LTV_SQL = CUSTOMER_LTV_CTE + " SELECT * FROM labelled"


def customer_order_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer id over accepted orders: count, revenue, mean, first and last order, ids."""
    return customers.customer_order_metrics(accepted_orders(spark, tables_dir))


def customer_ltv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per buyer: order metrics, recency, tenure, frequency, predicted LTV, segment, status.

    Writes the lifetime-value table and returns it read back.
    """
    metrics = customers.customer_order_metrics(accepted_orders(spark, tables_dir))
    ltv = customers.customer_ltv(metrics, AS_OF)
    out = work_dir(spark, "customer-ltv")
    ltv.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


CLICKSTREAM_DAILY_CTE = """
WITH distinct_events AS (SELECT DISTINCT * FROM clickstream),
timed AS (
  SELECT *, """ + iso8601_sql("timestamp") + """ AS event_time FROM distinct_events
), sessions AS (
  SELECT customer_id, CAST(event_time AS DATE) AS event_date, session_id,
         count(*) FILTER (WHERE event_type = 'page_view') AS page_views,
         count(*) FILTER (WHERE event_type = 'product_view') AS product_views,
         count(*) FILTER (WHERE event_type = 'add_to_cart') AS add_to_cart,
         max(session_duration_sec) AS session_length
  FROM timed WHERE customer_id IS NOT NULL AND event_time IS NOT NULL
  GROUP BY 1, 2, 3
), daily AS (
  SELECT customer_id, event_date,
         CAST(sum(page_views) AS BIGINT) AS page_views,
         CAST(sum(product_views) AS BIGINT) AS product_views,
         CAST(sum(add_to_cart) AS BIGINT) AS add_to_cart,
         CAST(sum(session_length) AS BIGINT) AS time_on_site,
         avg(session_length) AS session_duration
  FROM sessions GROUP BY 1, 2
)"""

CLICKSTREAM_DAILY_SQL = CLICKSTREAM_DAILY_CTE + " SELECT * FROM daily"


def daily_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clickstream.clickstream_daily(load(spark, tables_dir, "clickstream"))


def clickstream_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per customer and UTC day of click events; writes the daily table."""
    out = work_dir(spark, "clickstream-daily")
    daily_clicks(spark, tables_dir).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select(
        "customer_id", "event_date", "page_views", "product_views", "add_to_cart", "time_on_site",
        "session_duration",
    )


CLICK_METRICS_SELECT = """
  SELECT customer_id,
         CAST(sum(page_views) AS BIGINT) AS total_page_views,
         CAST(sum(product_views) AS BIGINT) AS total_product_views,
         CAST(sum(add_to_cart) AS BIGINT) AS total_add_to_cart,
         CAST(sum(time_on_site) AS BIGINT) AS total_time_on_site,
         avg(session_duration) AS avg_session_duration,
         CAST(sum(add_to_cart) AS DOUBLE) / nullif(sum(product_views), 0) AS browse_to_cart_rate
  FROM daily GROUP BY customer_id"""

CUSTOMER_CLICKSTREAM_METRICS_SQL = CLICKSTREAM_DAILY_CTE + CLICK_METRICS_SELECT


def customer_clickstream_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: summed daily clicks, time on site, mean session, browse-to-cart rate."""
    return customers.customer_clickstream_metrics(daily_clicks(spark, tables_dir))


CUSTOMER_360_CTE = CUSTOMER_LTV_CTE + ", " + CLICKSTREAM_DAILY_CTE.strip().removeprefix("WITH") + """,
click_metrics AS (""" + CLICK_METRICS_SELECT + """
), c360 AS (
  SELECT s.*,
         l.total_orders, l.total_revenue, l.avg_order_value, l.last_order_date, l.first_order_date,
         l.order_ids, l.recency_days, l.customer_tenure_months, l.purchase_frequency, l.predicted_ltv,
         l.customer_segment, l.activity_status,
         coalesce(c.total_page_views, 0) AS total_page_views,
         coalesce(c.total_product_views, 0) AS total_product_views,
         coalesce(c.total_add_to_cart, 0) AS total_add_to_cart,
         coalesce(c.total_time_on_site, 0) AS total_time_on_site,
         coalesce(c.avg_session_duration, 0) AS avg_session_duration,
         coalesce(c.browse_to_cart_rate, 0) AS browse_to_cart_rate,
         coalesce(l.customer_segment IN ('VIP', 'High Value'), false) AS is_premium_customer,
         CASE l.activity_status WHEN 'Churned' THEN 1.0 WHEN 'Dormant' THEN 0.7
              WHEN 'At Risk' THEN 0.4 ELSE 0.1 END::DOUBLE AS churn_risk_score,
         TIMESTAMP '2026-07-01 00:00:00' AS processed_at
  FROM (SELECT DISTINCT * FROM shoppers) s
  LEFT JOIN labelled l ON s.customer_id = l.customer_id
  LEFT JOIN click_metrics c ON s.customer_id = c.customer_id
)"""

CUSTOMER_360_SQL = CUSTOMER_360_CTE + " SELECT * FROM c360"


def customer_360_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_customer_360(
        load(spark, tables_dir, "shoppers"),
        accepted_orders(spark, tables_dir),
        load(spark, tables_dir, "clickstream"),
        AS_OF,
        RUN_TS,
    )


def customer_360(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Build the customer 360 table and return it read back.

    Writes below ``out``: ``customer_360``, and a ``report`` with ``averages``
    and the customers per value segment and activity status.
    """
    out = out or work_dir(spark, "customer-360")
    write_customer_360(customer_360_table(spark, tables_dir), f"{out}/customer_360")
    table = spark.read.parquet(f"{out}/customer_360")
    customers.customer_averages(table).write.parquet(f"{out}/report/averages")
    customers.segment_distribution(table).write.parquet(f"{out}/report/segments")
    customers.activity_distribution(table).write.parquet(f"{out}/report/activities")
    return table


CUSTOMER_AVERAGES_SQL = CUSTOMER_360_CTE + """
SELECT count(*) AS customers, avg(predicted_ltv) AS avg_ltv, avg(total_orders) AS avg_orders,
       avg(avg_order_value) AS avg_aov FROM c360"""

SEGMENT_DISTRIBUTION_SQL = CUSTOMER_360_CTE + """
SELECT customer_segment, count(*) AS customer_count FROM c360 GROUP BY 1
ORDER BY customer_count DESC, customer_segment ASC NULLS LAST"""

ACTIVITY_DISTRIBUTION_SQL = CUSTOMER_360_CTE + """
SELECT activity_status, count(*) AS customer_count FROM c360 GROUP BY 1
ORDER BY customer_count DESC, activity_status ASC NULLS LAST"""


def customer_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers, and mean LTV, orders and order value over the customer 360 table."""
    return customers.customer_averages(customer_360_table(spark, tables_dir))


def segment_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers per value segment, largest first, NULL included."""
    return customers.segment_distribution(customer_360_table(spark, tables_dir))


def activity_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers per activity status, largest first, NULL included."""
    return customers.activity_distribution(customer_360_table(spark, tables_dir))


CURATE_CLICKSTREAM_SQL = """
WITH distinct_events AS (SELECT DISTINCT * FROM clickstream),
timed AS (SELECT *, """ + iso8601_sql("timestamp") + """ AS event_time FROM distinct_events)
SELECT *, CAST(event_time AS DATE) AS event_date FROM timed WHERE event_time IS NOT NULL"""


def curate_clickstream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct click events with a readable time, written by event date; others quarantined."""
    curated, quarantined = clickstream.curate_clickstream(load(spark, tables_dir, "clickstream"))
    out = work_dir(spark, "curate-clickstream")
    rebalanced(curated, ["event_date"]).write.mode("overwrite").partitionBy("event_date").parquet(
        f"{out}/curated"
    )
    quarantined.withColumn("run_date", F.to_date(F.lit(AS_OF))).write.mode("overwrite").partitionBy(
        "run_date"
    ).parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/curated").select(*curated.columns)
