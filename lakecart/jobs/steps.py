"""Single steps of the order and customer pipelines, each runnable on its own.

Each job returns the row keys and the one derived value a step adds, so a
step can be inspected, tested or reused without the rest of its pipeline.
Catalyst prunes the other derived columns, so a step computes only itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakecart.jobs.common import AS_OF, table_path
from lakecart.jobs.customers import CLICKSTREAM_DAILY_CTE, CUSTOMER_360_CTE, CUSTOMER_LTV_CTE, customer_360_table, daily_clicks
from lakecart.jobs.orders import SCORED_ORDERS_CTE, accepted_orders, scored_orders
from lakecart.operators import customers
from lakecart.session import configure
from lakecart.sources.readers import read_parquet

_ORDER_KEYS = ["order_id", "drop_date"]


def _order_step(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    return scored_orders(spark, tables_dir).select(*_ORDER_KEYS, *cols)


def _order_sql(*cols: str) -> str:
    return SCORED_ORDERS_CTE + "SELECT " + ", ".join(_ORDER_KEYS + list(cols)) + " FROM scored"


SCAN_PARQUET_SQL = "SELECT * FROM raw_orders"


def scan_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw order file read with the schema in its own footer."""
    configure(spark)
    return read_parquet(spark, table_path(tables_dir, "raw_orders"))


ORDER_TIMESTAMP_SQL = _order_sql("order_date", "order_timestamp")
ORDER_DATE_PARTS_SQL = _order_sql("order_timestamp", "year", "month", "day")
ORDER_TOTAL_SQL = _order_sql("subtotal", "tax", "shipping_cost", "discount", "order_total")
ORDER_AMOUNT_VALID_SQL = _order_sql("order_total", "is_valid_amount")
ORDER_CATEGORY_SQL = _order_sql("order_total", "order_category")
CUSTOMER_ID_CLEAN_SQL = _order_sql("customer_id", "customer_id_clean")
PROCESSED_AT_SQL = _order_sql("processed_at")
ORDER_QUALITY_SCORE_SQL = _order_sql("is_valid_amount", "customer_id_clean", "data_quality_score")


def order_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order date text read as a UTC timestamp (NULL when it is not ISO-8601)."""
    return _order_step(spark, tables_dir, "order_date", "order_timestamp")


def order_date_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UTC year, month and day of each order's timestamp."""
    return _order_step(spark, tables_dir, "order_timestamp", "year", "month", "day")


def order_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """subtotal + tax + shipping_cost - discount, NULL if any part is NULL."""
    return _order_step(spark, tables_dir, "subtotal", "tax", "shipping_cost", "discount", "order_total")


def order_amount_valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the total lies strictly between 0 and 100000 (false when NULL)."""
    return _order_step(spark, tables_dir, "order_total", "is_valid_amount")


def order_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size band of each order total."""
    return _order_step(spark, tables_dir, "order_total", "order_category")


def customer_id_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer id with NULL replaced by 'unknown'."""
    return _order_step(spark, tables_dir, "customer_id", "customer_id_clean")


def processed_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The run stamp every scored order carries."""
    return _order_step(spark, tables_dir, "processed_at")


def order_quality_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score from amount validity and whether the customer is known."""
    return _order_step(spark, tables_dir, "is_valid_amount", "customer_id_clean", "data_quality_score")


def _ltv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.customer_ltv(customers.customer_order_metrics(accepted_orders(spark, tables_dir)), AS_OF)


def _ltv_sql(*cols: str) -> str:
    return CUSTOMER_LTV_CTE + " SELECT customer_id, " + ", ".join(cols) + " FROM labelled"


CUSTOMER_ORDER_IDS_SQL = _ltv_sql("order_ids")
CUSTOMER_RECENCY_SQL = _ltv_sql("last_order_date", "recency_days")
CUSTOMER_TENURE_SQL = _ltv_sql("first_order_date", "customer_tenure_months")
PURCHASE_FREQUENCY_SQL = _ltv_sql("total_orders", "customer_tenure_months", "purchase_frequency")
PREDICTED_LTV_SQL = _ltv_sql("avg_order_value", "purchase_frequency", "predicted_ltv")
CUSTOMER_SEGMENT_SQL = _ltv_sql("predicted_ltv", "customer_segment")
ACTIVITY_STATUS_SQL = _ltv_sql("recency_days", "activity_status")


def customer_order_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every accepted order id of each customer id, in code-point order."""
    return _ltv(spark, tables_dir).select("customer_id", "order_ids")


def customer_recency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from each buyer's last order to the reporting date."""
    return _ltv(spark, tables_dir).select("customer_id", "last_order_date", "recency_days")


def customer_tenure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fractional months from each buyer's first order to the reporting date."""
    return _ltv(spark, tables_dir).select("customer_id", "first_order_date", "customer_tenure_months")


def purchase_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per month of tenure plus one."""
    return _ltv(spark, tables_dir).select("customer_id", "total_orders", "customer_tenure_months", "purchase_frequency")


def predicted_ltv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean order value times purchase frequency over a 24-month lifespan."""
    return _ltv(spark, tables_dir).select("customer_id", "avg_order_value", "purchase_frequency", "predicted_ltv")


def customer_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Value segment of each buyer's predicted lifetime value."""
    return _ltv(spark, tables_dir).select("customer_id", "predicted_ltv", "customer_segment")


def activity_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity status of each buyer from days since the last order."""
    return _ltv(spark, tables_dir).select("customer_id", "recency_days", "activity_status")


BROWSE_TO_CART_RATE_SQL = CLICKSTREAM_DAILY_CTE + """,
click_metrics AS (
  SELECT customer_id, CAST(sum(add_to_cart) AS BIGINT) AS total_add_to_cart,
         CAST(sum(product_views) AS BIGINT) AS total_product_views,
         CAST(sum(add_to_cart) AS DOUBLE) / nullif(sum(product_views), 0) AS browse_to_cart_rate
  FROM daily GROUP BY customer_id
) SELECT * FROM click_metrics"""


def browse_to_cart_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cart adds over product views per customer; NULL without product views."""
    return customers.customer_clickstream_metrics(daily_clicks(spark, tables_dir)).select(
        "customer_id", "total_add_to_cart", "total_product_views", "browse_to_cart_rate"
    )


def _c360_sql(*cols: str) -> str:
    return CUSTOMER_360_CTE + " SELECT customer_id, " + ", ".join(cols) + " FROM c360"


JOIN_CUSTOMER_ORDERS_SQL = _c360_sql("email", "total_orders", "total_revenue", "customer_segment", "activity_status")
JOIN_CUSTOMER_CLICKSTREAM_SQL = _c360_sql("email", "total_page_views", "total_product_views", "total_add_to_cart", "total_time_on_site", "avg_session_duration")
CLICKSTREAM_ZERO_FILL_SQL = _c360_sql(
    "total_page_views", "total_product_views", "total_add_to_cart", "total_time_on_site", "avg_session_duration", "browse_to_cart_rate"
)
PREMIUM_FLAG_SQL = _c360_sql("customer_segment", "is_premium_customer")
CHURN_RISK_SQL = _c360_sql("activity_status", "churn_risk_score")


def join_customer_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct customer record with its order metrics and labels (NULL without orders)."""
    return customer_360_table(spark, tables_dir).select(
        "customer_id", "email", "total_orders", "total_revenue", "customer_segment", "activity_status"
    )


def join_customer_clickstream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct customer record with its click behaviour totals."""
    return customer_360_table(spark, tables_dir).select(
        "customer_id", "email", "total_page_views", "total_product_views", "total_add_to_cart",
        "total_time_on_site", "avg_session_duration",
    )


def clickstream_zero_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six click totals of the customer 360 table, NULL filled with 0."""
    return customer_360_table(spark, tables_dir).select(
        "customer_id", *customers.CLICK_TOTALS
    )


def premium_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each customer is VIP or High Value (false without a segment)."""
    return customer_360_table(spark, tables_dir).select("customer_id", "customer_segment", "is_premium_customer")


def churn_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Churn risk from activity status, scored after the join (0.1 without orders)."""
    return customer_360_table(spark, tables_dir).select("customer_id", "activity_status", "churn_risk_score")
