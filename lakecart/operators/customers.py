"""Customer analytics: order metrics, lifetime value, click behaviour and the 360 view.

Every per-customer table is aggregated before it is joined, so the joins
meet one row per customer on each side.  The aggregates and the joins all
key on ``customer_id``; Spark reuses the aggregation's hash partitioning
for the sort-merge joins instead of shuffling again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakecart.functions.banding import band_at_most, band_desc
from lakecart.functions.money import money_avg, money_sum
from lakecart.functions.timeparse import parse_iso8601, utc_date
from lakecart.operators.orders import timestamp_literal

# Months a customer is expected to stay, for the lifetime-value projection.
LIFESPAN_MONTHS = 24

# Value segments by predicted lifetime value: first lower bound reached wins.
VALUE_SEGMENTS = [(5000, "VIP"), (1000, "High Value"), (200, "Medium Value")]
LOWEST_SEGMENT = "Low Value"
PREMIUM_SEGMENTS = ["VIP", "High Value"]

# Activity status by days since the last order: first upper bound reached wins.
ACTIVITY_STATUSES = [(30, "Active"), (90, "At Risk"), (180, "Dormant")]
LAST_STATUS = "Churned"

# Churn risk per activity status; any other status, NULL included, is the floor.
CHURN_RISK = [("Churned", 1.0), ("Dormant", 0.7), ("At Risk", 0.4)]
CHURN_RISK_FLOOR = 0.1

CLICK_TOTALS = [
    "total_page_views",
    "total_product_views",
    "total_add_to_cart",
    "total_time_on_site",
    "avg_session_duration",
    "browse_to_cart_rate",
]


def as_of_timestamp(as_of: str | dt.date | dt.datetime) -> Column:
    """The reporting instant: a date means its midnight UTC."""
    if isinstance(as_of, dt.datetime):
        return timestamp_literal(as_of)
    if isinstance(as_of, dt.date):
        as_of = as_of.isoformat()
    return parse_iso8601(F.lit(as_of))


def customer_order_metrics(orders: DataFrame, with_order_ids: bool = True) -> DataFrame:
    """Per customer id: orders, revenue, mean order value, first and last order, order ids.

    ``customer_id`` is compared exactly: NULL forms one group and empty text
    another.  ``order_ids`` holds every non-NULL id in code-point order; the
    list grows with a customer's history, so callers that do not need it can
    leave it out and keep the aggregation fully partial.
    """
    aggs = [
        F.count("order_id").alias("total_orders"),
        money_sum("order_total").alias("total_revenue"),
        money_avg("order_total").alias("avg_order_value"),
        F.max("order_timestamp").alias("last_order_date"),
        F.min("order_timestamp").alias("first_order_date"),
    ]
    if with_order_ids:
        aggs.append(F.sort_array(F.collect_list("order_id")).alias("order_ids"))
    return orders.groupBy("customer_id").agg(*aggs)


def customer_ltv(
    metrics: DataFrame,
    as_of: str | dt.date | dt.datetime,
    lifespan_months: int = LIFESPAN_MONTHS,
) -> DataFrame:
    """Add recency, tenure, purchase frequency, predicted LTV, segment and status.

    Tenure counts fractional months from the first order (not registration)
    to ``as_of``; frequency is orders per month of tenure plus one.
    """
    now = as_of_timestamp(as_of)
    recency = F.datediff(utc_date(now), utc_date("last_order_date"))
    tenure = F.months_between(now, F.col("first_order_date"), True)
    with_rfm = metrics.withColumns(
        {
            "recency_days": recency,
            "customer_tenure_months": tenure,
        }
    ).withColumn(
        "purchase_frequency",
        F.try_divide(F.col("total_orders").cast("double"), F.col("customer_tenure_months") + 1.0),
    )
    ltv = F.col("avg_order_value") * F.col("purchase_frequency") * float(lifespan_months)
    return with_rfm.withColumn("predicted_ltv", ltv).withColumns(
        {
            "customer_segment": band_desc(F.col("predicted_ltv"), VALUE_SEGMENTS, LOWEST_SEGMENT),
            "activity_status": band_at_most(F.col("recency_days"), ACTIVITY_STATUSES, LAST_STATUS),
        }
    )


def customer_clickstream_metrics(daily: DataFrame) -> DataFrame:
    """Per customer: summed daily click counts, time on site, mean session, browse-to-cart."""
    return (
        daily.groupBy("customer_id")
        .agg(
            F.sum("page_views").alias("total_page_views"),
            F.sum("product_views").alias("total_product_views"),
            F.sum("add_to_cart").alias("total_add_to_cart"),
            F.sum("time_on_site").alias("total_time_on_site"),
            F.avg("session_duration").alias("avg_session_duration"),
        )
        .withColumn(
            "browse_to_cart_rate",
            F.try_divide(F.col("total_add_to_cart").cast("double"), F.col("total_product_views").cast("double")),
        )
    )


def churn_risk(status: Column) -> Column:
    expr = None
    for label, risk in CHURN_RISK:
        expr = F.when(status == label, risk) if expr is None else expr.when(status == label, risk)
    return expr.otherwise(CHURN_RISK_FLOOR)


def customer_360(
    customers: DataFrame,
    ltv: DataFrame,
    click_metrics: DataFrame,
    run_ts: str | dt.datetime | None = None,
) -> DataFrame:
    """One row per distinct customer record with order labels and click behaviour.

    Order columns come from the matching ``ltv`` row (NULL when the customer
    never ordered); the six click totals are zero-filled after the join.
    Churn risk is scored after the join, so a customer without orders gets
    the floor risk and NULL segment and status.
    """
    profile = customers.dropDuplicates()
    ltv_cols = [c for c in ltv.columns if c != "customer_id"]
    click_cols = [c for c in click_metrics.columns if c != "customer_id"]
    joined = profile.join(ltv.filter(F.col("customer_id").isNotNull()), "customer_id", "left").join(
        click_metrics.filter(F.col("customer_id").isNotNull()), "customer_id", "left"
    )
    filled = joined.withColumns({c: F.coalesce(F.col(c), F.lit(0).cast(joined.schema[c].dataType)) for c in CLICK_TOTALS})
    return filled.select(
        *customers.columns,
        *ltv_cols,
        *click_cols,
        F.coalesce(F.col("customer_segment").isin(*PREMIUM_SEGMENTS), F.lit(False)).alias("is_premium_customer"),
        churn_risk(F.col("activity_status")).alias("churn_risk_score"),
        timestamp_literal(run_ts).alias("processed_at"),
    )


def customer_averages(c360: DataFrame) -> DataFrame:
    """One row: customers, and mean LTV, orders and order value of those who ordered."""
    return c360.agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("predicted_ltv").alias("avg_ltv"),
        F.avg("total_orders").alias("avg_orders"),
        F.avg("avg_order_value").alias("avg_aov"),
    )


def label_distribution(c360: DataFrame, label: str) -> DataFrame:
    """Customers per label value, NULL included; largest first, then label ascending."""
    return (
        c360.groupBy(label)
        .agg(F.count(F.lit(1)).alias("customer_count"))
        .orderBy(F.col("customer_count").desc(), F.col(label).asc_nulls_last())
    )


def segment_distribution(c360: DataFrame) -> DataFrame:
    return label_distribution(c360, "customer_segment")


def activity_distribution(c360: DataFrame) -> DataFrame:
    return label_distribution(c360, "activity_status")
