"""Customer 360 pipeline: curated orders and click events -> one row per customer."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecart.operators.clickstream import clickstream_daily
from lakecart.operators.customers import (
    customer_360,
    customer_clickstream_metrics,
    customer_ltv,
    customer_order_metrics,
)


def build_customer_360(
    customers: DataFrame,
    accepted_orders: DataFrame,
    click_events: DataFrame,
    as_of: str | dt.date,
    run_ts: str | dt.datetime | None = None,
) -> DataFrame:
    """Join profile, order value labels and click behaviour into one row per customer.

    Orders without a customer id can never join a profile, so they are
    dropped before aggregating; this keeps the anonymous group (and its
    order-id list) out of the shuffle entirely.
    """
    known = accepted_orders.filter(F.col("customer_id").isNotNull())
    ltv = customer_ltv(customer_order_metrics(known), as_of)
    clicks = customer_clickstream_metrics(clickstream_daily(click_events))
    return customer_360(customers, ltv, clicks, run_ts)


def write_customer_360(c360: DataFrame, path: str) -> None:
    """Replace the customer 360 table at ``path``."""
    c360.write.mode("overwrite").parquet(path)
