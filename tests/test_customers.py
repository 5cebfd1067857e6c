"""Customer 360 rules on hand-built rows: labels before the join, scores after it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lakecart.operators.clickstream import clickstream_daily
from lakecart.operators.customers import (
    customer_360,
    customer_clickstream_metrics,
    customer_ltv,
    customer_order_metrics,
)
from lakecart.schemas import CLICK_EVENT, CUSTOMER

UTC = dt.timezone.utc


def _customers(spark):
    rows = [
        ("C1", "a@x.test", "Ann", "Lee", None, None, None, "2024-01-01", "gold", True, "en", "USD"),
        ("C2", "b@x.test", "Bo", "Kim", None, None, None, "2024-01-01", None, None, None, None),
        ("C2", "b@x.test", "Bo", "Kim", None, None, None, "2024-01-01", None, None, None, None),  # exact repeat
        ("C3", "c@x.test", "Cy", "Ng", None, None, None, "2024-01-01", None, None, None, None),
    ]
    return spark.createDataFrame(rows, CUSTOMER)


def ts(*parts):
    return dt.datetime(*parts, tzinfo=UTC)


def _orders(spark):
    rows = [
        ("O2", "C1", ts(2026, 6, 20, 12, 0, 0), 300.0),
        ("O1", "C1", ts(2025, 12, 15, 6, 0, 0), 100.0),
        ("O3", "C3", None, 50.0),  # no timestamp: recency NULL -> Churned
        ("O4", None, ts(2026, 6, 1), 10.0),  # anonymous: never joins
    ]
    return spark.createDataFrame(rows, "order_id string, customer_id string, order_timestamp timestamp, order_total double")


def test_order_metrics_and_labels(spark):
    metrics = customer_order_metrics(_orders(spark))
    ltv = {r["customer_id"]: r for r in customer_ltv(metrics, "2026-07-01").collect()}
    c1 = ltv["C1"]
    assert c1["total_orders"] == 2 and c1["total_revenue"] == 400.0 and c1["avg_order_value"] == 200.0
    assert c1["order_ids"] == ["O1", "O2"]
    assert c1["recency_days"] == 11 and c1["activity_status"] == "Active"
    # 7 calendar months, less 14 days and 6 hours over a 31-day month.
    expected_tenure = round(7 + ((1 - 15) * 86400 - 6 * 3600) / 2678400, 8)
    assert abs(c1["customer_tenure_months"] - expected_tenure) < 1e-9
    assert abs(c1["purchase_frequency"] - 2 / (expected_tenure + 1)) < 1e-9
    assert ltv["C3"]["recency_days"] is None and ltv["C3"]["activity_status"] == "Churned"
    assert ltv["C3"]["customer_segment"] == "Low Value"
    assert None in ltv  # the anonymous group is its own row here


def test_customer_360_fills_and_scores(spark):
    metrics = customer_order_metrics(_orders(spark).filter(F.col("customer_id").isNotNull()))
    ltv = customer_ltv(metrics, "2026-07-01")
    clicks = spark.createDataFrame(
        [("E1", "C1", "S1", "2026-06-30T10:00:00", "product_view", None, "/p", None, "web", "ff", 30, dt.datetime(2026, 6, 30, 10, tzinfo=UTC))],
        CLICK_EVENT,
    )
    c360 = {
        r["customer_id"]: r
        for r in customer_360(_customers(spark), ltv, customer_clickstream_metrics(clickstream_daily(clicks)), "2026-07-01T00:00:00Z").collect()
    }
    assert len(c360) == 3
    c2 = c360["C2"]
    assert c2["total_orders"] is None and c2["customer_segment"] is None and c2["activity_status"] is None
    assert c2["churn_risk_score"] == 0.1 and c2["is_premium_customer"] is False
    assert c2["total_page_views"] == 0 and c2["browse_to_cart_rate"] == 0.0
    assert c360["C1"]["total_product_views"] == 1 and c360["C1"]["browse_to_cart_rate"] == 0.0
    assert c360["C3"]["churn_risk_score"] == 1.0


def test_daily_rollup_sessions_and_copies(spark):
    t = dt.datetime(2026, 6, 30, 10, tzinfo=UTC)
    rows = [
        ("E1", "C1", "S1", "2026-06-30T10:00:00", "page_view", None, "/", None, "web", "ff", 30, t),
        ("E1", "C1", "S1", "2026-06-30T10:00:00", "page_view", None, "/", None, "web", "ff", 30, t),  # redelivered copy
        ("E2", "C1", "S1", "2026-06-30T10:01:00Z", "add_to_cart", None, "/", None, "web", "ff", 90, t),
        ("E3", "C1", "S2", "2026-06-30 23:59:59", "Page_View", None, "/", None, "web", "ff", None, t),  # off-spelled
        ("E4", "C1", "S3", "2026-07-01T01:00:00+02:00", "product_view", None, "/", None, "web", "ff", 10, t),  # 23:00 UTC on 06-30
        ("E5", "C1", "S4", "1751328000000", "page_view", None, "/", None, "web", "ff", 10, t),  # epoch text: left out
        ("E6", None, "S5", "2026-06-30T10:00:00", "page_view", None, "/", None, "web", "ff", 10, t),  # anonymous
    ]
    daily = clickstream_daily(spark.createDataFrame(rows, CLICK_EVENT)).collect()
    assert len(daily) == 1
    d = daily[0]
    assert d["event_date"] == dt.date(2026, 6, 30)
    assert (d["page_views"], d["product_views"], d["add_to_cart"]) == (1, 1, 1)
    # Sessions S1 (90), S2 (NULL), S3 (10): time on site 100, mean of non-NULL 50.
    assert d["time_on_site"] == 100 and d["session_duration"] == 50.0
