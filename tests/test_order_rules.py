"""Hand-built rows at the edges of the order rules: time reading, bands, scores."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakecart.functions.timeparse import parse_iso8601
from lakecart.operators.orders import (
    order_run_summary,
    orders_accepted,
    orders_by_category,
    orders_rejected,
    transform_orders,
)
from lakecart.schemas import RAW_ORDER

UTC = dt.timezone.utc


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2025-03-01T10:20:30", dt.datetime(2025, 3, 1, 10, 20, 30)),
        ("2025-03-01 10:20:30", dt.datetime(2025, 3, 1, 10, 20, 30)),
        ("2025-03-01T10:20:30Z", dt.datetime(2025, 3, 1, 10, 20, 30)),
        ("2025-03-01T10:20:30.250000", dt.datetime(2025, 3, 1, 10, 20, 30, 250000)),
        ("2025-03-01T10:20:30+02:00", dt.datetime(2025, 3, 1, 8, 20, 30)),
        ("2025-03-01T23:30:00-05:00", dt.datetime(2025, 3, 2, 4, 30, 0)),
        ("2025-03-01", dt.datetime(2025, 3, 1)),
        ("2025-02-30T10:00:00", None),
        ("31/12/2025 10:00", None),
        ("not-a-date", None),
        ("", None),
        ("1735725600000", None),
        ("2025-1-1", None),
        (None, None),
    ],
)
def test_iso8601_reading(spark, text, expected):
    row = spark.createDataFrame([(text,)], "s string").select(parse_iso8601("s").alias("t")).first()
    got = row["t"]
    if got is not None and got.tzinfo is not None:
        got = got.astimezone(UTC).replace(tzinfo=None)
    assert got == expected


def test_iso8601_reading_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = (
            spark.createDataFrame([("2025-03-01T10:20:30",)], "s string")
            .select(F.unix_seconds(parse_iso8601("s")).alias("u"))
            .first()
        )
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row["u"] == int(dt.datetime(2025, 3, 1, 10, 20, 30, tzinfo=UTC).timestamp())


def _order(order_id, customer_id, subtotal, tax=0.0, shipping=0.0, discount=0.0, order_date="2025-05-05T12:00:00"):
    return (order_id, customer_id, order_date, "pending", [], subtotal, tax, shipping, discount, None, "paypal", "web", dt.date(2025, 5, 6))


@pytest.fixture()
def edge_orders(spark):
    rows = [
        _order("A-zero", "C1", 0.0),  # total exactly 0: invalid, small
        _order("A-neg", "C1", 10.0, discount=20.0),  # negative total: invalid, small
        _order("A-49.99", "C1", 49.99),
        _order("A-50", "C1", 50.0),  # 50 is medium
        _order("A-200", "C1", 200.0),  # 200 is large
        _order("A-1000", None, 1000.0),  # very_large, anonymous: score 0.8
        _order("A-max", "C2", 100000.0),  # exactly 100000: invalid
        _order("A-null", "C2", None),  # NULL total: very_large and rejected
        _order("A-empty-id", "", 20.0),  # empty id is not unknown
        _order("A-unknown", "unknown", 20.0),  # literal 'unknown' id scores 0.8
        _order("A-bad-date", "C3", 20.0, order_date="2025-02-30T00:00:00"),
        _order("A-bad-date", "C3", 20.0, order_date="2025-02-30T00:00:00"),  # exact repeat kept
    ]
    return spark.createDataFrame(rows, RAW_ORDER)


def test_bands_scores_and_dates(edge_orders):
    scored = {
        r["order_id"]: r
        for r in transform_orders(edge_orders, "2026-07-01T00:00:00Z").collect()
    }
    assert scored["A-zero"]["order_category"] == "small" and not scored["A-zero"]["is_valid_amount"]
    assert scored["A-neg"]["order_category"] == "small" and scored["A-neg"]["data_quality_score"] == 0.3
    assert scored["A-49.99"]["order_category"] == "small"
    assert scored["A-50"]["order_category"] == "medium"
    assert scored["A-200"]["order_category"] == "large"
    assert scored["A-1000"]["order_category"] == "very_large"
    assert scored["A-1000"]["data_quality_score"] == 0.8
    assert scored["A-1000"]["customer_id_clean"] == "unknown" and scored["A-1000"]["customer_id"] is None
    assert not scored["A-max"]["is_valid_amount"]
    assert scored["A-null"]["order_total"] is None and scored["A-null"]["order_category"] == "very_large"
    assert scored["A-null"]["is_valid_amount"] is False
    assert scored["A-empty-id"]["customer_id_clean"] == "" and scored["A-empty-id"]["data_quality_score"] == 1.0
    assert scored["A-unknown"]["data_quality_score"] == 0.8
    bad = scored["A-bad-date"]
    assert bad["order_timestamp"] is None and bad["year"] is None and bad["data_quality_score"] == 1.0


def test_accepted_and_rejected_partition_the_input(edge_orders):
    scored = transform_orders(edge_orders, "2026-07-01T00:00:00Z")
    accepted = orders_accepted(scored).count()
    rejected = orders_rejected(scored).count()
    summary = order_run_summary(scored).first()
    assert accepted + rejected == edge_orders.count() == summary["rows_processed"]
    assert (summary["rows_accepted"], summary["rows_rejected"]) == (accepted, rejected)
    bands = {r["order_category"]: r["order_count"] for r in orders_by_category(scored).collect()}
    assert sum(bands.values()) == edge_orders.count()
    assert bands["very_large"] == 3


def test_processed_at_is_the_run_stamp(edge_orders):
    stamps = transform_orders(edge_orders, "2026-07-01T00:00:00Z").select("processed_at").distinct().collect()
    assert len(stamps) == 1
    assert stamps[0][0].astimezone(UTC) == dt.datetime(2026, 7, 1, tzinfo=UTC)


def test_scoring_plan_has_no_shuffle_and_no_python(spark, sf001):
    from lakecart.jobs.orders import transform_orders as job

    plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan
