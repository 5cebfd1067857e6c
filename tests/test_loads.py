"""Table histories, merged sums and the order contract."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakecart.jobs.common import AS_OF
from lakecart.jobs.orders import accepted_orders, conform_orders
from lakecart.operators.customers import customer_ltv, customer_order_metrics
from lakecart.plans import ltv_refresh
from lakecart.sources.history import TableHistory, load_all
from tests.oracle import spark_rows


def values(history: TableHistory) -> list:
    return sorted(r.v for r in history.current().collect())


def test_failed_loads_leave_the_last_good_one(spark, scratch):
    loads = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (3, None), (3, "d")], "load_id long, v string")
    history, failed = TableHistory(spark, f"{scratch}/table"), []
    assert history.current() is None
    load_all(history, loads, [3, 1, 4, 2], F.col("v").isNull(), 0.05, failed.append)
    assert [o.load_id for o in failed] == [3, 4] and history.current_id() == 2 and values(history) == ["c"]
    assert history.failed(3).count() == 2

    history.restore(1)
    again = TableHistory(spark, f"{scratch}/table")
    assert values(again) == ["a", "b"]
    assert [(r.load_id, r.rows, r.bad_share, r.outcome) for r in again.report().collect()] == [
        (1, 2, 0.0, "passed"), (2, 1, 0.0, "passed"), (3, 2, 0.5, "failed"), (4, 0, None, "failed"), (1, 2, 0.0, "restored"),
    ]
    with pytest.raises(ValueError):
        again.restore(3)
    again.add(1, loads.where("load_id = 2"))
    assert values(again) == ["c"]


def test_days_merge_in_any_order_and_once(spark, sf001, scratch):
    orders = accepted_orders(spark, sf001).where("drop_date BETWEEN '2025-03-01' AND '2025-03-04'").cache()
    days = [dt.date(2025, 3, d) for d in (3, 1, 4, 2)]
    wanted = sorted(spark_rows(customer_ltv(customer_order_metrics(orders), AS_OF)), key=str)
    for turn, order in enumerate([days, sorted(days)]):
        history = TableHistory(spark, f"{scratch}/sums-{turn}")
        assert all(ltv_refresh.merge_day(history, orders, day) for day in order)
        assert not ltv_refresh.merge_day(history, orders, days[0])
        assert ltv_refresh.merge_day(history, orders, dt.date(2030, 1, 1))
        assert sorted(spark_rows(ltv_refresh.ltv_of_sums(history.current(), AS_OF)), key=str) == wanted


def test_quarantined_orders_name_their_broken_fields(spark, odd, scratch):
    conforming = conform_orders(spark, odd, f"{scratch}/orders")
    broken = spark.read.parquet(f"{scratch}/orders/quarantine")
    raw = spark.read.parquet(f"{odd}/raw_orders.parquet")
    assert conforming.count() + broken.count() == raw.count()
    named = broken.where(F.array_contains("broken_fields", "tax"))
    assert named.count() == raw.where("tax IS NULL").count() > 0
    assert broken.where(F.size("broken_fields") == 0).count() == 0
    assert conforming.where("exists(items, x -> x.discount_pct IS NULL)").count() == 0
