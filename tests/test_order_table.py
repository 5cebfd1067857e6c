"""The kept orders table, appends by date, and keys that plans do not show."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from lakecart.jobs import lake, storage
from lakecart.jobs.common import load
from lakecart.operators import governance, quality
from lakecart.operators.merge import merge_latest
from lakecart.operators.orders import orders_accepted, transform_orders
from lakecart.plans.order_table import merge_drops, write_statuses
from lakecart.plans.upkeep import compact_table
from lakecart.schemas import ORDER_UPDATE, RAW_ORDER
from lakecart.sources import sinks
from lakecart.sources.history import TableHistory


def _orders(spark, *rows):
    raw = [(i, "C1", "2025-01-01T00:00:00", s, [], 10.0, 0.8, 9.99, 0.0, None, "paypal", "web", dt.date(2025, 1, d)) for i, s, d in rows]
    return orders_accepted(transform_orders(spark.createDataFrame(raw, RAW_ORDER), "2026-07-01T00:00:00Z"))


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_drops_merge_into_the_kept_table(spark, scratch):
    first, second = _orders(spark, ("A", "pending", 1), ("B", "pending", 1)), _orders(spark, ("A", "shipped", 2), ("C", "pending", 2))
    merge_drops(TableHistory(spark, scratch), first)
    updates = spark.createDataFrame([(1, "B", "delivered", dt.datetime(2025, 1, 3)), (2, "X", "lost", None)], ORDER_UPDATE)
    written = write_statuses(TableHistory(spark, scratch), updates)
    assert {(r.order_id, r.order_status, r.current_status, r.updates) for r in written.collect()} == {
        ("A", "pending", "pending", 0), ("B", "pending", "delivered", 1)}
    merged = merge_drops(TableHistory(spark, scratch), second)
    assert {(r.order_id, r.order_status) for r in merged.collect()} == {("A", "shipped"), ("B", "pending"), ("C", "pending")}
    for again in (first, second):
        assert _same(merge_drops(TableHistory(spark, scratch), again), merged)


def test_a_second_run_of_the_job_leaves_one_table(spark, odd, scratch):
    once = storage.upsert_orders(spark, odd, scratch)
    assert _same(storage.upsert_orders(spark, odd, scratch), once)
    assert os.listdir(scratch) == ["curated_orders"]


def test_customers_replace_those_of_the_run_before(spark, odd, scratch):
    for _ in range(2):
        customers = lake.load_shoppers(spark, odd, scratch)
    assert _same(customers, load(spark, odd, "shoppers").distinct())
    assert sorted(os.listdir(scratch)) == ["contract_report", "customers"]


def test_each_date_is_appended_on_its_own(spark, scratch):
    days = [dt.date(2025, 1, 2), dt.date(2025, 1, 1), None, dt.date(2025, 1, 1)]
    rows = spark.createDataFrame(list(enumerate(days)), "v int, d date")
    sinks.append_by_date(rows, f"{scratch}/t", f"{scratch}/staging", "d")
    assert _same(spark.read.parquet(f"{scratch}/t").select("v", "d"), rows)


def test_no_plan_shows_the_key(spark):
    key = bytes(range(1, 33))
    people = spark.createDataFrame([("C1", "a@x.test")], "customer_id string, email string")
    encrypted = governance.encrypt_columns(people, ["email"], key)
    encrypted.collect()
    plans = encrypted._jdf.queryExecution().toString().lower()
    assert "aes_encrypt" in plans or "aesencrypt" in plans
    for shown in (key.hex(), " ".join(f"{b:02x}" for b in key), key.decode("latin-1"), ", ".join(map(str, key))):
        assert shown.lower() not in plans


def test_large_partitions_are_written_by_several_tasks(spark, scratch):
    rows = spark.range(1000).select("id", F.when(F.col("id") < 950, "large").when(F.col("id") < 990, "small").alias("p"))
    compact_table(rows, f"{scratch}/t", ["p"], 100)
    assert _same(spark.read.parquet(f"{scratch}/t").select("id", "p"), rows)
    files = {p: glob.glob(f"{scratch}/t/p={p}/*.parquet") for p in ("large", "small", "__HIVE_DEFAULT_PARTITION__")}
    assert len(files["small"]) == len(files["__HIVE_DEFAULT_PARTITION__"]) == 1
    assert len(files["large"]) >= 10 and max(spark.read.parquet(f).count() for f in files["large"]) <= 100


def test_failed_checks_reach_the_caller_as_warning_or_error(spark):
    report = spark.createDataFrame([("row_count", "order_id", 1.0, False)], "check string, column string, observed double, passed boolean")
    with pytest.warns(quality.QualityCheckFailed, match="row_count/order_id"):
        quality.require_passed(report, only_warn=True)
    with pytest.raises(quality.QualityCheckFailed):
        quality.require_passed(report)


def test_ties_between_versions_fall_the_same_way_in_any_order(spark):
    a, b = _orders(spark, ("A", "pending", 1)), _orders(spark, ("A", "shipped", 1))
    assert _same(merge_latest(a, b), merge_latest(b, a))
