"""Upkeep laws: repeatable backfills, staged publishing, replays, compaction, migration, loads."""

from __future__ import annotations

import datetime as dt
import glob
import os
import uuid

from pyspark.sql import functions as F

from lakecart.jobs.common import load
from lakecart.operators.merge import merge_latest
from lakecart.operators.orders import orders_accepted, orders_rejected, transform_orders
from lakecart.plans import upkeep
from lakecart.schemas import CUSTOMER, RAW_ORDER, SCORED_ORDER_COLUMNS
from lakecart.sources import readers, sinks

RUN = "2026-07-01T00:00:00Z"


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_backfill_replaces_range_clears_stale_and_repeats_cleanly(spark, sf001, scratch):
    raw = load(spark, sf001, "raw_orders")
    accepted = orders_accepted(transform_orders(raw, RUN)).select(*SCORED_ORDER_COLUMNS)
    in_range = F.col("drop_date").between("2025-03-01", "2025-03-31")
    # Stale rows made up for the test: old rows re-dated into the range, plus
    # a date inside the range that has no drop at all.
    stale = accepted.filter("drop_date < '2025-02-01'").limit(5).withColumn("drop_date", F.lit(dt.date(2025, 3, 10)))
    ghost = accepted.filter("drop_date < '2025-02-01'").limit(3).withColumn("drop_date", F.lit(dt.date(2025, 3, 31)))
    raw_no_31 = raw.filter(F.col("drop_date") != dt.date(2025, 3, 31))
    table = f"bf_{uuid.uuid4().hex[:8]}"
    accepted.filter(~in_range).unionByName(stale).unionByName(ghost).write.format("parquet").option(
        "path", f"{scratch}/t"
    ).partitionBy("drop_date").saveAsTable(table)
    upkeep.backfill_orders(spark, raw_no_31, "2025-03-01", "2025-03-31", table, RUN)
    once = spark.table(table).select(*SCORED_ORDER_COLUMNS).collect()
    upkeep.backfill_orders(spark, raw_no_31, "2025-03-01", "2025-03-31", table, RUN)
    twice = spark.table(table).select(*SCORED_ORDER_COLUMNS)
    want = orders_accepted(transform_orders(raw_no_31, RUN)).select(*SCORED_ORDER_COLUMNS)
    assert _same(twice, want)
    assert sorted(map(tuple, once)) == sorted(map(tuple, twice.collect()))


def test_publish_keeps_failing_drops_out(spark, scratch):
    def order(oid, subtotal, drop):
        return (oid, "C1", "2025-01-01T00:00:00", "pending", [], subtotal, 0.0, 0.0, 0.0, None, "paypal", "web", drop)

    good_day, bad_day = dt.date(2025, 1, 1), dt.date(2025, 1, 2)
    rows = [order(f"G{i}", 10.0, good_day) for i in range(40)]
    rows += [order(f"B{i}", 10.0, bad_day) for i in range(10)] + [order("BX", None, bad_day)]
    raw = spark.createDataFrame(rows, RAW_ORDER)
    report = {r["drop_date"]: r for r in upkeep.publish_if_clean(spark, raw, f"{scratch}/stage", f"{scratch}/cur", RUN).collect()}
    assert report[good_day]["published"] and not report[bad_day]["published"]
    curated = spark.read.parquet(f"{scratch}/cur")
    assert {r["drop_date"] for r in curated.select("drop_date").distinct().collect()} == {good_day}
    assert curated.count() == 40


def test_replay_admits_fixed_rows_once(spark, scratch):
    def order(oid, tax, subtotal=100.0):
        return (oid, "C1", "2025-01-01T00:00:00", "pending", [], subtotal, tax, 0.0, 0.0, None, "paypal", "web", dt.date(2025, 1, 1))

    raw = spark.createDataFrame([order("A", 8.0), order("R1", None), order("R1", None), order("A", None), order("N", None, None)], RAW_ORDER)
    scored = transform_orders(raw, RUN)
    admitted, remaining = upkeep.replay_rejects(orders_accepted(scored), orders_rejected(scored), upkeep.tax_fix(), RUN)
    got = admitted.collect()
    assert [r["order_id"] for r in got] == ["R1", "R1"] and got[0]["tax"] == 8.0
    assert sorted(r["order_id"] for r in remaining.collect()) == ["A", "N"]
    assert remaining.filter("order_id = 'A'").first()["tax"] is None


def test_compaction_writes_one_file_per_partition(spark, sf001, scratch):
    clicks = load(spark, sf001, "clickstream").repartition(50).withColumn("d", F.to_date("received_at"))
    upkeep.compact_table(clicks, f"{scratch}/c", ["d"], 1_000_000)
    back = spark.read.parquet(f"{scratch}/c")
    assert _same(back.select(*clicks.columns), clicks)
    for folder in glob.glob(f"{scratch}/c/d=*"):
        assert len([f for f in os.listdir(folder) if f.endswith(".parquet")]) == 1


def test_migration_renames_adds_and_drops(spark, sf001):
    raw = load(spark, sf001, "raw_orders")
    old = raw.limit(10).withColumnRenamed("payment_method", "pay_method").drop("source")
    new = raw.limit(5)
    out = upkeep.migrate_schema([old, new], {"pay_method": "payment_method"}, {"currency": "USD"}, ["shipping_address"])
    assert "shipping_address" not in out.columns and "pay_method" not in out.columns
    assert out.filter("currency = 'USD'").count() == 15
    assert out.filter("source IS NULL").count() >= 10


def test_read_as_of_load_picks_the_latest_load_not_above(spark):
    history = spark.createDataFrame([(1, 20250131), (2, 20250228), (3, 20250331)], "v int, load_id bigint")
    assert [r["v"] for r in upkeep.read_as_of_load(history, 20250315).collect()] == [2]
    assert upkeep.read_as_of_load(history, 20240101).count() == 0


def test_merge_is_order_free_and_repeatable(spark):
    a = spark.createDataFrame([("O1", dt.date(2025, 1, 1), "pending"), ("O2", dt.date(2025, 1, 1), "x")], "order_id string, drop_date date, s string")
    b = spark.createDataFrame([("O1", dt.date(2025, 1, 5), "shipped"), ("O1", dt.date(2025, 1, 5), "shipped")], "order_id string, drop_date date, s string")
    ab = merge_latest(merge_latest(a.limit(0), a), b)
    ba = merge_latest(merge_latest(a.limit(0), b), a)
    assert _same(ab, ba) and _same(merge_latest(ab, b), ab)
    assert {r["order_id"]: r["s"] for r in ab.collect()} == {"O1": "shipped", "O2": "x"}


def test_csv_and_jsonl_round_trips_keep_awkward_values(spark, odd, scratch):
    # Made-up values for the test: separators, quotes, line breaks, padding and empty text.
    rows = [("C1", 'a,"b"\nc', " pad ", "", None, None, None, "2024-01-01", None, False, "é", None)]
    df = spark.createDataFrame(rows, CUSTOMER).unionByName(load(spark, odd, "shoppers"))
    sinks.write_csv(df, f"{scratch}/csv")
    assert _same(readers.read_csv(spark, f"{scratch}/csv", CUSTOMER), df)
    raw = load(spark, odd, "raw_orders")
    sinks.write_jsonl(raw, f"{scratch}/jsonl")
    assert _same(readers.read_jsonl(spark, f"{scratch}/jsonl", RAW_ORDER), raw)


def test_partition_overwrite_leaves_other_partitions(spark, scratch):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "v int, p string")
    sinks.overwrite_partitions(df, f"{scratch}/t", ["p"])
    sinks.overwrite_partitions(spark.createDataFrame([(3, "b")], "v int, p string"), f"{scratch}/t", ["p"])
    assert sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/t").collect()) == [(1, "a"), (3, "b")]


def test_dated_drop_reads_only_its_folder(spark, sf001, scratch):
    raw = load(spark, sf001, "raw_orders")
    raw.write.partitionBy("drop_date").parquet(f"{scratch}/drops")
    one = readers.scan_dated_drop(spark, f"{scratch}/drops", "2025-06-15")
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "2025-06-15" in plan
    assert one.count() == raw.filter("drop_date = '2025-06-15'").count()
    assert readers.scan_dated_drop(spark, f"{scratch}/drops", "1999-01-01").count() == 0
