"""Streams fed in several files, with a late event, redeliveries and a restart.

Inputs are small rows written by the test; each stream runs to completion
with ``availableNow``, stops, gets more files and resumes from its checkpoint.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lakecart.jobs.common import load
from lakecart.operators.clickstream import clickstream_daily
from lakecart.operators.orders import orders_accepted, transform_orders
from lakecart.schemas import CLICK_EVENT, ORDER_UPDATE, RAW_ORDER
from lakecart.streaming import ingest
from lakecart.streaming.sinks import read_update_log

UTC = dt.timezone.utc


def _wait(queries):
    for q in queries if isinstance(queries, (list, tuple)) else [queries]:
        q.awaitTermination()


def test_drop_stream_resumes_without_repeating(spark, sf001, scratch):
    raw = load(spark, sf001, "raw_orders")
    landing = f"{scratch}/landing"
    raw.filter("drop_date < '2025-07-01'").coalesce(2).write.parquet(f"{landing}/a")

    def run():
        drops = spark.readStream.schema(RAW_ORDER).option("maxFilesPerTrigger", 1).parquet(f"{landing}/*/")
        _wait(ingest.curate_drop_stream(drops, f"{scratch}/curated", f"{scratch}/rejects", f"{scratch}/ckpt", "2026-07-01T00:00:00Z"))

    run()
    raw.filter("drop_date >= '2025-07-01'").coalesce(2).write.parquet(f"{landing}/b")
    run()
    run()  # nothing new: a third run must not repeat anything
    got = spark.read.parquet(f"{scratch}/curated").select(*raw.columns, "order_total", "data_quality_score")
    want = orders_accepted(transform_orders(raw, "2026-07-01T00:00:00Z")).select(*raw.columns, "order_total", "data_quality_score")
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def _click(eid, customer, ts_text, received, etype="page_view", session="S1", dur=10):
    return (eid, customer, session, ts_text, etype, None, "/", None, "web", "ff", dur, received)


def t(hours):
    return dt.datetime(2026, 6, 1, 0, 0, tzinfo=UTC) + dt.timedelta(hours=hours)


def test_windowed_counts_drop_late_events_and_copies(spark, scratch):
    first = [
        _click("E1", "C1", "2026-06-01T10:00:00Z", t(10)),
        _click("E1", "C1", "2026-06-01T10:00:00Z", t(10)),  # redelivered copy
        _click("E2", "C1", "2026-06-01T23:00:00Z", t(23)),
    ]
    second = [
        _click("E3", "C1", "2026-06-01T23:30:00Z", t(24.5)),  # 30 minutes after the day closed: counted
        _click("E4", "C1", "2026-06-01T22:00:00Z", t(26)),  # 2 hours after: late, dropped
        _click("E5", "C2", "2026-06-02T01:00:00Z", t(26)),
        _click("E6", None, "2026-06-02T01:00:00Z", t(26)),  # anonymous: left out
    ]
    spark.createDataFrame(first, CLICK_EVENT).coalesce(1).write.parquet(f"{scratch}/in/a")

    def run():
        events = spark.readStream.schema(CLICK_EVENT).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/in/*/")
        _wait(ingest.run_update_stream(ingest.windowed_click_counts(events, 1), f"{scratch}/log", f"{scratch}/ckpt"))

    run()
    spark.createDataFrame(second, CLICK_EVENT).coalesce(1).write.parquet(f"{scratch}/in/b")
    run()
    got = {(r["customer_id"], r["window_start"].astimezone(UTC).day): r["events"]
           for r in read_update_log(spark, f"{scratch}/log", ["customer_id", "window_start", "window_end"]).collect()}
    assert got == {("C1", 1): 3, ("C2", 2): 1}


def test_daily_counts_take_events_that_arrive_days_out_of_order(spark, scratch):
    early = [_click("E1", "C1", "2026-06-01T10:00:00Z", t(10))]
    newest = [_click("E9", "C1", "2026-06-20T10:00:00Z", t(19 * 24 + 10))]
    delayed = [
        _click("E1", "C1", "2026-06-01T10:00:00Z", t(10)),  # the copy's file comes 19 days after the first
        _click("E2", "C1", "2026-06-01T11:00:00Z", t(11)),  # received on time, its file read 19 days later
        _click("E3", "C1", "2026-06-01T11:00:00Z", t(26)),  # late: received 2 hours after its day closed
    ]
    for name, rows in (("a", early), ("b", newest), ("c", delayed), ("d", [])):
        spark.createDataFrame(rows, CLICK_EVENT).coalesce(1).write.parquet(f"{scratch}/in/{name}")
        events = spark.readStream.schema(CLICK_EVENT).parquet(f"{scratch}/in/*/")
        _wait(ingest.count_clicks_by_day(events, f"{scratch}/store", f"{scratch}/log", f"{scratch}/ckpt"))
    log = read_update_log(spark, f"{scratch}/log", ["customer_id", "window_start", "window_end"])
    assert {(r.window_start.astimezone(UTC).day, r.events) for r in log.collect()} == {(1, 2), (20, 1)}


def test_order_status_stream_keeps_latest_and_counts_distinct_messages(spark, scratch):
    ts = dt.datetime(2026, 6, 1, tzinfo=UTC)
    first = [(1, "O1", "pending", ts), (1, "O1", "pending", ts), (2, "O1", "SHIPPED", ts + dt.timedelta(hours=2))]
    second = [(3, "O1", "delivered", ts + dt.timedelta(hours=1)), (4, "O1", None, ts + dt.timedelta(hours=5)),
              (5, "O2", "pending", ts), (6, "O2", "cancelled", ts)]
    spark.createDataFrame(first, ORDER_UPDATE).write.parquet(f"{scratch}/in/a")

    def run():
        updates = spark.readStream.schema(ORDER_UPDATE).parquet(f"{scratch}/in/*/")
        _wait(ingest.run_update_stream(ingest.latest_order_status_stream(updates), f"{scratch}/log", f"{scratch}/ckpt"))

    run()
    spark.createDataFrame(second, ORDER_UPDATE).write.parquet(f"{scratch}/in/b")
    run()
    got = {r["order_id"]: (r["order_status"], r["update_id"], r["updates"])
           for r in read_update_log(spark, f"{scratch}/log", ["order_id"]).collect()}
    assert got == {"O1": ("SHIPPED", 2, 3), "O2": ("cancelled", 6, 2)}


def test_exactly_once_append_survives_restart(spark, sf001, scratch):
    clicks = load(spark, sf001, "clickstream")
    clicks.filter("received_at < '2025-10-01'").coalesce(2).write.parquet(f"{scratch}/in/a")

    def run():
        events = spark.readStream.schema(CLICK_EVENT).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/in/*/")
        _wait(ingest.append_events_once(events, f"{scratch}/out", f"{scratch}/ckpt"))

    run()
    clicks.filter("received_at >= '2025-10-01'").coalesce(2).write.parquet(f"{scratch}/in/b")
    run()
    out = ingest.read_appended(spark, f"{scratch}/out")
    assert out.count() == out.select("event_id").distinct().count() == clicks.select("event_id").distinct().count()
    first = clicks.groupBy("event_id").agg(F.min("received_at").alias("received_at"))
    assert out.select("event_id", "received_at").exceptAll(first).count() == 0


def test_daily_rollup_stream_equals_batch(spark, sf001, scratch):
    clicks = load(spark, sf001, "clickstream")
    clicks.filter("received_at < '2025-09-01'").coalesce(2).write.parquet(f"{scratch}/in/a")

    def run():
        events = spark.readStream.schema(CLICK_EVENT).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/in/*/")
        _wait(ingest.maintain_daily_rollup(events, f"{scratch}/store", f"{scratch}/daily", f"{scratch}/ckpt"))

    run()
    clicks.filter("received_at >= '2025-09-01'").coalesce(2).write.parquet(f"{scratch}/in/b")
    run()
    cols = ["customer_id", "event_date", "page_views", "product_views", "add_to_cart", "time_on_site", "session_duration"]
    got = read_update_log(spark, f"{scratch}/daily", ["customer_id", "event_date"]).select(*cols)
    want = clickstream_daily(clicks).select(*cols)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_topic_messages_are_parsed_and_bad_ones_flagged(spark):
    good = '{"event_id":"E1","customer_id":"C1","session_id":"S","timestamp":"2026-06-01T10:00:00Z","event_type":"page_view","page_url":"/","device":"web","browser":"ff","session_duration_sec":3,"received_at":"2026-06-01T10:00:01.250000Z"}'
    bad_time = good.replace("2026-06-01T10:00:00Z", "1751328000000")
    # Deliberately broken JSON, made up for the test.
    junk = "{not json"
    msgs = spark.createDataFrame([(good,), (bad_time,), (junk,)], "value string")
    rows = ingest.parse_click_messages(msgs).collect()
    assert [r["is_bad"] for r in rows] == [False, True, True]
    assert rows[0]["received_at"].astimezone(UTC) == dt.datetime(2026, 6, 1, 10, 0, 1, 250000, tzinfo=UTC)
    assert rows[0]["referrer"] is None
    assert [r["message"] for r in rows] == [None, bad_time, junk]
