"""Streaming ingestion: order drops, click topics, status and stock messages."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from pyspark.sql.streaming import StreamingQuery

from lakecart.functions.timeparse import parse_iso8601, utc_date
from lakecart.operators.clickstream import clickstream_daily
from lakecart.operators.orders import orders_accepted, orders_rejected, transform_orders
from lakecart.schemas import CLICK_EVENT, RAW_ORDER
from lakecart.sources.sinks import rebalanced
from lakecart.streaming.sinks import BATCH_COLUMN, batch_folder, update_log_writer

# Micro-batch interval of the topic streams.
TOPIC_TRIGGER = "10 seconds"
# Text layout of message timestamps: ISO-8601 with microseconds and offset.
MESSAGE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def order_drop_stream(spark: SparkSession, landing: str, max_files_per_trigger: int = 1) -> DataFrame:
    """New order drop files under ``landing`` as a stream, read with the declared schema."""
    return (
        spark.readStream.schema(RAW_ORDER)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing)
    )


def curate_drop_stream(
    drops: DataFrame,
    curated_path: str,
    rejects_path: str,
    checkpoint: str,
    run_ts: str | dt.datetime | None = None,
    available_now: bool = True,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Curate each landed drop once: accepted rows to the curated table, rejects by drop date.

    Both outputs use Spark's file sink, whose commit log records every
    micro-batch, so a restart from the checkpoints neither skips nor repeats
    a file.
    """
    scored = transform_orders(drops, run_ts)
    accepted = (
        orders_accepted(scored)
        .writeStream.format("parquet")
        .option("path", curated_path)
        .option("checkpointLocation", f"{checkpoint}/accepted")
        .partitionBy("year", "month")
        .outputMode("append")
    )
    rejected = (
        orders_rejected(scored)
        .writeStream.format("parquet")
        .option("path", rejects_path)
        .option("checkpointLocation", f"{checkpoint}/rejected")
        .partitionBy("drop_date")
        .outputMode("append")
    )
    return (
        _trigger(accepted, available_now, TOPIC_TRIGGER).start(),
        _trigger(rejected, available_now, TOPIC_TRIGGER).start(),
    )


def parse_click_messages(messages: DataFrame) -> DataFrame:
    """Typed click events from JSON message values, with ``event_time`` and ``is_bad``.

    A message that cannot be read, or lacks an id, type or readable event
    time, is flagged rather than dropped.  ``message`` holds the text of flagged
    ones as it came, so they can be repaired and sent again.
    """
    parsed = messages.select(
        F.from_json(F.col("value"), CLICK_EVENT, {"timestampFormat": MESSAGE_TIME_FORMAT, "mode": "PERMISSIVE"}).alias("m"),
        F.col("value"),
    ).select("m.*", "value")
    timed = parsed.withColumn("event_time", parse_iso8601("timestamp"))
    bad = F.col("event_id").isNull() | F.col("event_type").isNull() | F.col("event_time").isNull()
    return timed.withColumn("is_bad", bad).withColumn("message", F.when(F.col("is_bad"), F.col("value"))).drop("value")


def ingest_click_topic(
    messages: DataFrame,
    events_path: str,
    quarantine_path: str,
    checkpoint: str,
    available_now: bool = False,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Parse a click topic every 10 seconds; good events and bad messages go to separate sinks."""
    typed = parse_click_messages(messages)
    good = (
        typed.filter(~F.col("is_bad"))
        .drop("message")
        .writeStream.format("parquet")
        .option("path", events_path)
        .option("checkpointLocation", f"{checkpoint}/good")
    )
    bad = (
        typed.filter(F.col("is_bad"))
        .writeStream.format("parquet")
        .option("path", quarantine_path)
        .option("checkpointLocation", f"{checkpoint}/bad")
    )
    return (
        _trigger(good, available_now, TOPIC_TRIGGER).start(),
        _trigger(bad, available_now, TOPIC_TRIGGER).start(),
    )


def on_time_clicks(events: DataFrame, delay_hours: int = 1) -> DataFrame:
    """Events of known customers that arrived at most ``delay_hours`` after their UTC day closed.

    Lateness is judged per event from its own arrival time, so it does not
    depend on where micro-batches split or in which order files arrive.
    """
    event_time = parse_iso8601("timestamp")
    closes = F.date_trunc("day", event_time) + F.expr(f"INTERVAL {24 + int(delay_hours)} HOURS")
    return events.filter(event_time.isNotNull() & F.col("customer_id").isNotNull() & (F.col("received_at") <= closes))


def windowed_click_counts(events: DataFrame, delay_hours: int = 1) -> DataFrame:
    """On-time events per customer and UTC day; exact copies count once.

    Directly on a stream, every distinct event stays in state.  A stream
    that runs for long uses :func:`count_clicks_by_day`.
    """
    start = F.date_trunc("day", parse_iso8601("timestamp"))
    distinct = on_time_clicks(events, delay_hours).dropDuplicates(CLICK_EVENT.fieldNames())
    return (
        distinct.withColumn("window_start", start)
        .withColumn("window_end", F.col("window_start") + F.expr("INTERVAL 1 DAY"))
        .groupBy("customer_id", "window_start", "window_end")
        .agg(F.count(F.lit(1)).alias("events"))
    )


def latest_order_status_stream(updates: DataFrame) -> DataFrame:
    """Per order: latest status message by event time then id, and distinct messages counted."""
    valid = updates.filter(F.col("order_status").isNotNull()).dropDuplicates(["update_id"])
    return valid.groupBy("order_id").agg(
        F.max(F.struct("ts", "update_id", "order_status")).alias("latest"),
        F.count(F.lit(1)).alias("updates"),
    ).select(
        "order_id",
        F.col("latest.order_status").alias("order_status"),
        F.col("latest.ts").alias("status_ts"),
        F.col("latest.update_id").alias("update_id"),
        "updates",
    )


def stock_changes_stream(changes: DataFrame, products: DataFrame) -> DataFrame:
    """Summed stock changes per known product from a change stream (NULL delta counts 0)."""
    known = changes.dropDuplicates(["change_id"]).join(products.select("product_id"), "product_id", "inner")
    return known.groupBy("product_id").agg(
        F.sum(F.coalesce(F.col("delta"), F.lit(0))).alias("total_delta"),
        F.count(F.lit(1)).alias("changes"),
    )


def stock_levels(products: DataFrame, totals: DataFrame) -> DataFrame:
    """Opening stock plus summed changes for every product in the catalog."""
    joined = products.select("product_id", F.coalesce(F.col("stock_quantity"), F.lit(0)).alias("opening_stock")).join(
        totals, "product_id", "left"
    )
    return joined.select(
        "product_id",
        F.col("opening_stock").cast("bigint").alias("opening_stock"),
        F.coalesce(F.col("total_delta"), F.lit(0)).cast("bigint").alias("total_delta"),
        (F.col("opening_stock") + F.coalesce(F.col("total_delta"), F.lit(0))).cast("bigint").alias("stock_level"),
        F.coalesce(F.col("changes"), F.lit(0)).cast("bigint").alias("changes"),
    )


def run_update_stream(aggregated: DataFrame, log_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Run a stateful aggregation in update mode into a retry-safe update log."""
    writer = (
        aggregated.writeStream.outputMode("update")
        .foreachBatch(update_log_writer(log_path))
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, available_now, TOPIC_TRIGGER).start()


def first_received_batch(batch: DataFrame, key: str = "event_id", order_col: str = "received_at") -> DataFrame:
    """One row per key within a batch: the earliest by ``order_col`` (a partial aggregate).

    Rows received at the same instant are told apart by their other columns
    in order, NULL first, so every run keeps the same row.
    """
    cols = [order_col] + [c for c in batch.columns if c not in (key, order_col)]
    earliest = batch.groupBy(key).agg(F.min(F.struct(*[F.col(c) for c in cols])).alias("__row"))
    return earliest.select(key, *[F.col(f"__row.{c}").alias(c) for c in cols]).select(*batch.columns)


def _written(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        # Nothing written yet; any other fault must not pass for that.
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def append_events_once(
    events: DataFrame,
    path: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Append click events to a folder partitioned by arrival day, each event id once.

    Each micro-batch keeps the first-received row of every id, drops ids
    already written, however long ago (read from the output itself, event
    ids only), and writes the rest below ``received_date=<day>/batch_id=<n>``.  A
    retried batch replaces exactly its own folders, so the output holds
    every event once across restarts.  Read it with :func:`read_appended`.
    """
    spark = events.sparkSession

    def process(batch: DataFrame, batch_id: int) -> None:
        first = first_received_batch(batch).withColumn("received_date", utc_date("received_at"))
        if first.isEmpty():
            return
        new = first
        previous = _written(spark, path)
        if previous is not None:
            seen = previous.filter(F.col(BATCH_COLUMN) < batch_id).select("event_id")
            new = first.join(seen, "event_id", "left_anti")
        (
            new.withColumn(BATCH_COLUMN, F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("received_date", BATCH_COLUMN)
            .parquet(path)
        )

    writer = events.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, TOPIC_TRIGGER).start()


def read_appended(spark: SparkSession, path: str) -> DataFrame:
    """The events written by :func:`append_events_once`, with their ``received_date``."""
    return spark.read.parquet(path).drop(BATCH_COLUMN)


def maintain_by_day(
    events: DataFrame,
    rollup: Callable[[DataFrame], DataFrame],
    store_path: str,
    log_path: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep a rollup per customer and event day current from the event stream.

    Each micro-batch appends its events to an event store laid out by
    event day and batch (a retried batch replaces its own folders), then
    recomputes only the customer-days the batch touched from all stored
    events of those days, and logs the new rows.  Only the touched days'
    folders are read, so a batch costs what its days hold, not the whole
    history.  The result is exact whatever the batch boundaries, however
    late an event or a copy of it arrives.
    """
    spark = events.sparkSession

    def process(batch: DataFrame, batch_id: int) -> None:
        stored = (
            batch.withColumn("event_date", utc_date(parse_iso8601("timestamp")))
            .filter(F.col("event_date").isNotNull() & F.col("customer_id").isNotNull())
            .withColumn(BATCH_COLUMN, F.lit(batch_id))
        )
        (
            rebalanced(stored, ["event_date"])
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("event_date", BATCH_COLUMN)
            .parquet(store_path)
        )
        # Declared, since a store without rows yet has no file to take a schema from.
        store = spark.read.schema(stored.schema).parquet(store_path)
        fresh = store.filter(F.col(BATCH_COLUMN) == batch_id)
        touched = fresh.select("customer_id", "event_date").distinct()
        # The days a batch touches: bounded by the span of its event times.
        days = [r["event_date"] for r in fresh.select("event_date").distinct().collect()]
        if not days:
            return
        history = store.filter(F.col("event_date").isin(days) & (F.col(BATCH_COLUMN) <= batch_id))
        affected = history.join(touched, ["customer_id", "event_date"], "left_semi").drop(BATCH_COLUMN, "event_date")
        rollup(affected).write.mode("overwrite").parquet(batch_folder(log_path, batch_id))

    writer = events.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, TOPIC_TRIGGER).start()


def maintain_daily_rollup(
    events: DataFrame, store_path: str, daily_log_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep the daily per-customer click rollup current from the event stream."""
    return maintain_by_day(events, clickstream_daily, store_path, daily_log_path, checkpoint, available_now)


def count_clicks_by_day(
    events: DataFrame, store_path: str, log_path: str, checkpoint: str, delay_hours: int = 1, available_now: bool = True
) -> StreamingQuery:
    """Keep the counts of :func:`windowed_click_counts` current; late events are not even stored."""
    return maintain_by_day(
        on_time_clicks(events, delay_hours),
        lambda day_events: windowed_click_counts(day_events, delay_hours),
        store_path, log_path, checkpoint, available_now,
    )
