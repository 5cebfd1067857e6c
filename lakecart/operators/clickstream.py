"""Click events: event-time reading, de-duplication and the daily per-customer rollup."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakecart.functions.timeparse import parse_iso8601, utc_date
from lakecart.schemas import CLICK_COLUMNS

# Event types counted by the daily rollup, compared exactly.
PAGE_VIEW = "page_view"
PRODUCT_VIEW = "product_view"
ADD_TO_CART = "add_to_cart"

# Wide free-text columns that only matter for telling exact copies apart.
_WIDE_COLUMNS = ["page_url", "referrer", "device", "browser"]


def with_event_time(events: DataFrame) -> DataFrame:
    """Add ``event_time`` (the timestamp text read as ISO-8601) and its UTC ``event_date``."""
    return events.withColumn("event_time", parse_iso8601("timestamp")).withColumn(
        "event_date", utc_date("event_time")
    )


def copy_fingerprint() -> Column:
    """A 64-bit digest of the wide text columns.

    Rows are de-duplicated on their narrow columns in full plus this digest,
    so the shuffle carries 8 bytes instead of URLs that can run to kilobytes.
    Two different events would have to agree on id, customer, session, time,
    type, product, duration and arrival time and still collide in 64 bits to
    be merged.
    """
    # The hash passes over NULLs, so which columns are NULL is hashed as well.
    return F.xxhash64(*[x for c in _WIDE_COLUMNS for x in (F.col(c).isNull(), F.col(c))])


def distinct_events(events: DataFrame) -> DataFrame:
    """The events without exact repeated rows, and without the wide text columns."""
    narrow = [c for c in CLICK_COLUMNS if c not in _WIDE_COLUMNS]
    return events.select(*narrow, copy_fingerprint().alias("copy_fp")).dropDuplicates().drop("copy_fp")


def curate_clickstream(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split distinct events into readable ones and those whose time cannot be read.

    Returns ``(curated, quarantined)``; curated rows carry ``event_time`` and
    ``event_date``.  Together they are exactly the distinct input rows.
    """
    distinct = events.select(*CLICK_COLUMNS).dropDuplicates()
    timed = with_event_time(distinct)
    curated = timed.filter(F.col("event_time").isNotNull())
    quarantined = timed.filter(F.col("event_time").isNull()).select(*CLICK_COLUMNS)
    return curated, quarantined


def clickstream_daily(events: DataFrame) -> DataFrame:
    """One row per customer and UTC day with page, product and cart events and session time.

    Exact repeated rows count once; events without a customer or a readable
    time are left out.  A session (customer, day, session id) lasts its
    greatest ``session_duration_sec``; ``time_on_site`` sums the sessions and
    ``session_duration`` averages them.

    The work runs as three aggregations of shrinking width: distinct events,
    sessions, days.  Each is partial before its shuffle, so a customer that
    sends a large share of all events is collapsed map-side rather than
    landing whole in one task.
    """
    timed = (
        events.filter(F.col("customer_id").isNotNull())
        .withColumn("event_time", parse_iso8601("timestamp"))
        .filter(F.col("event_time").isNotNull())
    )
    distinct = timed.select(
        "customer_id", "session_id", "event_time", "event_type", "session_duration_sec",
        "event_id", "timestamp", "product_id", "received_at",
        copy_fingerprint().alias("copy_fp"),
    ).dropDuplicates()
    sessions = (
        distinct.withColumn("event_date", utc_date("event_time"))
        .groupBy("customer_id", "event_date", "session_id")
        .agg(
            F.count_if(F.col("event_type") == PAGE_VIEW).alias("page_views"),
            F.count_if(F.col("event_type") == PRODUCT_VIEW).alias("product_views"),
            F.count_if(F.col("event_type") == ADD_TO_CART).alias("add_to_cart"),
            F.max("session_duration_sec").alias("session_length"),
        )
    )
    return sessions.groupBy("customer_id", "event_date").agg(
        F.sum("page_views").alias("page_views"),
        F.sum("product_views").alias("product_views"),
        F.sum("add_to_cart").alias("add_to_cart"),
        F.sum("session_length").alias("time_on_site"),
        F.avg("session_length").alias("session_duration"),
    )
