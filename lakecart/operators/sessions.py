"""Visits rebuilt from event times, and how far they get towards a purchase.

Events of one visitor that lie less than the gap apart always belong to one
session.  Events are therefore first added up per visitor and stretch of time
as long as the gap, which is partial before the shuffle; only these stretches
are then put in order.  A visitor has at most one per gap of calendar time,
however many events it sends.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakecart.functions.timeparse import parse_iso8601, utc_date
from lakecart.operators.clickstream import copy_fingerprint

GAP_MINUTES = 30
# Steps towards a purchase, in order, with the column that counts sessions that got there.
FUNNEL = [("product_view", "viewed"), ("add_to_cart", "carted"), ("checkout", "checked_out"), ("purchase", "purchased")]

_VISITOR = ["source", "visitor_id"]


def visit_events(web: DataFrame, app: DataFrame) -> DataFrame:
    """Distinct web and app events as ``source``, ``visitor_id``, ``time``, ``customer_id``, ``event_type``.

    Web visitors are told apart by session id, app visitors by installation.
    Exact copies of an event count once; web events without a readable time
    are left out.
    """
    narrow = ["event_id", "customer_id", "session_id", "timestamp", "event_type", "product_id", "session_duration_sec", "received_at"]
    distinct_web = web.select(*narrow, copy_fingerprint().alias("copy")).dropDuplicates()
    return (
        distinct_web.select(
            F.lit("web").alias("source"), F.col("session_id").alias("visitor_id"),
            parse_iso8601("timestamp").alias("time"), "customer_id", "event_type",
        )
        .unionByName(
            app.dropDuplicates().select(
                F.lit("app").alias("source"), F.col("install_id").alias("visitor_id"), F.col("ts").alias("time"), "customer_id", "event_type"
            )
        )
        .where(F.col("time").isNotNull())
    )


def _stretches(events: DataFrame, gap_minutes: int, *more: Column) -> DataFrame:
    """Events added up per stretch, each with the ``session_start`` of its session."""
    micros = gap_minutes * 60_000_000
    stretches = events.groupBy(*_VISITOR, F.floor(F.unix_micros("time") / micros).alias("stretch")).agg(
        F.min("time").alias("first"),
        F.max("time").alias("last"),
        F.count(F.lit(1)).alias("events"),
        F.max(F.when(F.col("customer_id").isNotNull(), F.struct("time", "customer_id"))).alias("customer"),
        *more,
    )
    in_order = Window.partitionBy(*_VISITOR).orderBy("stretch")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    starts = F.when(pause.isNull() | (pause > micros), F.col("first"))
    return stretches.withColumn("starts", starts).withColumn("session_start", F.max("starts").over(in_order)).drop("starts")


def sessions(events: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """One row per session: a visitor's events with no pause longer than the gap.

    ``customer_id`` is that of the latest event that has one; of several at
    that time, the last in code-point order.
    """
    return (
        _stretches(events, gap_minutes)
        .groupBy(*_VISITOR, "session_start")
        .agg(F.max("last").alias("session_end"), F.sum("events").alias("events"), F.max("customer").alias("customer"))
        .select(
            *_VISITOR, "session_start", "session_end",
            F.floor((F.unix_micros("session_end") - F.unix_micros("session_start")) / 1_000_000).alias("duration_sec"),
            "events", F.col("customer.customer_id").alias("customer_id"),
        )
    )


def session_funnel(events: DataFrame, steps: Sequence[str], gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Per session the number of ``steps`` it took in order, as ``reached``.

    Each step counts from the moment of the one before; other events may lie
    between.  A stretch of time is summed up by where it leads from every
    number of steps already taken, and a session follows its stretches.
    """
    step = F.lit(None).cast("int")
    for k, name in enumerate(steps):
        step = F.when(F.col("event_type") == name, k + 1).otherwise(step)
    # Steps taken at the same moment count in their order.
    taken = F.collect_set(F.when(step.isNotNull(), F.struct("time", step.alias("step")))).alias("taken")
    stretches = _stretches(events, gap_minutes, taken).withColumn("taken", F.sort_array("taken"))

    def follow(start: int) -> Column:
        return F.aggregate("taken", F.lit(start), lambda at, e: F.when(e["step"] == at + 1, at + 1).otherwise(at))

    leads = F.array(*[follow(k) for k in range(len(steps))], F.lit(len(steps))).alias("leads")
    return (
        stretches.select(*_VISITOR, "session_start", "stretch", leads)
        .groupBy(*_VISITOR, "session_start")
        .agg(F.sort_array(F.collect_list(F.struct("stretch", "leads"))).alias("stretches"))
        .select(
            *_VISITOR, "session_start",
            F.aggregate("stretches", F.lit(0), lambda at, s: F.get(s["leads"], at)).alias("reached"),
        )
    )


def daily_funnel(events: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Sessions per source and UTC day of their start, and how many got to each step of a purchase."""
    reached = session_funnel(events, [name for name, _ in FUNNEL], gap_minutes)
    counts = [F.count_if(F.col("reached") > k).alias(column) for k, (_, column) in enumerate(FUNNEL)]
    return (
        reached.groupBy("source", utc_date("session_start").alias("session_date"))
        .agg(F.count(F.lit(1)).alias("sessions"), *counts)
        .withColumn("conversion_rate", F.col("purchased") / F.col("sessions"))
    )
