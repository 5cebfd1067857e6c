"""Crediting orders to the marketing channel of the buyer's last visit before them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakecart.functions.money import money_sum
from lakecart.functions.timeparse import parse_iso8601

# Days that one task looks at together, per customer.
SLICE_DAYS = 1


def latest_deliveries(orders: DataFrame) -> DataFrame:
    """Of each order id the distinct rows of its last drop, all of them if they differ.

    Rows are told apart by their narrow columns and a 64-bit digest of the
    rest, so order lines do not travel.
    """
    narrow = ["order_id", "drop_date", "customer_id", "order_timestamp", "order_total"]
    rest = F.xxhash64(F.to_json(F.struct(*[c for c in orders.columns if c not in narrow])))
    distinct = orders.select(*narrow, rest.alias("copy")).dropDuplicates()
    latest = F.rank().over(Window.partitionBy("order_id").orderBy(F.col("drop_date").desc_nulls_last()))
    return distinct.withColumn("latest", latest).where("latest = 1").select(*narrow)


def attribute_channels(orders: DataFrame, clicks: DataFrame, slice_days: int = SLICE_DAYS) -> DataFrame:
    """Add ``channel`` and ``click_time``: the customer's last click with a referrer at or before each order.

    An as-of join.  A customer's history is cut into slices of time, so a very
    busy one spreads over many tasks.  Each slice with orders starts with the
    last click before it, carried over from the slices before; a customer has
    at most one row per slice in that step.  Orders without a customer or time
    have no click and skip the join.  ``clicks`` needs ``customer_id``,
    ``timestamp`` and ``referrer``.
    """
    micros = slice_days * 86_400_000_000
    own = ["customer_id", "slice"]
    matched = F.col("customer_id").isNotNull() & F.col("order_timestamp").isNotNull()

    def sliced(df: DataFrame) -> DataFrame:
        return df.withColumn("slice", F.floor(F.unix_micros("time") / micros))

    # One click per customer and moment: the first referrer counts, and copies fall together.
    visits = sliced(
        clicks.where(F.col("customer_id").isNotNull() & F.col("referrer").isNotNull())
        .select("customer_id", parse_iso8601("timestamp").alias("time"), "referrer")
        .where(F.col("time").isNotNull())
        .groupBy("customer_id", "time").agg(F.min("referrer").alias("referrer"))
    ).select(*own, "time", F.struct("time", "referrer").alias("click"))
    buys = sliced(orders.where(matched).withColumn("time", F.col("order_timestamp")))

    before = Window.partitionBy("customer_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        visits.select(*own, "click", F.lit(False).alias("buys"))
        .unionByName(buys.select(*own, F.lit(None).cast(visits.schema["click"].dataType).alias("click"), F.lit(True).alias("buys")))
        .groupBy(*own).agg(F.max("click").alias("click"), F.max("buys").alias("buys"))
        .withColumn("click", F.last("click", ignorenulls=True).over(before))
        .where(F.col("buys") & F.col("click").isNotNull())
        .select(*own, F.col("click.time").alias("time"), "click")
    )
    bought = F.struct(*orders.columns).alias("bought")
    so_far = Window.partitionBy(*own).orderBy("time", F.col("bought").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    joined = (
        visits.unionByName(carried)
        .unionByName(buys.select(*own, "time", bought), allowMissingColumns=True)
        .withColumn("click", F.last("click", ignorenulls=True).over(so_far))
        .where(F.col("bought").isNotNull())
        .select("bought.*", F.col("click.referrer").alias("channel"), F.col("click.time").alias("click_time"))
    )
    return joined.unionByName(orders.where(~matched), allowMissingColumns=True)


def channel_report(attributed: DataFrame) -> DataFrame:
    """Orders and revenue per channel, largest revenue first; orders without a channel have NULL."""
    return (
        attributed.groupBy("channel")
        .agg(F.count(F.lit(1)).alias("orders"), money_sum("order_total").alias("revenue"))
        .orderBy(F.col("revenue").desc_nulls_last(), "channel")
    )
