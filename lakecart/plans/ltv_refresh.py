"""Customer lifetime value refreshed from one day's orders and stored sums.

The sums hold one row per customer: order count, exact revenue, first and last
order and, if wanted, the order ids.  A day's orders are added up the same way
and merged in, so earlier orders are never read again.  Sums can be merged in
any order, and days already merged are on record, so repeating one changes
nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecart.functions.money import SUM_TYPE
from lakecart.operators.customers import customer_ltv
from lakecart.sources.history import TableHistory


def order_sums(accepted: DataFrame, with_order_ids: bool = True) -> DataFrame:
    """Mergeable sums per customer id; NULL and empty ids are customers of their own."""
    total = F.col("order_total").cast(SUM_TYPE)
    aggs = [
        F.count("order_id").alias("total_orders"),
        F.sum(total).alias("revenue"),
        F.count("order_total").alias("priced"),
        F.max("order_timestamp").alias("last_order_date"),
        F.min("order_timestamp").alias("first_order_date"),
    ]
    ids = [F.collect_list("order_id").alias("order_ids")] if with_order_ids else []
    return accepted.groupBy("customer_id").agg(*aggs, *ids)


def merge_sums(stored: DataFrame, day: DataFrame) -> DataFrame:
    """Sums over the orders of both sides."""
    ids = [F.flatten(F.collect_list("order_ids")).alias("order_ids")] if "order_ids" in stored.columns else []
    return stored.unionByName(day).groupBy("customer_id").agg(
        F.sum("total_orders").alias("total_orders"),
        F.sum("revenue").cast(SUM_TYPE).alias("revenue"),
        F.sum("priced").alias("priced"),
        F.max("last_order_date").alias("last_order_date"),
        F.min("first_order_date").alias("first_order_date"),
        *ids,
    )


def merge_day(history: TableHistory, accepted: DataFrame, day: dt.date) -> bool:
    """Merge the accepted orders of one drop date into the stored sums; ``False`` if they already hold it."""
    if day.isoformat() in history.notes():
        return False
    sums, stored = order_sums(accepted.where(F.col("drop_date") == F.lit(day))), history.current()
    merged = sums if stored is None else merge_sums(stored, sums)
    history.add(int(day.strftime("%Y%m%d")), merged, note=day.isoformat(), may_be_empty=True)
    return True


def ltv_of_sums(sums: DataFrame, as_of: str | dt.date) -> DataFrame:
    """The customer lifetime value table that the summed orders give."""
    revenue = F.col("revenue").cast("double")
    ids = [F.sort_array("order_ids").alias("order_ids")] if "order_ids" in sums.columns else []
    metrics = sums.select(
        "customer_id", "total_orders", revenue.alias("total_revenue"),
        F.try_divide(revenue, F.col("priced").cast("double")).alias("avg_order_value"),
        "last_order_date", "first_order_date", *ids,
    )
    return customer_ltv(metrics, as_of)


def refresh_ltv(history: TableHistory, accepted: DataFrame, day: dt.date, as_of: str | dt.date, path: str) -> DataFrame:
    """Merge a day into the stored sums, write the refreshed lifetime value table to ``path`` and return it."""
    merge_day(history, accepted, day)
    ltv_of_sums(history.current(), as_of).write.parquet(path)
    return accepted.sparkSession.read.parquet(path)
