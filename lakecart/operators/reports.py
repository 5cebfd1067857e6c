"""Business reports over curated orders and the raw inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakecart.functions.money import money_avg, money_sum
from lakecart.operators.baskets import flatten_order_items

# Level labels of the sales report, from finest to coarsest.
LEVEL_MONTH = "month"
LEVEL_YEAR = "year"
LEVEL_ALL = "all"


def dataset_summary(shoppers: DataFrame, products: DataFrame, orders: DataFrame, events: DataFrame) -> DataFrame:
    """One row: row counts of the four inputs and the sum and mean of order subtotals.

    Each input is reduced to a one-row partial on its own; the four partials
    are stacked and folded, so no input is ever joined to another.
    """
    null_long = F.lit(None).cast("bigint")
    null_double = F.lit(None).cast("double")

    def counted(df: DataFrame, name: str) -> DataFrame:
        cols = {c: null_long for c in ("n_shoppers", "n_products", "n_orders", "n_events")}
        cols[name] = F.count(F.lit(1))
        return df.agg(
            *[v.alias(k) for k, v in cols.items()],
            null_double.alias("subtotal_sum"),
            null_double.alias("subtotal_mean"),
        )

    order_part = orders.agg(
        null_long.alias("n_shoppers"),
        null_long.alias("n_products"),
        F.count(F.lit(1)).alias("n_orders"),
        null_long.alias("n_events"),
        money_sum("subtotal").alias("subtotal_sum"),
        money_avg("subtotal").alias("subtotal_mean"),
    )
    stacked = (
        counted(shoppers, "n_shoppers")
        .unionByName(counted(products, "n_products"))
        .unionByName(order_part)
        .unionByName(counted(events, "n_events"))
    )
    return stacked.agg(
        *[F.max(c).alias(c) for c in ("n_shoppers", "n_products", "n_orders", "n_events", "subtotal_sum", "subtotal_mean")]
    )


def top_categories(orders: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` categories on the most order lines; ties by category in code-point order.

    Counts lines, not quantities; categories are compared as written and
    NULL categories are left out.  The top-k is taken per partition before a
    single small merge (Spark's take-ordered plan).
    """
    counts = (
        flatten_order_items(orders)
        .filter(F.col("category").isNotNull())
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("line_count"))
    )
    top = counts.orderBy(F.col("line_count").desc(), F.col("category").asc()).limit(k)
    ranked = Window.orderBy(F.col("line_count").desc(), F.col("category").asc())
    return top.select(F.row_number().over(ranked).cast("int").alias("rank"), "category", "line_count")


def sales_metrics(accepted: DataFrame) -> DataFrame:
    """Orders, distinct buyers, revenue and mean order value by month, by year and overall.

    One ``rollup`` computes all three levels in a single aggregation;
    ``grouping_id`` tells a real NULL year (orders without a timestamp) from
    the rolled-up rows.
    """
    rolled = accepted.rollup("year", "month").agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("customer_id").alias("buyers"),
        money_sum("order_total").alias("revenue"),
    )
    level = F.when(F.col("gid") == 0, LEVEL_MONTH).when(F.col("gid") == 1, LEVEL_YEAR).otherwise(LEVEL_ALL)
    return rolled.select(
        level.alias("level"),
        "year",
        "month",
        "orders",
        "buyers",
        "revenue",
        (F.col("revenue") / F.col("orders")).alias("avg_order_value"),
    )


def orders_sample(orders: DataFrame, n: int = 100) -> DataFrame:
    """The first ``n`` orders by order id, then drop date, then status, NULLs last."""
    return orders.orderBy(
        F.col("order_id").asc_nulls_last(),
        F.col("drop_date").asc_nulls_last(),
        F.col("order_status").asc_nulls_last(),
    ).limit(n)


# log2 of the sketch's register count: about 0.8% relative standard error,
# and exact (coupon-list mode) for small distinct counts.
BUYER_SKETCH_LG_K = 14


def approx_buyers_by_month(accepted: DataFrame, lg_k: int = BUYER_SKETCH_LG_K) -> DataFrame:
    """Approximate distinct buyers per (year, month) from mergeable HLL sketches.

    Each task builds a fixed-size sketch per month and only sketches cross
    the shuffle, so memory does not grow with the number of buyers.
    Sketches can also be stored and unioned later with ``hll_union_agg``.
    """
    # The sketch ignores empty text, which is a buyer id of its own here; a
    # fixed prefix keeps every id distinct and non-empty.
    buyer = F.concat(F.lit("#"), F.col("customer_id"))
    return (
        accepted.groupBy("year", "month")
        .agg(F.hll_sketch_agg(buyer, lg_k).alias("sketch"))
        .select("year", "month", F.hll_sketch_estimate("sketch").cast("double").alias("buyers_approx"))
    )


def category_sales_by_month(accepted: DataFrame) -> DataFrame:
    """Order lines, units and line revenue per year, month and category as written."""
    lines = accepted.select("year", "month", F.explode("items").alias("item")).select(
        "year",
        "month",
        F.col("item.category").alias("category"),
        F.col("item.quantity").alias("quantity"),
        (
            F.col("item.unit_price")
            * F.col("item.quantity")
            * (F.lit(1.0) - F.coalesce(F.col("item.discount_pct"), F.lit(0.0)))
        ).alias("amount"),
    )
    return lines.groupBy("year", "month", "category").agg(
        F.count(F.lit(1)).alias("order_lines"),
        F.sum(F.col("quantity").cast("bigint")).alias("units"),
        money_sum("amount").alias("line_revenue"),
    )
