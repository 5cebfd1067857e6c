"""Products that are bought in the same orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TOP = 5
# Products of one order that a task pairs with as many others.
BLOCK = 1000


def baskets(orders: DataFrame) -> DataFrame:
    """Distinct ``order_id`` and ``product_id``: repeated lines and deliveries count once."""
    lines = orders.select("order_id", F.explode("items.product_id").alias("product_id"))
    return lines.where(F.col("product_id").isNotNull()).dropDuplicates()


def pair_counts(held: DataFrame, block: int = BLOCK) -> DataFrame:
    """In how many baskets each pair of products occurs, once per pair (``a`` before ``b``).

    A basket is paired block by block, so a very large one spreads over many
    tasks; a basket of up to ``block`` products is a single block.
    """
    sizes = held.groupBy("order_id").agg(F.ceil(F.count(F.lit(1)) / block).alias("blocks"), F.count(F.lit(1)).alias("n"))
    drawn = held.join(sizes.where("n > 1"), "order_id").withColumn("own", F.pmod(F.xxhash64("product_id"), "blocks"))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    a = drawn.select("order_id", F.col("own").alias("i"), every.alias("j"), F.col("product_id").alias("a"))
    b = drawn.select("order_id", every.alias("i"), F.col("own").alias("j"), F.col("product_id").alias("b"))
    pairs = a.join(b, ["order_id", "i", "j"]).where("a < b")
    return pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("together"))


def related_products(orders: DataFrame, top: int = TOP) -> DataFrame:
    """Per product the ``top`` others that share most baskets with it.

    ``confidence`` is the share of the product's baskets that hold the other
    one too.  Ties go to the first id in code-point order.
    """
    held = baskets(orders)
    pairs = pair_counts(held)
    both = pairs.select(F.col("a").alias("product_id"), F.col("b").alias("related_id"), "together").union(
        pairs.select("b", "a", "together")
    )
    best = Window.partitionBy("product_id").orderBy(F.col("together").desc(), "related_id")
    ranked = both.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    totals = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("baskets"))
    return ranked.join(totals, "product_id").select(
        "product_id", "rank", "related_id", "together", "baskets", (F.col("together") / F.col("baskets")).alias("confidence")
    )
