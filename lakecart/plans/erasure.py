"""Erasing customers on request from every table that knows them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tables whose rows about a customer go, and the report's column for each.
DELETED = {"shoppers": "customer_rows", "clickstream": "web_events", "app_clicks": "app_events"}
# Accounts need the orders, so these stay without the columns that lead to the customer.
ORDERS = "raw_orders"
PERSONAL = ("customer_id", "shipping_address")
REPORT = ["customer_rows", "orders", "web_events", "app_events"]


def _without(name: str, table: DataFrame, asked: DataFrame) -> DataFrame:
    if name != ORDERS:
        return table.join(asked, "customer_id", "left_anti").select(*table.columns)
    marked = table.join(asked.withColumn("__asked", F.lit(True)), "customer_id", "left")
    return marked.select(*[F.when(F.col("__asked").isNull(), F.col(c)).alias(c) if c in PERSONAL else F.col(c) for c in table.columns])


def erase_customers(tables: dict[str, DataFrame], requests: DataFrame, out: str) -> DataFrame:
    """Write all tables without the customers of ``requests`` and report what was erased for each.

    ``tables`` holds ``shoppers``, ``raw_orders``, ``clickstream`` and
    ``app_clicks``.  They are written below ``out`` as ``<name>.parquet``,
    replacing what an earlier run wrote there, so ``out`` must not be where
    they are read from.  Every written table is searched for the customers
    again; one that still holds any is an error.

    Ids compare exactly; repeated requests count once and NULL ones are
    ignored.  Asking again for the same customers changes nothing and reports
    zeros.
    """
    spark = requests.sparkSession
    asked = requests.where("customer_id IS NOT NULL").select("customer_id").distinct()
    counts = []
    for name, column in {**DELETED, ORDERS: "orders"}.items():
        table, path = tables[name], f"{out}/{name}.parquet"
        _without(name, table, asked).write.mode("overwrite").parquet(path)
        written = spark.read.schema(table.schema).parquet(path)
        if not written.join(asked, "customer_id", "left_semi").isEmpty():
            raise RuntimeError(f"{path} still holds customers that were to be erased")
        rows = table.join(asked, "customer_id", "left_semi").groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
        counts.append(rows.select("customer_id", *[(F.col("n") if c == column else F.lit(0).cast("long")).alias(c) for c in REPORT]))
    none = asked.select("customer_id", *[F.lit(0).cast("long").alias(c) for c in REPORT])
    report = reduce(DataFrame.unionByName, counts, none).groupBy("customer_id").agg(*[F.sum(c).alias(c) for c in REPORT])
    report.write.mode("overwrite").parquet(f"{out}/erasure_report")
    return spark.read.parquet(f"{out}/erasure_report")
