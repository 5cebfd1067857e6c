"""Reports that the order and customer jobs write beside their tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from lakecart.jobs.customers import customer_360
from lakecart.jobs.orders import curate_orders


def test_curation_report(spark, odd, scratch):
    curated = curate_orders(spark, odd, f"{scratch}/orders")
    summary = spark.read.parquet(f"{scratch}/orders/report/summary").first()
    assert summary.rows_processed == spark.read.parquet(f"{odd}/raw_orders.parquet").count()
    assert summary.rows_accepted == curated.count() == summary.rows_processed - summary.rows_rejected
    categories = spark.read.parquet(f"{scratch}/orders/report/categories")
    assert categories.agg(F.sum("order_count")).first()[0] == summary.rows_processed


def test_customer_report(spark, odd, scratch):
    table = customer_360(spark, odd, f"{scratch}/c360")
    report = {name: spark.read.parquet(f"{scratch}/c360/report/{name}") for name in ("averages", "segments", "activities")}
    assert report["averages"].first().customers == table.count()
    for name in ("segments", "activities"):
        assert report[name].agg(F.sum("customer_count")).first()[0] == table.count()
