"""Daily stock on hand-made changes, and erasing customers from made-up tables."""

from __future__ import annotations

import datetime as dt

import pytest
from lakecart.plans.erasure import erase_customers


@pytest.fixture()
def tables(spark):
    clicks = "event_id long, customer_id string"
    return {
        "shoppers": spark.createDataFrame([("A", "x"), ("A", "x"), ("a", "y"), ("B", "z")], "customer_id string, email string"),
        "raw_orders": spark.createDataFrame(
            [("1", "A", "road 1"), ("2", "B", "road 2"), ("3", None, "road 3")], "order_id string, customer_id string, shipping_address string"
        ),
        "clickstream": spark.createDataFrame([(1, "A"), (2, None)], clicks),
        "app_clicks": spark.createDataFrame([(3, "D")], clicks),
    }


def test_erased_customers_are_gone_and_a_second_run_finds_nothing(spark, tables, scratch):
    requests = spark.createDataFrame([("A",), ("A",), ("D",), ("E",), (None,)], "customer_id string")
    report = erase_customers(tables, requests, f"{scratch}/first")
    assert sorted(map(tuple, report.collect())) == [("A", 2, 1, 1, 0), ("D", 0, 0, 0, 1), ("E", 0, 0, 0, 0)]

    def rows(table):
        return sorted(map(tuple, table.collect()), key=str)

    left = {name: spark.read.parquet(f"{scratch}/first/{name}.parquet") for name in tables}
    assert {name: rows(table) for name, table in left.items()} == {
        "shoppers": [("B", "z"), ("a", "y")],
        "raw_orders": [("1", None, None), ("2", "B", "road 2"), ("3", None, "road 3")],
        "clickstream": [(2, None)], "app_clicks": [],
    }
    again = erase_customers(left, requests, f"{scratch}/second")
    assert all(tuple(r)[1:] == (0, 0, 0, 0) for r in again.collect())
    assert all(rows(spark.read.parquet(f"{scratch}/second/{name}.parquet")) == rows(left[name]) for name in left)
