"""The contract check reports order lines whose fields are missing or retyped."""

from __future__ import annotations

import pytest

from lakecart.operators.quality import check_schema


@pytest.mark.parametrize("items, bad_rows", [
    ("transform(items, x -> named_struct('product_id', x.product_id, 'quantity', x.quantity))", "size(items) > 0"),
    ("transform(items, x -> x.product_id)", "size(items) > 0"),
    ("to_json(items)", "items IS NOT NULL"),
])
def test_lines_without_their_fields(spark, odd, items, bad_rows):
    raw = spark.read.parquet(f"{odd}/raw_orders.parquet")
    report = {(r["check"], r["column"]): r.observed for r in check_schema(raw.selectExpr("* EXCEPT (items)", f"{items} AS items")).collect()}
    assert report["type", "items"] == 1 and report["type", "order_id"] == 0
    assert report["required", "items.fields"] == raw.where(bad_rows).count() > 0
