"""Checks that both pass and fail, and governance laws (masking, encryption, globs)."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from lakecart.jobs.common import load
from lakecart.operators import governance, quality
from lakecart.schemas import CUSTOMER, RAW_ORDER

UTC = dt.timezone.utc


def test_require_passed_raises_on_failure(spark):
    ok = spark.createDataFrame([("a", "x", 0.0, True)], quality.REPORT_SCHEMA)
    bad = spark.createDataFrame([("a", "x", 0.0, True), ("b", "y", 3.0, False)], quality.REPORT_SCHEMA)
    quality.require_passed(ok)
    with pytest.raises(quality.QualityCheckFailed):
        quality.require_passed(bad)


def test_schema_check_flags_missing_and_retyped_columns(spark, sf001):
    raw = load(spark, sf001, "raw_orders")
    broken = raw.drop("source").withColumn("tax", F.col("tax").cast("string"))
    report = {(r["check"], r["column"]): r for r in quality.check_schema(broken).collect()}
    assert report[("type", "source")]["observed"] == 1.0 and not report[("type", "source")]["passed"]
    assert report[("type", "tax")]["observed"] == 1.0
    assert report[("type", "order_id")]["passed"]
    assert report[("required", "source")]["observed"] == raw.count()
    clean = {(r["check"], r["column"]): r["passed"] for r in quality.check_schema(raw).collect()}
    assert all(v for (check, _), v in clean.items() if check == "type")


def test_null_rate_and_value_range_pass_and_fail(spark):
    rows = [
        ("O1", "C1", "2025-01-01", "pending", [("P", "n", "c", 0, 1.0, 0.0)], 10.0, 0.8, 9.99, 0.0, None, "paypal", "web", dt.date(2025, 1, 1)),
        ("O2", None, "2025-01-01", "pending", [("P", "n", "c", 150, 1.0, 0.0), None], -5.0, None, 60.0, 0.0, None, "paypal", "web", dt.date(2025, 1, 1)),
    ]
    df = spark.createDataFrame(rows, RAW_ORDER)
    nulls = {r["column"]: r for r in quality.check_null_rate(df).collect()}
    assert nulls["customer_id"]["observed"] == 0.5 and not nulls["customer_id"]["passed"]
    assert nulls["order_id"]["observed"] == 0.0 and nulls["order_id"]["passed"]
    ranges = {r["column"]: r for r in quality.check_value_range(df).collect()}
    assert ranges["subtotal"]["observed"] == 1.0 and not ranges["subtotal"]["passed"]
    assert ranges["tax"]["observed"] == 0.0 and ranges["tax"]["passed"]
    assert ranges["shipping_cost"]["observed"] == 1.0
    assert ranges["items.quantity"]["observed"] == 2.0


def test_references_exempt_null_keys_and_count_empty_text(spark):
    child = spark.createDataFrame([("a",), ("a",), ("",), (None,), ("b",)], "k string")
    parent = spark.createDataFrame([("b",)], "k string")
    row = quality.check_references({"r": (child, F.col("k"), parent, F.col("k"))}).first()
    assert (row["orphan_rows"], row["orphan_keys"]) == (3, 2)


def test_distribution_drift(spark):
    same = spark.createDataFrame([("small",), ("large",)], "c string")
    shifted = spark.createDataFrame([("small",), ("small",), ("small",), ("medium",)], "c string")
    assert quality.check_distribution(same, same, "c").first()["passed"]
    row = quality.check_distribution(shifted, same, "c").first()
    assert abs(row["observed"] - 0.5) < 1e-12 and not row["passed"]


def test_masking_tokens_are_salted_hashes_and_tags_are_recorded(spark):
    import hashlib

    rows = [("C1", "Ann@X.test ", "Ann", "Lee", None, "1990-01-01", "female", "2024-01-01", "gold", True, "en", "USD")]
    masked = governance.mask_tagged_columns(spark.createDataFrame(rows, CUSTOMER), "salt-1")
    got = masked.first()
    assert got["email"] == hashlib.sha256("salt-1Ann@X.test ".encode()).hexdigest()
    assert got["phone"] is None and got["gender"] == "female" and got["customer_id"] == "C1"
    assert masked.schema["email"].metadata["tags"] == ["PII"]
    assert masked.schema["customer_id"].metadata["tags"] == ["CustomerData"]
    assert governance.column_tags(["unit_price", "total_revenue"]) == {"unit_price": ["Financial"], "total_revenue": ["Financial"]}


def test_encryption_round_trip_and_wrong_key(spark):
    key, other = os.urandom(32), os.urandom(32)
    rows = [("C1", "a@x.test", "555"), ("C2", None, "556")]
    df = spark.createDataFrame(rows, "customer_id string, email string, phone string")
    enc = governance.encrypt_columns(df, ["email", "phone"], key)
    back = enc.select("customer_id", governance.decrypt_column(F.col("email_enc"), key).alias("email"),
                      governance.decrypt_column(F.col("phone_enc"), key).alias("phone"))
    assert sorted(back.collect()) == sorted(df.collect())
    with pytest.raises(Exception):
        enc.select(governance.decrypt_column(F.col("email_enc"), other)).filter(F.col("email_enc").isNotNull()).collect()


def test_glob_matching_is_whole_path_and_stops_at_slashes(spark):
    datasets = spark.createDataFrame(
        [("orders", "raw", "raw/orders/*/*.parquet", "o", ["t"], "d", 24, "raw/orders/*/_tmp*")],
        "dataset string, zone string, path_glob string, owner string, tags array<string>, description string, sla_hours int, deny_glob string",
    )
    files = spark.createDataFrame(
        [
            ("s3a://lake/raw/orders/2025-01-01/a.parquet", 10, 5),
            ("s3a://lake/raw/orders/2025-01-01/_tmp1.parquet", 1, None),
            ("s3a://lake/raw/orders/2025-01-01/deep/a.parquet", 7, 1),
            ("s3a://lake/raw/orders/2025-01-01/a.parquetx", 3, None),
        ],
        "path string, size_bytes long, row_count long",
    )
    got = {r["dataset"]: (r["files"], r["bytes"], r["rows"]) for r in governance.lake_inventory(datasets, files).collect()}
    assert got == {"orders": (1, 10, 5), None: (3, 11, 1)}


def test_drop_audit_boundaries(spark):
    manifest = spark.createDataFrame([("a",), ("b",), ("c",), ("d",), ("d",)], "path string")
    listing = spark.createDataFrame([("a", 0), ("b", 10 * 1024**3), ("c", 10 * 1024**3 + 1)], "path string, size_bytes long")
    got = {r["path"]: r["status"] for r in governance.audit_drop_files(manifest, listing).collect()}
    assert got == {"a": "empty", "b": "ok", "c": "too_large", "d": "missing"}


def test_retention_actions(spark):
    files = spark.createDataFrame(
        [
            ("s3a://lake/raw/x/1", dt.date(2025, 7, 1)),
            ("s3a://lake/raw/x/2", dt.date(2026, 4, 3)),
            ("s3a://lake/raw/x/3", dt.date(2026, 4, 2)),
            ("s3a://lake/archive/x/4", dt.date(2024, 7, 1)),
            ("s3a://lake/curated/x/5", dt.date(2020, 1, 1)),
        ],
        "path string, run_date date",
    )
    got = {r["path"][-1]: r["action"] for r in governance.apply_retention(files, "2026-07-01").collect()}
    assert got == {"1": "expire", "2": "keep", "3": "move_to_cold", "4": "expire", "5": "keep"}
