"""Rows at the edges of the rules, with results worked out by hand."""

from datetime import datetime

from pyspark.sql import functions as F

from lakecart.functions.timeparse import parse_iso8601
from lakecart.operators.clickstream import copy_fingerprint
from lakecart.operators.governance import lake_inventory, verify_checksums


def test_times_without_seconds_and_with_line_breaks(spark):
    rows = [("2025-01-01T10:15Z",), ("2025-01-01 10:15+02:00",), ("2025-01-01\n",), ("2025-01-01",)]
    got = spark.createDataFrame(rows, "t string").select(F.unix_seconds(parse_iso8601("t"))).collect()
    day = int((datetime(2025, 1, 1) - datetime(1970, 1, 1)).total_seconds())
    assert [r[0] for r in got] == [day + 36_900, day + 29_700, None, day]


def test_events_that_differ_in_which_url_is_missing_are_no_copies(spark):
    rows = spark.createDataFrame([("x", None, "d", "b"), (None, "x", "d", "b")], "page_url string, referrer string, device string, browser string")
    assert rows.select(copy_fingerprint()).distinct().count() == 2


def test_declared_file_without_a_size(spark):
    listing = spark.createDataFrame([("p", "d", "aa", 5)], "path string, dataset string, sha256 string, size_bytes long")
    manifest = spark.createDataFrame([("p", "AA", None)], "path string, expected_sha256 string, expected_bytes long")
    assert [r.status for r in verify_checksums(listing, manifest).collect()] == ["verified"]


def test_inventory_of_a_glob_with_an_open_zone(spark):
    datasets = spark.createDataFrame(
        [("all", "*/orders/*.parquet", None), ("raw", "raw/orders/*", None)], "dataset string, path_glob string, deny_glob string"
    )
    files = spark.createDataFrame(
        [("r/raw/orders/a.parquet", 1, 1), ("r/cur/orders/b.parquet", 2, 1), ("r/cur/x", 4, 1)], "path string, size_bytes long, row_count long"
    )
    got = {r.dataset: r.bytes for r in lake_inventory(datasets, files, root="r/").collect()}
    assert got == {"all": 3, "raw": 1, None: 4}
