from datetime import datetime, timedelta
from random import Random

from pyspark.sql import functions as F

from lakecart.llm.revisits import canonical_url, resolve_revisits

SCHEMA = "record_id long, type string, url string, captured_at timestamp, status int, headers map<string,string>, body string, page string"
DAY = datetime(2025, 3, 1)


def record(number, kind, url, hours, headers=None, body=None):
    at = None if hours is None else DAY + timedelta(hours=hours)
    return (number, kind, url, at, 200 if kind == "response" else 304, headers, body, "x")


def test_revisits_take_the_latest_earlier_response(spark):
    # Made-up captures of a few addresses.
    rows = [
        record(1, "response", "http://www.a.org/x/", 0, {"ETag": "1", "Content-Type": "text/html", "Date": "d1"}, "one"),
        record(2, "response", "https://A.org/x?utm_source=f", 5, {"ETag": '"2"', "Server": "s"}, "two"),
        record(3, "revisit", "https://a.org/x#top", 1, {"etag": "1", "date": "d3", "Server": "no"}),
        record(4, "revisit", "https://a.org/x", 100, {"ETag": 'W/"2"'}),
        record(5, "revisit", "https://a.org/x", 101, {"ETag": "other"}),
        record(6, "revisit", "https://a.org/x", 0, None),
        record(7, "revisit", "https://a.org/y", 9, None), record(8, "revisit", None, 9), record(9, "revisit", "https://a.org/x", None),
        record(10, "revisit", "https://a.org/x", 102), record(10, "revisit", "https://a.org/x", 102),
        record(2, "response", "https://A.org/x?utm_source=f", 5, {"ETag": '"2"', "Server": "s"}, "two"),
    ]
    got = resolve_revisits(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.record_id, r.outcome, r.response_id, r.body) for r in got) == [
        (3, "resolved", 1, "one"), (4, "resolved", 2, "two"), (5, "changed", 2, None), (6, "orphan", None, None),
        (7, "orphan", None, None), (8, "orphan", None, None), (9, "orphan", None, None),
        (10, "resolved", 2, "two"), (10, "resolved", 2, "two"),
    ]
    assert next(r.headers for r in got if r.record_id == 3) == {"etag": "1", "content-type": "text/html", "date": "d3"}
    assert resolve_revisits(spark.createDataFrame([], SCHEMA)).count() == 0


def test_records_that_share_an_id_keep_their_own_pages(spark):
    # Made-up captures; ids repeat across pages and across times.
    rows = [
        record(1, "response", "a.org/x", 0, None, "x"), record(1, "response", "a.org/y", 0, None, "y"),
        record(1, "response", "a.org/y", 5, None, "later y"),
        record(9, "revisit", "a.org/x", 2), record(9, "revisit", "a.org/y", 2), record(9, "revisit", "a.org/y", 50),
    ]
    got = resolve_revisits(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.url, r.captured_at, r.body) for r in got) == [
        ("a.org/x", DAY + timedelta(hours=2), "x"), ("a.org/y", DAY + timedelta(hours=2), "y"),
        ("a.org/y", DAY + timedelta(hours=50), "later y"),
    ]


def test_every_revisit_gets_what_a_search_through_all_records_finds(spark):
    # Made-up captures of three pages at random hours, several at the same one.
    draw = Random(7)
    rows = [
        record(n, draw.choice(["response", "revisit"]), f"a.org/{draw.randrange(3)}", draw.randrange(90), None, f"body {n}")
        for n in range(200)
    ]
    full = [r for r in rows if r[1] == "response"]
    expected = {
        r[0]: max(((f[3], f[0]) for f in full if f[2] == r[2] and f[3] < r[3]), default=(None, None))[1]
        for r in rows if r[1] == "revisit"
    }
    got = resolve_revisits(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.record_id: r.response_id for r in got} == expected
    assert all(r.body == (r.response_id and f"body {r.response_id}") for r in got if r.response_id != 0)


def test_canonical_urls(spark):
    forms = ["HTTP://www.Ex.com:80/a/?utm_source=x#f", "https://ex.com/a", "ex.com/a/", "https://ex.com/a?"]
    df = spark.createDataFrame([(u,) for u in forms + ["https://ex.com/A?b=1&gclid=2"]], "url string")
    got = [r.c for r in df.select(canonical_url(F.col("url")).alias("c")).collect()]
    assert got == ["ex.com/a"] * 4 + ["ex.com/A?b=1"]
