"""Resolving not-modified revisits of a web archive to full responses.

A crawler that is told "not modified" stores a revisit record without a body.
Each revisit is joined to the latest earlier full response of the same
canonical URL.  Its validators must agree with that response; then the response
is given again at the revisit's time, with the headers that a not-modified
answer may update taken from the revisit.

The as-of join works on narrow rows and in two steps, first inside spans of
time and then from span to span, so an URL captured all the time does not have
its whole history sorted in one task.  It answers once for each page and time;
revisits look their answer up there, so record ids need not be unique.

Defined results: a revisit without an earlier response, URL or time is
``orphan``; one whose validators disagree, ``changed``; both have no body.
Without validators a revisit is taken at its word.  Responses captured at the
very time of the revisit are not earlier; of responses captured at one time the
largest id counts.  Rows repeating a response's id, page and time are read as
one; repeated revisits are resolved once each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Headers that a 304 answer may update in a stored response, in lower case.
UPDATABLE = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary", "age", "set-cookie")

SPAN_SECONDS = 86_400

_TRACKING = r"(?<=[?&])(?:utm_[a-z]+|fbclid|gclid|sessionid|phpsessid)=[^&]*&?"


def canonical_url(url: Column) -> Column:
    """One form for URLs that lead to the same page.

    Scheme, ``www.``, default port, fragment, tracking parameters and a
    trailing slash do not count, nor does case in the host.
    """
    bare = F.regexp_replace(F.trim(url), r"#.*$", "")
    bare = F.regexp_replace(bare, r"^(?i:https?)://(?i:www\.)?", "")
    host = F.lower(F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*", 0), r":(?:80|443)$", ""))
    rest = F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*(.*)$", 1), _TRACKING, "")
    return F.concat(host, F.regexp_replace(rest, r"/?[?&]*$", ""))


def _latest_response(records: DataFrame, span: int) -> DataFrame:
    """Per page and time of a revisit the latest full response before it, NULL if there is none."""
    at = F.unix_micros("captured_at")
    slim = records.where("url IS NOT NULL AND captured_at IS NOT NULL").select(
        canonical_url(F.col("url")).alias("page"),
        at.alias("at"),
        F.floor(at / (span * 1_000_000)).alias("span"),
        F.when(F.col("type") == "response", F.struct(at.alias("at"), "record_id")).alias("full"),
        F.col("type").alias("type"),
    )
    earlier = Window.partitionBy("page", "span").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    inside = slim.withColumn("found", F.max("full").over(earlier)).where("type = 'revisit'")
    before = Window.partitionBy("page").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    spans = slim.groupBy("page", "span").agg(F.max("full").alias("last")).withColumn("carried", F.max("last").over(before))
    latest = F.coalesce("found", "carried")
    answers = inside.join(spans, ["page", "span"]).select(
        "page", "at", latest["record_id"].alias("response_id"), latest["at"].alias("response_at")
    )
    return answers.dropDuplicates(["page", "at"])


def _lower_keys(headers: Column) -> Column:
    entries = F.transform(F.map_entries(headers), lambda e: F.struct(F.lower(e.key).alias("key"), e.value.alias("value")))
    # Of headers that differ only in case the last one counts.
    return F.aggregate(
        entries,
        F.create_map().cast("map<string,string>"),
        lambda m, e: F.map_concat(F.map_filter(m, lambda k, _: k != e.key), F.create_map(e.key, e.value)),
    )


def resolve_revisits(records: DataFrame, *, span: int = SPAN_SECONDS) -> DataFrame:
    """One row per revisit record, as the full response it stands for.

    ``records`` has ``record_id``, ``type`` (``response`` or ``revisit``),
    ``url``, ``captured_at``, ``status``, ``headers`` (a string map) and
    ``body``.  Returns ``record_id``, ``url``, ``captured_at``, ``outcome``
    (``resolved``, ``changed`` or ``orphan``), ``response_id``, ``status``,
    ``headers`` with lower-case names, and ``body``.
    """
    page, at = canonical_url(F.col("url")).alias("page"), F.unix_micros("captured_at")
    revisits = records.where("type = 'revisit'").select(
        "record_id", "url", "captured_at", page, at.alias("at"), _lower_keys(F.coalesce("headers", F.create_map().cast("map<string,string>"))).alias("new")
    )
    responses = records.where("type = 'response' AND record_id IS NOT NULL").select(
        F.col("record_id").alias("response_id"),
        page,
        at.alias("response_at"),
        "status",
        _lower_keys(F.coalesce("headers", F.create_map().cast("map<string,string>"))).alias("old"),
        "body",
    ).dropDuplicates(["page", "response_at", "response_id"])
    found = revisits.join(_latest_response(records, span), ["page", "at"], "left")
    joined = found.join(responses, ["page", "response_at", "response_id"], "left")

    def agrees(name: str) -> Column:
        new, old = F.col("new")[name], F.col("old")[name]
        # A weak tag stands for the same content as the strong one.
        return F.regexp_replace(new, "^W/", "") == F.regexp_replace(old, "^W/", "")

    # The entity tag decides where both sides have one, else the date of the last change.
    valid = F.coalesce(agrees("etag"), agrees("last-modified"), F.lit(True))
    outcome = F.when(F.col("response_id").isNull(), "orphan").when(valid, "resolved").otherwise("changed")
    updates = F.map_filter("new", lambda k, _: k.isin(*UPDATABLE))
    merged = F.map_concat(F.map_filter("old", lambda k, _: ~F.map_contains_key(updates, k)), updates)
    resolved = F.col("outcome") == "resolved"
    return joined.withColumn("outcome", outcome).select(
        "record_id", "url", "captured_at", "outcome", "response_id",
        F.when(resolved, F.col("status")).alias("status"),
        F.when(resolved, merged).alias("headers"),
        F.when(resolved, F.col("body")).alias("body"),
    )
