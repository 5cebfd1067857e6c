"""Strict ISO-8601 reading of event-time text.

Drops send times as text in several shapes: a date alone, a date and a time
joined by ``T`` or a space, an optional fraction of a second, and an
optional ``Z`` or ``+HH:MM`` offset.  Anything else (epoch numbers, day-first
dates, impossible dates such as February 30th, empty text) reads as NULL.

Spark's own string-to-timestamp cast is more lenient (it accepts one-digit
months, a bare ``T10`` hour and so on), so the text is first checked against
the pattern and then rewritten to one canonical shape that always carries
its offset.  The result is therefore the same whatever the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# date, then optionally T or space and a time with optional fraction,
# then optionally Z or a +-HH:MM offset.
ISO_8601_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})"
    r"(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?))?"
    r"(Z|[+-]\d{2}:\d{2})?\z"
)


def parse_iso8601(text: Column | str) -> Column:
    """Read ISO-8601 text as a UTC ``timestamp``; anything else gives NULL."""
    text = F.col(text) if isinstance(text, str) else text
    pattern = F.lit(ISO_8601_PATTERN)
    date_part = F.regexp_extract(text, ISO_8601_PATTERN, 1)
    time_part = F.regexp_extract(text, ISO_8601_PATTERN, 2)
    offset = F.regexp_extract(text, ISO_8601_PATTERN, 3)
    canonical = F.concat(
        date_part,
        F.lit("T"),
        F.when(time_part == "", F.lit("00:00:00"))
        .when(F.length(time_part) == 5, F.concat(time_part, F.lit(":00")))
        .otherwise(time_part),
        F.when(offset == "", F.lit("Z")).otherwise(offset),
    )
    return F.when(F.regexp_like(text, pattern), canonical.try_cast("timestamp"))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / micros_per_day).cast("int"))
