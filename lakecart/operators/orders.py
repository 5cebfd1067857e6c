"""Order curation: score each raw order and split accepted from rejected rows.

``transform_orders`` adds every derived column in one projection, so the
whole scoring step is a single narrow stage with no shuffle; accepted and
rejected rows are two filters over that projection.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakecart.functions.banding import band
from lakecart.functions.money import money_sum
from lakecart.functions.timeparse import parse_iso8601, utc_date
from lakecart.schemas import RAW_ORDER_COLUMNS

# Size bands of an order total: first bound the total is below wins.
ORDER_SIZE_BANDS = [(50, "small"), (200, "medium"), (1000, "large")]
ORDER_SIZE_TOP = "very_large"

# A total is a valid amount when it lies strictly inside these bounds.
MIN_ORDER_TOTAL = 0.0
MAX_ORDER_TOTAL = 100_000.0

UNKNOWN_CUSTOMER = "unknown"

# Quality scores and the acceptance threshold.
SCORE_VALID_KNOWN = 1.0
SCORE_VALID_ANONYMOUS = 0.8
SCORE_INVALID = 0.3
ACCEPT_SCORE = 0.5


def timestamp_literal(value: str | dt.datetime | None) -> Column:
    """A fixed run time as a timestamp column; ``None`` means the query start."""
    if value is None:
        return F.current_timestamp()
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        value = value.isoformat()
    return parse_iso8601(F.lit(value))


def order_total() -> Column:
    """``subtotal + tax + shipping_cost - discount``; NULL if any part is NULL."""
    return F.col("subtotal") + F.col("tax") + F.col("shipping_cost") - F.col("discount")


def transform_orders(raw: DataFrame, run_ts: str | dt.datetime | None = None) -> DataFrame:
    """Derive timestamp, date parts, total, validity, band, clean id, run stamp and score.

    Raw columns pass through unchanged; one output row per input row.
    """
    ts = parse_iso8601("order_date")
    total = order_total()
    clean_id = F.coalesce(F.col("customer_id"), F.lit(UNKNOWN_CUSTOMER))
    staged = raw.select(
        *[F.col(c) for c in raw.columns],
        ts.alias("order_timestamp"),
        total.alias("order_total"),
        clean_id.alias("customer_id_clean"),
    )
    day = utc_date("order_timestamp")
    valid = F.coalesce(
        (F.col("order_total") > MIN_ORDER_TOTAL) & (F.col("order_total") < MAX_ORDER_TOTAL),
        F.lit(False),
    )
    score = (
        F.when(F.col("is_valid_amount") & (F.col("customer_id_clean") != UNKNOWN_CUSTOMER), SCORE_VALID_KNOWN)
        .when(F.col("is_valid_amount"), SCORE_VALID_ANONYMOUS)
        .otherwise(SCORE_INVALID)
    )
    return (
        staged.withColumns(
            {
                "year": F.year(day),
                "month": F.month(day),
                "day": F.dayofmonth(day),
                "is_valid_amount": valid,
                "order_category": band(F.col("order_total"), ORDER_SIZE_BANDS, ORDER_SIZE_TOP),
                "processed_at": timestamp_literal(run_ts),
            }
        )
        .withColumn("data_quality_score", score)
        .select(
            *[c for c in raw.columns],
            "order_timestamp", "year", "month", "day", "order_total", "is_valid_amount",
            "order_category", "customer_id_clean", "processed_at", "data_quality_score",
        )
    )


def orders_accepted(scored: DataFrame) -> DataFrame:
    """Scored orders whose quality score is at least the acceptance threshold."""
    return scored.filter(F.col("data_quality_score") >= ACCEPT_SCORE)


def orders_rejected(scored: DataFrame) -> DataFrame:
    """The exact complement of :func:`orders_accepted` (the score is never NULL)."""
    return scored.filter(F.col("data_quality_score") < ACCEPT_SCORE)


def order_run_summary(scored: DataFrame) -> DataFrame:
    """One row: rows processed, accepted and rejected, in a single pass."""
    accepted = F.col("data_quality_score") >= ACCEPT_SCORE
    return scored.agg(
        F.count(F.lit(1)).alias("rows_processed"),
        F.count_if(accepted).alias("rows_accepted"),
        F.count_if(~accepted).alias("rows_rejected"),
    )


def orders_by_category(scored: DataFrame) -> DataFrame:
    """Order count per size band over all scored rows, rejects included."""
    return scored.groupBy("order_category").agg(F.count(F.lit(1)).alias("order_count"))


def total_revenue(accepted: DataFrame) -> DataFrame:
    """One row: summed order totals and the number of orders."""
    return accepted.agg(
        money_sum("order_total").alias("total_revenue"),
        F.count(F.lit(1)).alias("orders"),
    )


def raw_columns(df: DataFrame) -> DataFrame:
    """Keep only the raw order columns, in contract order."""
    return df.select(*RAW_ORDER_COLUMNS)
