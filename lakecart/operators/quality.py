"""Data-quality checks.  Every check returns a small report DataFrame.

A report has the columns ``(check, column, observed, passed)``.  Checks are
written as single aggregations where they can be, so one pass over the
data answers all counting checks at once; checks that need a key (repeats,
references) pre-aggregate per key before any join or shuffle, so a key
that holds a large share of rows is collapsed map-side.
"""

from __future__ import annotations

import warnings
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakecart.operators.orders import ACCEPT_SCORE, UNKNOWN_CUSTOMER
from lakecart.operators.stats import exact_percentiles
from lakecart.schemas import (
    CUSTOMER_REQUIRED,
    CUSTOMER_TIERS,
    GENDERS,
    ORDER_ITEM_REQUIRED,
    ORDER_REQUIRED,
    ORDER_STATUSES,
    PAYMENT_METHODS,
    RAW_ORDER,
)

REPORT_SCHEMA = "check string, column string, observed double, passed boolean"


class QualityCheckFailed(RuntimeError, UserWarning):
    """Raised by :func:`require_passed` when a report holds a failed check."""


def report_row(check: str, column: str, observed: Column, passed: Column) -> list[Column]:
    return [
        F.lit(check).alias("check"),
        F.lit(column).alias("column"),
        observed.cast("double").alias("observed"),
        passed.alias("passed"),
    ]


def stack_report(one_row: DataFrame, entries: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Turn a one-row frame of metrics into report rows.

    ``entries`` holds ``(check, column, metric)`` with the metric's pass flag
    in column ``<metric>_ok``.
    """
    rows = F.array(
        *[
            F.struct(
                F.lit(check).alias("check"),
                F.lit(column).alias("column"),
                F.col(metric).cast("double").alias("observed"),
                F.col(f"{metric}_ok").alias("passed"),
            )
            for check, column, metric in entries
        ]
    )
    return one_row.select(F.inline(rows))


def require_passed(report: DataFrame, only_warn: bool = False) -> DataFrame:
    """Raise :class:`QualityCheckFailed` when any check of ``report`` failed, or give it as a warning."""
    failed = report.filter(~F.coalesce(F.col("passed"), F.lit(False))).collect()
    if failed:
        names = ", ".join(f"{r['check']}/{r['column']}={r['observed']}" for r in failed)
        failure = QualityCheckFailed(f"quality checks failed: {names}")
        if not only_warn:
            raise failure
        warnings.warn(failure, stacklevel=2)
    return report


def _orphan_count(child_keys: DataFrame, parent_keys: DataFrame) -> DataFrame:
    """Rows and distinct keys of ``child_keys`` (columns key, n) without a parent key."""
    parents = parent_keys.select(F.col("key")).filter(F.col("key").isNotNull()).distinct()
    orphans = child_keys.join(parents, "key", "left_anti")
    return orphans.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.count(F.lit(1)).alias("orphan_keys"),
    )


def keyed_counts(df: DataFrame, key: Column) -> DataFrame:
    """Rows per non-NULL key; partial aggregation collapses hot keys before the shuffle."""
    return df.select(key.alias("key")).filter(F.col("key").isNotNull()).groupBy("key").agg(
        F.count(F.lit(1)).alias("n")
    )


def check_orders_batch(scored: DataFrame, shoppers: DataFrame) -> DataFrame:
    """The scheduled checks of a curated order batch, one report row each.

    Over accepted rows unless stated: row balance of the whole batch, NULL
    timestamp share (at most 1%), repeated order ids, totals outside
    (0, 100000), customer ids unknown to the customer table, and the 8% tax
    rule within a cent.
    """
    accepted = F.col("data_quality_score") >= ACCEPT_SCORE
    tax_off = F.abs(F.col("tax") - F.col("subtotal") * 0.08) > 0.01
    counts = scored.agg(
        F.count(F.lit(1)).alias("all_rows"),
        F.count_if(accepted).alias("acc"),
        F.count_if(~accepted).alias("rej"),
        F.count_if(accepted & F.col("order_timestamp").isNull()).alias("no_ts"),
        F.count_if(accepted & ~((F.col("order_total") > 0) & (F.col("order_total") < 100000))).alias("out_of_range"),
        F.count_if(accepted & tax_off).alias("tax_off"),
    )
    acc_rows = scored.filter(accepted)
    dupes = (
        keyed_counts(acc_rows, F.col("order_id")).filter(F.col("n") > 1).agg(F.count(F.lit(1)).alias("dupes"))
    )
    refs = _orphan_count(
        keyed_counts(acc_rows, F.col("customer_id")),
        shoppers.select(F.col("customer_id").alias("key")),
    ).select(F.col("orphan_rows").alias("unknown_customers"))
    metrics = (
        counts.unionByName(dupes, allowMissingColumns=True)
        .unionByName(refs, allowMissingColumns=True)
        .agg(*[F.max(c).alias(c) for c in ["all_rows", "acc", "rej", "no_ts", "out_of_range", "tax_off", "dupes", "unknown_customers"]])
    )
    metrics = metrics.select(
        (F.col("all_rows") - F.col("acc") - F.col("rej")).alias("balance"),
        F.try_divide(F.col("no_ts").cast("double"), F.col("acc").cast("double")).alias("null_share"),
        F.col("dupes"),
        F.col("out_of_range"),
        F.col("unknown_customers"),
        F.col("tax_off"),
    )
    metrics = metrics.withColumns(
        {
            "balance_ok": F.col("balance") == 0,
            "null_share_ok": F.coalesce(F.col("null_share") <= 0.01, F.lit(True)),
            "dupes_ok": F.col("dupes") == 0,
            "out_of_range_ok": F.col("out_of_range") == 0,
            "unknown_customers_ok": F.col("unknown_customers") == 0,
            "tax_off_ok": F.col("tax_off") == 0,
        }
    )
    return stack_report(
        metrics,
        [
            ("row_count", "order_id", "balance"),
            ("null_rate", "order_timestamp", "null_share"),
            ("duplicates", "order_id", "dupes"),
            ("value_range", "order_total", "out_of_range"),
            ("references", "customer_id", "unknown_customers"),
            ("business_rule", "tax", "tax_off"),
        ],
    )


CUSTOMER_SEGMENTS = ["VIP", "High Value", "Medium Value", "Low Value"]
CHURN_SCORES = [0.1, 0.4, 0.7, 1.0]


def check_customer_360(c360: DataFrame, shoppers: DataFrame, accepted: DataFrame) -> DataFrame:
    """Validate a customer 360 table against its inputs; each check passes at 0.

    unique_key: customer ids on more than one row; no_customer_lost: shopper
    ids missing from the table; orders_reconcile: summed total_orders over
    distinct ids minus accepted orders of known customers; revenue_reconciles:
    customers whose revenue is more than a cent off their orders' totals;
    segment_values and churn_values: labels outside their value sets.
    """
    per_id = c360.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("total_orders", ignorenulls=True).alias("total_orders"),
        F.first("total_revenue", ignorenulls=True).alias("total_revenue"),
    )
    shopper_ids = shoppers.select("customer_id").filter(F.col("customer_id").isNotNull()).distinct()
    order_sums = (
        accepted.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum(F.col("order_total").cast("decimal(38,10)")).alias("revenue"))
    )
    known_orders = order_sums.join(shopper_ids, "customer_id", "left_semi").agg(
        F.coalesce(F.sum("orders"), F.lit(0)).alias("known_orders")
    )
    lost = shopper_ids.join(per_id.select("customer_id"), "customer_id", "left_anti").agg(
        F.count(F.lit(1)).alias("lost")
    )
    recon = per_id.join(order_sums, "customer_id", "left").agg(
        F.count_if(F.col("copies") > 1).alias("dupe_ids"),
        F.coalesce(F.sum("total_orders"), F.lit(0)).alias("table_orders"),
        F.count_if(
            F.abs(
                F.coalesce(F.col("total_revenue").cast("decimal(38,10)"), F.lit(0))
                - F.coalesce(F.col("revenue"), F.lit(0))
            )
            > 0.01
        ).alias("revenue_off"),
    )
    labels = c360.agg(
        F.count_if(
            F.coalesce(~F.col("customer_segment").isin(*CUSTOMER_SEGMENTS), F.lit(False))
            | (F.col("customer_segment").isNull() & F.col("total_orders").isNotNull())
        ).alias("bad_segments"),
        F.count_if(~F.coalesce(F.col("churn_risk_score").isin(*CHURN_SCORES), F.lit(False))).alias("bad_churn"),
    )
    metrics = (
        recon.unionByName(lost, allowMissingColumns=True)
        .unionByName(known_orders, allowMissingColumns=True)
        .unionByName(labels, allowMissingColumns=True)
        .agg(*[F.max(c).alias(c) for c in ["dupe_ids", "table_orders", "revenue_off", "lost", "known_orders", "bad_segments", "bad_churn"]])
        .select(
            F.col("dupe_ids"),
            F.col("lost"),
            (F.col("table_orders") - F.col("known_orders")).alias("order_gap"),
            F.col("revenue_off"),
            F.col("bad_segments"),
            F.col("bad_churn"),
        )
    )
    metrics = metrics.withColumns({f"{c}_ok": F.col(c) == 0 for c in metrics.columns})
    return stack_report(
        metrics,
        [
            ("unique_key", "customer_id", "dupe_ids"),
            ("no_customer_lost", "customer_id", "lost"),
            ("orders_reconcile", "total_orders", "order_gap"),
            ("revenue_reconciles", "total_revenue", "revenue_off"),
            ("segment_values", "customer_segment", "bad_segments"),
            ("churn_values", "churn_risk_score", "bad_churn"),
        ],
    )


def check_schema(orders: DataFrame, contract: T.StructType = RAW_ORDER) -> DataFrame:
    """Check a raw order frame against the order contract.

    type: 1 when a contract column is absent or typed differently; required:
    rows with NULL in a required column, and rows with a NULL line or a line
    missing a required field; enum: non-NULL values outside the contract's
    lists, compared exactly.  All counts come from one aggregation.
    """
    present = {f.name: f.dataType for f in orders.schema.fields}
    counts: list[Column] = []
    entries = []
    for i, field in enumerate(contract.fields):
        entries.append(("type", field.name, f"type_{i}"))
    for i, name in enumerate(ORDER_REQUIRED):
        n = F.count_if(F.col(name).isNull()) if name in present else F.count(F.lit(1))
        counts.append(n.alias(f"req_{i}"))
        entries.append(("required", name, f"req_{i}"))

    line = getattr(present.get("items"), "elementType", None)
    line_fields = line.fieldNames() if isinstance(line, T.StructType) else []

    def bad_line(x: Column) -> Column:
        # A required field that the lines do not have at all is missing from each of them.
        missing = x.isNull() | F.lit(not set(ORDER_ITEM_REQUIRED) <= set(line_fields))
        for f in ORDER_ITEM_REQUIRED:
            if f in line_fields:
                missing = missing | x[f].isNull()
        return missing

    if "items" in present and line is None:
        # Not a list of lines, so no line has its fields.
        counts.append(F.count("items").alias("req_items"))
    elif "items" in present:
        counts.append(F.count_if(F.coalesce(F.exists("items", bad_line), F.lit(False))).alias("req_items"))
    else:
        counts.append(F.lit(0).cast("bigint").alias("req_items"))
    entries.append(("required", "items.fields", "req_items"))
    for name, allowed in (("order_status", ORDER_STATUSES), ("payment_method", PAYMENT_METHODS)):
        n = F.count_if(F.col(name).isNotNull() & ~F.col(name).isin(*allowed)) if name in present else F.lit(0)
        counts.append(n.alias(f"enum_{name}"))
        entries.append(("enum", name, f"enum_{name}"))
    one = orders.agg(*counts)
    for i, field in enumerate(contract.fields):
        matches = field.name in present and present[field.name] == field.dataType
        one = one.withColumn(f"type_{i}", F.lit(0 if matches else 1))
    one = one.withColumns({f"{metric}_ok": F.col(metric) == 0 for _, _, metric in entries})
    return stack_report(one, entries)


def check_customer_contract(customers: DataFrame) -> DataFrame:
    """Count customer rows breaking the contract: required fields and enum values.

    Reports without enforcing; comparisons are exact and case-sensitive.
    """
    metrics = []
    entries = []
    for name in CUSTOMER_REQUIRED:
        metrics.append(F.count_if(F.col(name).isNull()).alias(f"req_{name}"))
        entries.append(("required", name, f"req_{name}"))
    for name, allowed in (("gender", GENDERS), ("customer_tier", CUSTOMER_TIERS)):
        metrics.append(F.count_if(F.col(name).isNotNull() & ~F.col(name).isin(*allowed)).alias(f"enum_{name}"))
        entries.append(("enum", name, f"enum_{name}"))
    one = customers.agg(*metrics)
    one = one.withColumns({f"{m}_ok": F.col(m) == 0 for _, _, m in entries})
    return stack_report(one, entries)


def check_row_count(scored: DataFrame, minimum: int = 1, maximum: int = 100_000_000) -> DataFrame:
    """Accepted rows within ``[minimum, maximum]``, and all = accepted + rejected."""
    accepted = F.col("data_quality_score") >= ACCEPT_SCORE
    one = scored.agg(
        F.count_if(accepted).alias("acc"),
        (F.count(F.lit(1)) - F.count_if(accepted) - F.count_if(~accepted)).alias("balance"),
    ).withColumns(
        {
            "acc_ok": F.col("acc").between(minimum, maximum),
            "balance_ok": F.col("balance") == 0,
        }
    )
    return stack_report(one, [("row_count", "accepted", "acc"), ("balance", "rows", "balance")])


# Largest allowed NULL share per raw order column; unlisted columns allow none.
ORDER_NULL_LIMITS = {
    "customer_id": 0.05,
    "order_date": 0.02,
    "items": 0.02,
    "subtotal": 0.02,
    "tax": 0.02,
    "shipping_address": 0.02,
}


def check_null_rate(df: DataFrame, limits: Mapping[str, float] = ORDER_NULL_LIMITS, default: float = 0.0) -> DataFrame:
    """NULL share of every top-level column against its limit, in one pass."""
    cols = df.columns
    one = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(cols)],
    )
    shares = one.select(
        *[F.try_divide(F.col(f"n{i}").cast("double"), F.col("__rows").cast("double")).alias(f"s{i}") for i in range(len(cols))]
    )
    shares = shares.withColumns(
        {f"s{i}_ok": F.coalesce(F.col(f"s{i}") <= F.lit(float(limits.get(c, default))), F.lit(True)) for i, c in enumerate(cols)}
    )
    return stack_report(shares, [("null_rate", c, f"s{i}") for i, c in enumerate(cols)])


# Inclusive bounds of the raw order amounts; items.quantity counts lines.
ORDER_VALUE_BOUNDS = {
    "subtotal": (0, 100_000),
    "tax": (0, 8_000),
    "shipping_cost": (0, 50),
    "discount": (0, 100_000),
    "items.quantity": (1, 100),
}


def _outside(field: str, lo: float, hi: float):
    def test(x: Column) -> Column:
        return x[field].isNotNull() & ~x[field].between(lo, hi)

    return test


def check_value_range(df: DataFrame, bounds: Mapping[str, tuple[float, float]] = ORDER_VALUE_BOUNDS) -> DataFrame:
    """Non-NULL values outside inclusive bounds, per bounded column; array fields count elements."""
    metrics = []
    entries = []
    for i, (name, (lo, hi)) in enumerate(bounds.items()):
        if "." in name:
            array_col, field = name.split(".", 1)
            outside = F.filter(array_col, _outside(field, lo, hi))
            n = F.sum(F.when(F.col(array_col).isNotNull(), F.size(outside)).otherwise(0))
            n = F.coalesce(n, F.lit(0))
        else:
            n = F.count_if(F.col(name).isNotNull() & ~F.col(name).between(lo, hi))
        metrics.append(n.alias(f"r{i}"))
        entries.append(("value_range", name, f"r{i}"))
    one = df.agg(*metrics)
    one = one.withColumns({f"r{i}_ok": F.col(f"r{i}") == 0 for i in range(len(bounds))})
    return stack_report(one, entries)


def check_duplicates(df: DataFrame, key: str = "order_id", version_col: str = "drop_date", label_col: str = "order_status") -> DataFrame:
    """Keys on two or more rows: copies, distinct versions, and the surviving version.

    The survivor is the row with the greatest ``version_col`` (among
    different rows tied there, the greatest label, so reruns agree).  Keys are
    counted first, and only the rows of repeated ones are compared whole.
    """
    repeated = df.groupBy(F.col(key).alias("__key")).agg(F.count(F.lit(1)).alias("__n")).filter("__n > 1")
    compared = df.join(repeated, F.col(key).eqNullSafe(F.col("__key")), "left_semi")
    versions = compared.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__copies"))
    return (
        versions.groupBy(key)
        .agg(
            F.sum("__copies").alias("copies"),
            F.count(F.lit(1)).alias("versions"),
            F.max(F.struct(F.col(version_col), F.col(label_col))).alias("__survivor"),
        )
        .withColumns({f"survivor_{version_col}": F.col(f"__survivor.{version_col}"), "survivor_status": F.col(f"__survivor.{label_col}")})
        .select(key, "copies", "versions", f"survivor_{version_col}", "survivor_status")
    )


def business_rules(tax_rate: float = 0.08, free_shipping_above: float = 50.0, flat_shipping: float = 9.99) -> dict[str, Column]:
    """Named predicates over scored orders; NULL means the rule is not met."""
    subtotal = F.col("subtotal")
    return {
        "total_positive": F.col("order_total") > 0,
        "tax_is_8pct": F.abs(F.col("tax") - subtotal * tax_rate) <= 0.01,
        "shipping_fee": F.when(subtotal.isNull(), F.lit(None).cast("boolean"))
        .when(subtotal > free_shipping_above, F.col("shipping_cost") == 0)
        .otherwise(F.col("shipping_cost") == flat_shipping),
        "discount_within_subtotal": F.col("discount") <= subtotal,
        "has_timestamp": F.col("order_timestamp").isNotNull(),
        "known_customer": F.col("customer_id_clean") != UNKNOWN_CUSTOMER,
    }


def check_business_rules(scored: DataFrame, rules: Mapping[str, Column] | None = None) -> DataFrame:
    """Failures per rule (false or NULL) and the row count, in one pass."""
    rules = dict(rules or business_rules())
    names = list(rules)
    one = scored.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(~F.coalesce(rules[n], F.lit(False))).alias(f"f{i}") for i, n in enumerate(names)],
    )
    rows = F.array(
        *[F.struct(F.lit(n).alias("rule"), F.col(f"f{i}").alias("failures"), F.col("rows").alias("rows")) for i, n in enumerate(names)]
    )
    return one.select(F.inline(rows))


def check_references(relations: Mapping[str, tuple[DataFrame, Column, DataFrame, Column]]) -> DataFrame:
    """Orphans per relation: child rows (or array elements) whose non-NULL key has no parent.

    ``relations`` maps a name to ``(child, child_key, parent, parent_key)``.
    Children are counted per key before the anti join, so the join meets
    one row per distinct key on both sides.
    """
    parts = []
    for name, (child, child_key, parent, parent_key) in relations.items():
        counts = _orphan_count(keyed_counts(child, child_key), parent.select(parent_key.alias("key")))
        parts.append(counts.select(F.lit(name).alias("relation"), "orphan_rows", "orphan_keys"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def detect_outliers(df: DataFrame, value: str = "order_total", by: str = "payment_method", k: float = 1.5) -> DataFrame:
    """Rows whose value lies more than ``k`` IQRs outside the group's quartiles.

    Quartiles are exact (linear interpolation), computed without gathering a
    group into one task; the per-group fences are joined back.
    """
    q = exact_percentiles(df, by, value, [0.25, 0.75])
    fences = q.select(
        F.col(by).alias("__g"),
        (F.col("p25") - k * (F.col("p75") - F.col("p25"))).alias("lower_fence"),
        (F.col("p75") + k * (F.col("p75") - F.col("p25"))).alias("upper_fence"),
    )
    joined = df.join(fences, F.col(by).eqNullSafe(F.col("__g")))
    return joined.filter((F.col(value) < F.col("lower_fence")) | (F.col(value) > F.col("upper_fence"))).drop("__g")


def check_distribution(batch: DataFrame, baseline: DataFrame, column: str, limit: float = 0.1) -> DataFrame:
    """Total variation distance between the category shares of two batches."""
    tagged = batch.select(F.col(column).alias("c"), F.lit(1).alias("b"), F.lit(0).alias("a")).unionByName(
        baseline.select(F.col(column).alias("c"), F.lit(0).alias("b"), F.lit(1).alias("a"))
    )
    per = tagged.groupBy("c").agg(F.sum("b").alias("nb"), F.sum("a").alias("na"))
    totals = per.agg(
        F.sum("nb").alias("tb"),
        F.sum("na").alias("ta"),
        F.collect_list(F.struct("nb", "na")).alias("cats"),
    )
    # One row per category value: the list is bounded by the column's
    # distinct values, not by the rows.
    tvd = totals.select(
        (
            F.aggregate(
                "cats",
                F.lit(0.0),
                lambda acc, x: acc
                + F.abs(
                    F.coalesce(F.try_divide(x["nb"].cast("double"), F.col("tb").cast("double")), F.lit(0.0))
                    - F.coalesce(F.try_divide(x["na"].cast("double"), F.col("ta").cast("double")), F.lit(0.0))
                ),
            )
            / 2.0
        ).alias("tvd")
    )
    return tvd.select(*report_row("distribution", column, F.col("tvd"), F.col("tvd") <= limit))


def profile_columns(df: DataFrame, max_fields: int | None = None) -> DataFrame:
    """NULL count, least and greatest value and mean of all columns, or the first ``max_fields``, in one pass."""
    fields = df.schema.fields[:max_fields]
    aggs = []
    rows = []
    for i, f in enumerate(fields):
        c = F.col(f.name)
        aggs.append(F.count_if(c.isNull()).alias(f"nulls{i}"))
        numeric = isinstance(f.dataType, T.NumericType)
        texty = isinstance(f.dataType, (T.StringType, T.DateType))
        if numeric:
            aggs += [F.min(c).cast("double").alias(f"min{i}"), F.max(c).cast("double").alias(f"max{i}"), F.avg(c).alias(f"mean{i}")]
        if texty:
            aggs += [F.min(c).cast("string").alias(f"mint{i}"), F.max(c).cast("string").alias(f"maxt{i}")]
        rows.append(
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(i + 1).alias("position"),
                F.col(f"nulls{i}").cast("bigint").alias("null_count"),
                (F.col(f"min{i}") if numeric else F.lit(None).cast("double")).alias("min_num"),
                (F.col(f"max{i}") if numeric else F.lit(None).cast("double")).alias("max_num"),
                (F.col(f"mean{i}") if numeric else F.lit(None).cast("double")).alias("mean"),
                (F.col(f"mint{i}") if texty else F.lit(None).cast("string")).alias("min_text"),
                (F.col(f"maxt{i}") if texty else F.lit(None).cast("string")).alias("max_text"),
            )
        )
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def order_quarantine_rules() -> list[tuple[str, Column]]:
    """Rules that send a scored order to quarantine, in report order."""
    return [
        ("amount_invalid", ~F.col("is_valid_amount")),
        ("customer_missing", F.col("customer_id").isNull() | (F.col("customer_id") == "")),
        ("bad_date", F.col("order_timestamp").isNull()),
        ("no_items", F.col("items").isNull() | (F.size("items") == 0)),
    ]


def failed_rules(rules: Sequence[tuple[str, Column]]) -> Column:
    """Names of the rules a row fails, in rule order."""
    return F.array_compact(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules]))


def quarantine_rows(scored: DataFrame, rules: Sequence[tuple[str, Column]] | None = None) -> tuple[DataFrame, DataFrame]:
    """Split rows into ``(good, quarantined)``; quarantined rows carry ``failed_rules``."""
    rules = list(rules or order_quarantine_rules())
    flagged = scored.withColumn("failed_rules", failed_rules(rules))
    good = flagged.filter(F.size("failed_rules") == 0).drop("failed_rules")
    bad = flagged.filter(F.size("failed_rules") > 0)
    return good, bad
