"""Quality jobs over the order, customer and click tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakecart.jobs.common import load, table_path
from lakecart.jobs.customers import CUSTOMER_360_CTE, customer_360_table
from lakecart.jobs.orders import SCORED_ORDERS_CTE, accepted_orders, scored_orders
from lakecart.operators import quality
from lakecart.operators.baskets import flatten_order_items
from lakecart.schemas import (
    ORDER_ITEM_REQUIRED,
    ORDER_REQUIRED,
    ORDER_STATUSES,
    PAYMENT_METHODS,
    RAW_ORDER,
    RAW_ORDER_COLUMNS,
)
from lakecart.session import Workspace, configure, work_dir

CHECK_ORDERS_BATCH_SQL = SCORED_ORDERS_CTE + """, m AS (
  SELECT (SELECT count(*) FROM scored) - (SELECT count(*) FROM accepted) - (SELECT count(*) FROM rejected) AS balance,
         (SELECT count(*) FILTER (WHERE order_timestamp IS NULL) / nullif(count(*), 0) FROM accepted) AS null_share,
         (SELECT count(*) FROM (SELECT order_id FROM accepted GROUP BY order_id HAVING count(*) > 1)) AS dupes,
         (SELECT count(*) FILTER (WHERE NOT (order_total > 0 AND order_total < 100000)) FROM accepted) AS out_of_range,
         (SELECT count(*) FROM accepted a WHERE a.customer_id IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM shoppers s WHERE s.customer_id = a.customer_id)) AS unknown_customers,
         (SELECT count(*) FILTER (WHERE abs(tax - subtotal * 0.08) > 0.01) FROM accepted) AS tax_off
)
SELECT 'row_count' AS "check", 'order_id' AS "column", CAST(balance AS DOUBLE) AS observed, balance = 0 AS passed FROM m
UNION ALL SELECT 'null_rate', 'order_timestamp', null_share, coalesce(null_share <= 0.01, true) FROM m
UNION ALL SELECT 'duplicates', 'order_id', dupes, dupes = 0 FROM m
UNION ALL SELECT 'value_range', 'order_total', out_of_range, out_of_range = 0 FROM m
UNION ALL SELECT 'references', 'customer_id', unknown_customers, unknown_customers = 0 FROM m
UNION ALL SELECT 'business_rule', 'tax', tax_off, tax_off = 0 FROM m"""


def check_orders_batch(spark: SparkSession, tables_dir: str, fail_on_error: bool = False) -> DataFrame:
    """The scheduled quality report of a curated order batch, written next to the run.

    A failed check is given as a warning once the report is written.  With
    ``fail_on_error`` it is raised, so a scheduler marks the run failed.
    """
    report = quality.check_orders_batch(scored_orders(spark, tables_dir), load(spark, tables_dir, "shoppers"))
    out = work_dir(spark, "orders-batch-checks")
    report.coalesce(1).write.mode("overwrite").parquet(out)
    written = spark.read.parquet(out)
    return quality.require_passed(written, only_warn=not fail_on_error)


CHECK_CUSTOMER_360_SQL = CUSTOMER_360_CTE + """, ids AS (
  SELECT customer_id, count(*) AS copies, any_value(total_orders) AS total_orders,
         any_value(total_revenue) AS total_revenue FROM c360 GROUP BY customer_id
), sums AS (
  SELECT customer_id, count(*) AS orders, sum(order_total) AS revenue
  FROM accepted WHERE customer_id IS NOT NULL GROUP BY customer_id
), m AS (
  SELECT (SELECT count(*) FROM ids WHERE copies > 1) AS dupe_ids,
         (SELECT count(DISTINCT customer_id) FROM shoppers s WHERE customer_id IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM c360 c WHERE c.customer_id = s.customer_id)) AS lost,
         (SELECT coalesce(sum(total_orders), 0) FROM ids)
           - (SELECT count(*) FROM accepted a WHERE a.customer_id IN (SELECT customer_id FROM shoppers)) AS order_gap,
         (SELECT count(*) FROM ids LEFT JOIN sums USING (customer_id)
            WHERE abs(coalesce(total_revenue, 0) - coalesce(revenue, 0)) > 0.01) AS revenue_off,
         (SELECT count(*) FROM c360 WHERE customer_segment NOT IN ('VIP', 'High Value', 'Medium Value', 'Low Value')
            OR (customer_segment IS NULL AND total_orders IS NOT NULL)) AS bad_segments,
         (SELECT count(*) FROM c360 WHERE churn_risk_score IS NULL
            OR churn_risk_score NOT IN (0.1, 0.4, 0.7, 1.0)) AS bad_churn
)
SELECT 'unique_key' AS "check", 'customer_id' AS "column", CAST(dupe_ids AS DOUBLE) AS observed, dupe_ids = 0 AS passed FROM m
UNION ALL SELECT 'no_customer_lost', 'customer_id', lost, lost = 0 FROM m
UNION ALL SELECT 'orders_reconcile', 'total_orders', order_gap, order_gap = 0 FROM m
UNION ALL SELECT 'revenue_reconciles', 'total_revenue', revenue_off, revenue_off = 0 FROM m
UNION ALL SELECT 'segment_values', 'customer_segment', bad_segments, bad_segments = 0 FROM m
UNION ALL SELECT 'churn_values', 'churn_risk_score', bad_churn, bad_churn = 0 FROM m"""


def check_customer_360(spark: SparkSession, tables_dir: str, fail_on_error: bool = False) -> DataFrame:
    """Write the customer 360 table and validate it against shoppers and accepted orders.

    A failed check is given as a warning, or raised with ``fail_on_error``.
    """
    work = Workspace(spark, "customer-360-checks")
    table = work.store(customer_360_table(spark, tables_dir), "customer_360")
    report = quality.check_customer_360(table, load(spark, tables_dir, "shoppers"), accepted_orders(spark, tables_dir))
    return quality.require_passed(work.store(report, "report"), only_warn=not fail_on_error)


def _duck_type(data_type: T.DataType) -> str:
    """DuckDB's spelling of a contract type, as its information schema prints it."""
    if isinstance(data_type, T.ArrayType):
        return _duck_type(data_type.elementType) + "[]"
    if isinstance(data_type, T.StructType):
        return "STRUCT(" + ", ".join(f"{f.name} {_duck_type(f.dataType)}" for f in data_type.fields) + ")"
    return {"string": "VARCHAR", "double": "DOUBLE", "int": "INTEGER", "bigint": "BIGINT", "date": "DATE"}[
        data_type.simpleString()
    ]


CHECK_SCHEMA_SQL = "\nUNION ALL\n".join(
    [
        f"SELECT 'type' AS \"check\", '{f.name}' AS \"column\", "
        f"CAST(CASE WHEN count(*) FILTER (WHERE data_type = '{_duck_type(f.dataType)}') = 1 THEN 0 ELSE 1 END AS DOUBLE) AS observed, "
        f"count(*) FILTER (WHERE data_type = '{_duck_type(f.dataType)}') = 1 AS passed "
        f"FROM information_schema.columns WHERE table_name = 'raw_orders' AND column_name = '{f.name}'"
        for f in RAW_ORDER.fields
    ]
    + [
        f"SELECT 'required', '{c}', CAST(count(*) FILTER (WHERE {c} IS NULL) AS DOUBLE), "
        f"count(*) FILTER (WHERE {c} IS NULL) = 0 FROM raw_orders"
        for c in ORDER_REQUIRED
    ]
    + [
        "SELECT 'required', 'items.fields', CAST(count(*) AS DOUBLE), count(*) = 0 FROM raw_orders "
        "WHERE len(list_filter(items, lambda x: x IS NULL OR "
        + " OR ".join(f"x.{f} IS NULL" for f in ORDER_ITEM_REQUIRED)
        + ")) > 0"
    ]
    + [
        f"SELECT 'enum', '{c}', CAST(count(*) FILTER (WHERE {c} IS NOT NULL AND {c} NOT IN ({', '.join(repr(v) for v in allowed)})) AS DOUBLE), "
        f"count(*) FILTER (WHERE {c} IS NOT NULL AND {c} NOT IN ({', '.join(repr(v) for v in allowed)})) = 0 FROM raw_orders"
        for c, allowed in (("order_status", ORDER_STATUSES), ("payment_method", PAYMENT_METHODS))
    ]
)


def check_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw orders, read with the file's own schema, checked against the order contract."""
    configure(spark)
    return quality.check_schema(spark.read.parquet(table_path(tables_dir, "raw_orders")))


CHECK_ROW_COUNT_SQL = SCORED_ORDERS_CTE + """
SELECT 'row_count' AS "check", 'accepted' AS "column", CAST(count(*) FILTER (WHERE data_quality_score >= 0.5) AS DOUBLE) AS observed,
       count(*) FILTER (WHERE data_quality_score >= 0.5) BETWEEN 1 AND 100000000 AS passed FROM scored
UNION ALL
SELECT 'balance', 'rows', CAST(count(*) - count(*) FILTER (WHERE data_quality_score >= 0.5)
                                - count(*) FILTER (WHERE data_quality_score < 0.5) AS DOUBLE),
       count(*) - count(*) FILTER (WHERE data_quality_score >= 0.5) - count(*) FILTER (WHERE data_quality_score < 0.5) = 0
FROM scored"""


def check_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted rows within bounds and the run's row balance."""
    return quality.check_row_count(scored_orders(spark, tables_dir))


CHECK_NULL_RATE_SQL = "\nUNION ALL\n".join(
    f"SELECT 'null_rate' AS \"check\", '{c}' AS \"column\", count(*) FILTER (WHERE {c} IS NULL) / count(*) AS observed, "
    f"count(*) FILTER (WHERE {c} IS NULL) / count(*) <= {quality.ORDER_NULL_LIMITS.get(c, 0.0)} AS passed FROM raw_orders"
    for c in RAW_ORDER_COLUMNS
)

CHECK_VALUE_RANGE_SQL = "\nUNION ALL\n".join(
    [
        f"SELECT 'value_range' AS \"check\", '{c}' AS \"column\", "
        f"CAST(count(*) FILTER (WHERE {c} IS NOT NULL AND NOT ({c} BETWEEN {lo} AND {hi})) AS DOUBLE) AS observed, "
        f"count(*) FILTER (WHERE {c} IS NOT NULL AND NOT ({c} BETWEEN {lo} AND {hi})) = 0 AS passed FROM raw_orders"
        for c, (lo, hi) in quality.ORDER_VALUE_BOUNDS.items()
        if "." not in c
    ]
    + [
        "SELECT 'value_range', 'items.quantity', CAST(count(*) AS DOUBLE), count(*) = 0 FROM "
        "(SELECT unnest(items) AS item FROM raw_orders WHERE len(items) > 0) "
        "WHERE item.quantity IS NOT NULL AND NOT (item.quantity BETWEEN 1 AND 100)"
    ]
)


def check_null_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL share per raw order column against its limit."""
    return quality.check_null_rate(load(spark, tables_dir, "raw_orders"))


def check_value_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw order amounts and line quantities outside their bounds."""
    return quality.check_value_range(load(spark, tables_dir, "raw_orders"))


CHECK_DUPLICATES_SQL = """
WITH v AS (SELECT *, count(*) AS c FROM raw_orders GROUP BY ALL)
SELECT order_id, CAST(sum(c) AS BIGINT) AS copies, count(*) AS versions,
       max(drop_date) AS survivor_drop_date, max({'d': drop_date, 's': order_status}).s AS survivor_status
FROM v GROUP BY order_id HAVING sum(c) >= 2"""


def check_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order ids delivered more than once, with the surviving version."""
    return quality.check_duplicates(load(spark, tables_dir, "raw_orders"))


CHECK_BUSINESS_RULES_SQL = SCORED_ORDERS_CTE + """, f AS (
  SELECT count(*) AS n,
    count(*) FILTER (WHERE NOT coalesce(order_total > 0, false)) AS total_positive,
    count(*) FILTER (WHERE NOT coalesce(abs(tax - subtotal * 0.08) <= 0.01, false)) AS tax_is_8pct,
    count(*) FILTER (WHERE NOT coalesce(CASE WHEN subtotal IS NULL THEN NULL WHEN subtotal > 50 THEN shipping_cost = 0
                                             ELSE shipping_cost = 9.99 END, false)) AS shipping_fee,
    count(*) FILTER (WHERE NOT coalesce(discount <= subtotal, false)) AS discount_within_subtotal,
    count(*) FILTER (WHERE order_timestamp IS NULL) AS has_timestamp,
    count(*) FILTER (WHERE NOT coalesce(customer_id_clean <> 'unknown', false)) AS known_customer
  FROM scored
)
SELECT 'total_positive' AS rule, total_positive AS failures, n AS rows FROM f
UNION ALL SELECT 'tax_is_8pct', tax_is_8pct, n FROM f
UNION ALL SELECT 'shipping_fee', shipping_fee, n FROM f
UNION ALL SELECT 'discount_within_subtotal', discount_within_subtotal, n FROM f
UNION ALL SELECT 'has_timestamp', has_timestamp, n FROM f
UNION ALL SELECT 'known_customer', known_customer, n FROM f"""


def check_business_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored orders failing each named business rule."""
    return quality.check_business_rules(scored_orders(spark, tables_dir))


CHECK_REFERENCES_SQL = """
WITH rel(relation, key) AS (
  SELECT 'orders_customer', customer_id FROM raw_orders
    WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM shoppers WHERE customer_id IS NOT NULL)
  UNION ALL SELECT 'order_lines_product', item.product_id FROM (SELECT unnest(items) AS item FROM raw_orders WHERE len(items) > 0)
    WHERE item.product_id IS NOT NULL AND item.product_id NOT IN (SELECT product_id FROM products)
  UNION ALL SELECT 'clicks_customer', customer_id FROM clickstream
    WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM shoppers WHERE customer_id IS NOT NULL)
  UNION ALL SELECT 'clicks_product', product_id FROM clickstream
    WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products)
  UNION ALL SELECT 'updates_order', order_id FROM order_updates
    WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM raw_orders)
  UNION ALL SELECT 'changes_product', product_id FROM inventory_changes
    WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products)
), names(relation) AS (VALUES ('orders_customer'), ('order_lines_product'), ('clicks_customer'),
                              ('clicks_product'), ('updates_order'), ('changes_product'))
SELECT n.relation, count(r.key) AS orphan_rows, count(DISTINCT r.key) AS orphan_keys
FROM names n LEFT JOIN rel r USING (relation) GROUP BY n.relation"""


def check_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orphan rows and keys for every reference among the tables."""
    raw = load(spark, tables_dir, "raw_orders")
    shoppers = load(spark, tables_dir, "shoppers")
    products = load(spark, tables_dir, "products")
    clicks = load(spark, tables_dir, "clickstream")
    lines = flatten_order_items(raw)
    return quality.check_references(
        {
            "orders_customer": (raw, F.col("customer_id"), shoppers, F.col("customer_id")),
            "order_lines_product": (lines, F.col("product_id"), products, F.col("product_id")),
            "clicks_customer": (clicks, F.col("customer_id"), shoppers, F.col("customer_id")),
            "clicks_product": (clicks, F.col("product_id"), products, F.col("product_id")),
            "updates_order": (load(spark, tables_dir, "order_updates"), F.col("order_id"), raw, F.col("order_id")),
            "changes_product": (load(spark, tables_dir, "inventory_changes"), F.col("product_id"), products, F.col("product_id")),
        }
    )


DETECT_OUTLIERS_SQL = SCORED_ORDERS_CTE + """, q AS (
  SELECT payment_method, quantile_cont(order_total, 0.25) AS q1, quantile_cont(order_total, 0.75) AS q3
  FROM accepted GROUP BY payment_method
)
SELECT a.order_id, a.drop_date, a.payment_method, a.order_total,
       q.q1 - 1.5 * (q.q3 - q.q1) AS lower_fence, q.q3 + 1.5 * (q.q3 - q.q1) AS upper_fence
FROM accepted a JOIN q ON a.payment_method IS NOT DISTINCT FROM q.payment_method
WHERE a.order_total < q.q1 - 1.5 * (q.q3 - q.q1) OR a.order_total > q.q3 + 1.5 * (q.q3 - q.q1)"""


def detect_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted orders far outside their payment method's interquartile range."""
    flagged = quality.detect_outliers(accepted_orders(spark, tables_dir), "order_total", "payment_method")
    return flagged.select("order_id", "drop_date", "payment_method", "order_total", "lower_fence", "upper_fence")


CHECK_DISTRIBUTION_SQL = SCORED_ORDERS_CTE + """, b AS (
  SELECT order_category, count(*) FILTER (WHERE drop_date BETWEEN DATE '2026-06-01' AND DATE '2026-06-30') AS nb,
         count(*) FILTER (WHERE drop_date BETWEEN DATE '2026-05-01' AND DATE '2026-05-31') AS na
  FROM accepted GROUP BY order_category
), t AS (SELECT sum(nb) AS tb, sum(na) AS ta FROM b)
SELECT 'distribution' AS "check", 'order_category' AS "column",
       sum(abs(coalesce(nb / nullif(tb, 0), 0) - coalesce(na / nullif(ta, 0), 0))) / 2 AS observed,
       sum(abs(coalesce(nb / nullif(tb, 0), 0) - coalesce(na / nullif(ta, 0), 0))) / 2 <= 0.1 AS passed
FROM b, t"""


def check_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drift of June 2026's order size-band mix against May 2026's."""
    accepted = accepted_orders(spark, tables_dir)
    batch = accepted.filter(F.col("drop_date").between("2026-06-01", "2026-06-30"))
    baseline = accepted.filter(F.col("drop_date").between("2026-05-01", "2026-05-31"))
    return quality.check_distribution(batch, baseline, "order_category", 0.1)


def _profile_sql(position: int, field: T.StructField) -> str:
    c = field.name
    numeric = isinstance(field.dataType, T.NumericType)
    dated = isinstance(field.dataType, T.DateType)
    texty = isinstance(field.dataType, T.StringType) or dated
    as_text = f"strftime({c}, '%Y-%m-%d')" if dated else c
    nums = (
        f"CAST(min({c}) AS DOUBLE) AS min_num, CAST(max({c}) AS DOUBLE) AS max_num, avg({c}) AS mean"
        if numeric
        else "NULL::DOUBLE AS min_num, NULL::DOUBLE AS max_num, NULL::DOUBLE AS mean"
    )
    texts = f"min({as_text}) AS min_text, max({as_text}) AS max_text" if texty else "NULL::VARCHAR AS min_text, NULL::VARCHAR AS max_text"
    return (
        f"SELECT '{c}' AS column_name, {position} AS position, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
        f"{nums}, {texts} FROM raw_orders"
    )


PROFILE_COLUMNS_SQL = "\nUNION ALL\n".join(_profile_sql(i + 1, f) for i, f in enumerate(RAW_ORDER.fields))


def profile_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL count, range and mean of each raw order column."""
    return quality.profile_columns(load(spark, tables_dir, "raw_orders"), 50)


QUARANTINE_ROWS_SQL = SCORED_ORDERS_CTE + """, f AS (
  SELECT order_id, drop_date,
    list_filter([CASE WHEN NOT is_valid_amount THEN 'amount_invalid' END,
                 CASE WHEN customer_id IS NULL OR customer_id = '' THEN 'customer_missing' END,
                 CASE WHEN order_timestamp IS NULL THEN 'bad_date' END,
                 CASE WHEN items IS NULL OR len(items) = 0 THEN 'no_items' END], lambda x: x IS NOT NULL) AS failed_rules
  FROM scored
)
SELECT order_id, drop_date, failed_rules, drop_date AS run_date FROM f WHERE len(failed_rules) > 0"""


def quarantine_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined orders with the rules they failed; good and quarantined rows are written."""
    configure(spark)
    scored = scored_orders(spark, tables_dir).withColumn("source_file", F.col("_metadata.file_path"))
    good, bad = quality.quarantine_rows(scored)
    out = work_dir(spark, "quarantine")
    good.drop("source_file").write.mode("overwrite").parquet(f"{out}/good")
    bad = bad.withColumn("run_date", F.col("drop_date"))
    bad.hint("rebalance").write.mode("overwrite").parquet(f"{out}/quarantined")
    return spark.read.parquet(f"{out}/quarantined").select("order_id", "drop_date", "failed_rules", "run_date")
