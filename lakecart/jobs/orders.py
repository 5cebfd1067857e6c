"""Order jobs: scoring, curation, baskets and sales reports over ``raw_orders``.

Each ``*_SQL`` constant states, in DuckDB SQL over the input tables, what
the job beside it returns; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakecart.jobs.common import RUN_TS, iso8601_sql, load, table_path
from lakecart.operators import baskets, contract, orders, reports
from lakecart.plans.curation import curate_orders as run_curation
from lakecart.plans.curation import read_curated, run_report
from lakecart.schemas import RAW_ORDER, RAW_ORDER_COLUMNS
from lakecart.session import configure, work_dir
from lakecart.sources.readers import read_jsonl, read_raw_orders as read_drop
from lakecart.sources.sinks import write_jsonl

# Scored orders in SQL: strict ISO-8601 reading with the offset applied by
# hand, then the same derived columns as transform_orders.
SCORED_ORDERS_CTE = """
WITH ts AS (
  SELECT *,
    """ + iso8601_sql("order_date") + """ AS order_timestamp,
    subtotal + tax + shipping_cost - discount AS order_total
  FROM raw_orders
), scored AS (
  SELECT * EXCLUDE (order_timestamp, order_total),
    order_timestamp,
    CAST(year(order_timestamp) AS INTEGER) AS year,
    CAST(month(order_timestamp) AS INTEGER) AS month,
    CAST(day(order_timestamp) AS INTEGER) AS day,
    order_total,
    coalesce(order_total > 0 AND order_total < 100000, false) AS is_valid_amount,
    CASE WHEN order_total < 50 THEN 'small' WHEN order_total < 200 THEN 'medium'
         WHEN order_total < 1000 THEN 'large' ELSE 'very_large' END AS order_category,
    coalesce(customer_id, 'unknown') AS customer_id_clean,
    TIMESTAMP '2026-07-01 00:00:00' AS processed_at,
    CAST(CASE WHEN coalesce(order_total > 0 AND order_total < 100000, false)
                   AND coalesce(customer_id, 'unknown') <> 'unknown' THEN 1.0
              WHEN coalesce(order_total > 0 AND order_total < 100000, false) THEN 0.8
              ELSE 0.3 END AS DOUBLE) AS data_quality_score
  FROM ts
), accepted AS (
  SELECT * FROM scored WHERE data_quality_score >= 0.5
), rejected AS (
  SELECT * FROM scored WHERE data_quality_score < 0.5
)
"""

TRANSFORM_ORDERS_SQL = SCORED_ORDERS_CTE + "SELECT * FROM scored"
ORDERS_ACCEPTED_SQL = SCORED_ORDERS_CTE + "SELECT * FROM accepted"
ORDERS_REJECTED_SQL = SCORED_ORDERS_CTE + "SELECT * FROM rejected"
ORDER_RUN_SUMMARY_SQL = SCORED_ORDERS_CTE + """
SELECT count(*) AS rows_processed,
       count(*) FILTER (WHERE data_quality_score >= 0.5) AS rows_accepted,
       count(*) FILTER (WHERE data_quality_score < 0.5) AS rows_rejected
FROM scored"""
ORDERS_BY_CATEGORY_SQL = SCORED_ORDERS_CTE + """
SELECT order_category, count(*) AS order_count FROM scored GROUP BY order_category"""
TOTAL_REVENUE_SQL = SCORED_ORDERS_CTE + """
SELECT sum(order_total) AS total_revenue, count(*) AS orders FROM accepted"""


def scored_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders.transform_orders(load(spark, tables_dir, "raw_orders"), RUN_TS)


def accepted_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders.orders_accepted(scored_orders(spark, tables_dir))


def transform_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw order with its timestamp, date parts, total, band, clean id, stamp and score."""
    return scored_orders(spark, tables_dir)


def orders_accepted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored orders with a quality score of at least 0.5."""
    return accepted_orders(spark, tables_dir)


def orders_rejected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored orders below 0.5: NULL, non-positive or too large totals."""
    return orders.orders_rejected(scored_orders(spark, tables_dir))


def order_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows processed, accepted and rejected in one pass."""
    return orders.order_run_summary(scored_orders(spark, tables_dir))


def orders_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order count per size band over all scored rows."""
    return orders.orders_by_category(scored_orders(spark, tables_dir))


def total_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summed order totals and count of accepted orders."""
    return orders.total_revenue(accepted_orders(spark, tables_dir))


CURATE_ORDERS_SQL = ORDERS_ACCEPTED_SQL


def curate_orders(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Run order curation end to end and return the published curated table.

    Reads the drop with the declared schema and writes below ``out``: accepted
    rows partitioned by year and month, rejects by drop date, and the run's
    ``report`` (its ``summary``, and orders per size band in ``categories``).
    """
    configure(spark)
    raw = read_drop(spark, table_path(tables_dir, "raw_orders"))
    out = out or work_dir(spark, "curate-orders")
    run = run_curation(raw, f"{out}/curated_orders", f"{out}/rejected_orders", RUN_TS)
    if run.rows_processed != run.rows_accepted + run.rows_rejected:
        raise RuntimeError("curation run does not balance")
    for name, report in zip(("summary", "categories"), run_report(spark, run)):
        report.coalesce(1).write.parquet(f"{out}/report/{name}")
    return read_curated(spark, run.curated_path)


READ_RAW_ORDERS_SQL = "SELECT " + ", ".join(RAW_ORDER_COLUMNS) + " FROM raw_orders"


def read_raw_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw order drop read with the declared nested schema."""
    configure(spark)
    return read_drop(spark, table_path(tables_dir, "raw_orders"))


FLATTEN_ORDER_ITEMS_SQL = """
SELECT order_id, drop_date, CAST(pos AS INTEGER) AS line_no,
       item.product_id, item.product_name, item.category, item.quantity, item.unit_price, item.discount_pct
FROM (SELECT order_id, drop_date, unnest(items) AS item, unnest(generate_series(1, len(items))) AS pos
      FROM raw_orders WHERE len(items) > 0)"""


def flatten_order_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per order line with its 1-based line number."""
    return baskets.flatten_order_items(load(spark, tables_dir, "raw_orders"))


NEST_ORDERS_SQL = """
WITH lines AS (
  SELECT DISTINCT order_id, drop_date, CAST(pos AS INTEGER) AS line_no, item.product_id, item.product_name,
         item.category, item.quantity, item.unit_price, item.discount_pct
  FROM (SELECT order_id, drop_date, unnest(items) AS item, unnest(generate_series(1, len(items))) AS pos
        FROM raw_orders WHERE len(items) > 0)
), baskets AS (
  SELECT order_id, drop_date,
         list(struct_pack(product_id := product_id, product_name := product_name, category := category,
                          quantity := quantity, unit_price := unit_price, discount_pct := discount_pct)
              ORDER BY line_no, product_id NULLS FIRST, product_name NULLS FIRST, category NULLS FIRST,
                       quantity NULLS FIRST, unit_price NULLS FIRST, discount_pct NULLS FIRST) AS items
  FROM lines GROUP BY order_id, drop_date
), headers AS (SELECT DISTINCT * EXCLUDE (items) FROM raw_orders)
SELECT h.order_id, h.customer_id, h.order_date, h.order_status, coalesce(b.items, []) AS items, h.subtotal, h.tax,
       h.shipping_cost, h.discount, h.shipping_address, h.payment_method, h.source, h.drop_date
FROM headers h LEFT JOIN baskets b ON h.order_id = b.order_id AND h.drop_date = b.drop_date"""


def nest_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nested orders rebuilt from distinct flat headers and distinct flat lines."""
    raw = load(spark, tables_dir, "raw_orders")
    headers = raw.drop("items").dropDuplicates()
    lines = baskets.flatten_order_items(raw).dropDuplicates()
    return baskets.nest_orders(headers, lines)


PRICE_BASKETS_SQL = """
WITH lines AS (
  SELECT order_id, drop_date, rid, item,
         CAST(item.unit_price AS DECIMAL(20,8)) * CAST(item.quantity AS DECIMAL(10,0))
           * (1 - CAST(coalesce(item.discount_pct, 0.0) AS DECIMAL(11,8))) AS amount
  FROM (SELECT order_id, drop_date, rid, unnest(items) AS item
        FROM (SELECT *, row_number() OVER () AS rid FROM raw_orders WHERE len(items) > 0))
), sub AS (
  SELECT rid, any_value(order_id) AS order_id, any_value(drop_date) AS drop_date,
         CASE WHEN count(*) = count(amount) THEN sum(amount) END AS s
  FROM lines GROUP BY rid
)
SELECT order_id, drop_date,
       CAST(round(s, 2) AS DECIMAL(18,2)) AS calc_subtotal,
       CAST(round(s * 0.08, 2) AS DECIMAL(18,2)) AS calc_tax,
       CAST(CASE WHEN s > 50 THEN 0 ELSE 9.99 END AS DECIMAL(18,2)) AS calc_shipping,
       CAST(round(s * 0.05, 2) AS DECIMAL(18,2)) AS calc_discount
FROM sub"""


def price_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subtotal, 8% tax, shipping and a 5% order discount priced from each basket."""
    return baskets.price_baskets(load(spark, tables_dir, "raw_orders"))


CHECK_BASKET_TOTALS_SQL = """
WITH lines AS (
  SELECT rid, order_id, drop_date, subtotal,
         CAST(item.unit_price AS DECIMAL(20,8)) * CAST(item.quantity AS DECIMAL(10,0))
           * (1 - CAST(coalesce(item.discount_pct, 0.0) AS DECIMAL(11,8))) AS amount
  FROM (SELECT order_id, drop_date, subtotal, rid, unnest(items) AS item
        FROM (SELECT *, row_number() OVER () AS rid FROM raw_orders WHERE len(items) > 0))
), priced AS (
  SELECT any_value(order_id) AS order_id, any_value(drop_date) AS drop_date,
         any_value(subtotal) AS stated_subtotal,
         CASE WHEN count(*) = count(amount) THEN round(sum(amount), 2) END AS calc
  FROM lines GROUP BY rid
)
SELECT order_id, drop_date, stated_subtotal, CAST(calc AS DOUBLE) AS calc_subtotal,
       stated_subtotal - CAST(calc AS DOUBLE) AS difference
FROM priced
WHERE stated_subtotal IS NOT NULL AND calc IS NOT NULL
  AND abs(CAST(stated_subtotal AS DECIMAL(20,8)) - calc) > 0.01"""


def check_basket_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose stated subtotal is more than a cent off the priced basket."""
    return baskets.check_basket_totals(load(spark, tables_dir, "raw_orders"))


JOIN_ITEM_PRODUCTS_SQL = """
SELECT l.order_id, l.drop_date, l.line_no, l.product_id,
       p.product_name AS catalog_name, p.category AS catalog_category, p.brand, p.price AS catalog_price
FROM (""" + FLATTEN_ORDER_ITEMS_SQL + """) l LEFT JOIN products p ON l.product_id = p.product_id"""


def join_item_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order line with its product's catalog name, category, brand and price."""
    lines = baskets.flatten_order_items(load(spark, tables_dir, "raw_orders"))
    return baskets.join_item_products(lines, load(spark, tables_dir, "products"))


TOP_CATEGORIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY line_count DESC, category) AS INTEGER) AS rank, category, line_count
FROM (SELECT item.category AS category, count(*) AS line_count
      FROM (SELECT unnest(items) AS item FROM raw_orders WHERE len(items) > 0)
      WHERE item.category IS NOT NULL GROUP BY 1)
ORDER BY line_count DESC, category LIMIT 5"""


def top_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five categories on the most order lines."""
    return reports.top_categories(load(spark, tables_dir, "raw_orders"), 5)


DATASET_SUMMARY_SQL = """
SELECT (SELECT count(*) FROM shoppers) AS n_shoppers,
       (SELECT count(*) FROM products) AS n_products,
       (SELECT count(*) FROM raw_orders) AS n_orders,
       (SELECT count(*) FROM clickstream) AS n_events,
       (SELECT sum(subtotal) FROM raw_orders) AS subtotal_sum,
       (SELECT avg(subtotal) FROM raw_orders) AS subtotal_mean"""


def dataset_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of shoppers, products, orders and events; sum and mean of subtotals."""
    return reports.dataset_summary(
        load(spark, tables_dir, "shoppers"),
        load(spark, tables_dir, "products"),
        load(spark, tables_dir, "raw_orders"),
        load(spark, tables_dir, "clickstream"),
    )


SALES_METRICS_SQL = SCORED_ORDERS_CTE + """
SELECT CASE grouping(year, month) WHEN 0 THEN 'month' WHEN 1 THEN 'year' ELSE 'all' END AS level,
       year, month, count(*) AS orders, count(DISTINCT customer_id) AS buyers,
       sum(order_total) AS revenue, sum(order_total) / count(*) AS avg_order_value
FROM accepted GROUP BY ROLLUP (year, month)"""


def sales_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, buyers, revenue and mean order value by month, by year and overall."""
    table = reports.sales_metrics(accepted_orders(spark, tables_dir))
    out = work_dir(spark, "sales-metrics")
    table.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


ORDERS_SAMPLE_SQL = (
    "SELECT " + ", ".join(RAW_ORDER_COLUMNS) + " FROM raw_orders "
    "ORDER BY order_id NULLS LAST, drop_date NULLS LAST, order_status NULLS LAST LIMIT 100"
)


def orders_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 100 orders by order id, written as a JSON lines sample and read back."""
    sample = reports.orders_sample(load(spark, tables_dir, "raw_orders"), 100)
    out = work_dir(spark, "orders-sample")
    write_jsonl(sample.coalesce(1), out)
    return read_jsonl(spark, out, RAW_ORDER)


APPROX_BUYERS_BY_MONTH_SQL = SCORED_ORDERS_CTE + """
SELECT year, month, CAST(count(DISTINCT customer_id) AS DOUBLE) AS buyers_approx
FROM accepted GROUP BY year, month"""


def approx_buyers_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based distinct buyers per month of accepted orders."""
    return reports.approx_buyers_by_month(accepted_orders(spark, tables_dir))


CATEGORY_SALES_BY_MONTH_SQL = SCORED_ORDERS_CTE + """
SELECT year, month, item.category AS category, count(*) AS order_lines,
       CAST(sum(item.quantity) AS BIGINT) AS units,
       sum(item.unit_price * item.quantity * (1 - coalesce(item.discount_pct, 0.0))) AS line_revenue
FROM (SELECT year, month, unnest(items) AS item FROM accepted WHERE len(items) > 0)
GROUP BY 1, 2, 3"""


def category_sales_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines, units and line revenue per month and category of accepted orders."""
    return reports.category_sales_by_month(accepted_orders(spark, tables_dir))


_LINE_FIELDS = ["product_id", "product_name", "category", "quantity", "unit_price", "discount_pct"]

CONFORM_ORDERS_SQL = """
WITH filled AS (
  SELECT * REPLACE (
    coalesce(discount, 0.0) AS discount,
    list_transform(items, lambda x: CASE WHEN x IS NOT NULL THEN struct_pack(
      """ + ", ".join(f"{f} := x.{f}" for f in _LINE_FIELDS[:-1]) + """, discount_pct := coalesce(x.discount_pct, 0.0)) END) AS items)
  FROM raw_orders
)
SELECT * FROM filled
WHERE order_id IS NOT NULL AND order_date IS NOT NULL AND subtotal IS NOT NULL AND tax IS NOT NULL
  AND shipping_cost IS NOT NULL AND source IS NOT NULL AND items IS NOT NULL
  AND len(list_filter(items, lambda x: x IS NULL OR """ + " OR ".join(f"x.{f} IS NULL" for f in _LINE_FIELDS) + """)) = 0
  AND """ + " AND ".join(f"shipping_address.{f} IS NOT NULL" for f in ["street", "city", "state", "postal_code", "country"]) + """
  AND order_status IN ('pending', 'processing', 'shipped', 'delivered', 'cancelled', 'returned')
  AND payment_method IN ('credit_card', 'debit_card', 'paypal', 'bank_transfer', 'crypto')"""


def conform_orders(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Raw orders with the contract's defaults, without those that still break it.

    Writes both below ``out``: ``conforming``, and ``quarantine`` with the
    names of the broken fields.
    """
    out = out or work_dir(spark, "conform-orders")
    conforming, broken = contract.conform_orders(load(spark, tables_dir, "raw_orders"))
    conforming.write.parquet(f"{out}/conforming")
    broken.write.parquet(f"{out}/quarantine")
    return spark.read.schema(RAW_ORDER).parquet(f"{out}/conforming")
