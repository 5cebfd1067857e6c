"""Storage jobs: merges, file-format round trips and table sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecart.jobs.common import load
from lakecart.jobs.orders import SCORED_ORDERS_CTE, accepted_orders, scored_orders
from lakecart.operators.orders import orders_rejected
from lakecart.plans.curation import read_curated
from lakecart.plans.order_table import merge_drops, write_statuses
from lakecart.functions.timeparse import utc_date
from lakecart.schemas import CUSTOMER, CUSTOMER_COLUMNS, PRODUCT, RAW_ORDER, RAW_ORDER_COLUMNS
from lakecart.session import work_dir
from lakecart.sources import readers, sinks
from lakecart.sources.history import TableHistory


def _curated(spark: SparkSession, out: str | None) -> TableHistory:
    return TableHistory(spark, f"{out or work_dir(spark, 'order-table')}/curated_orders")


UPSERT_ORDERS_SQL = SCORED_ORDERS_CTE + """
SELECT DISTINCT ON (order_id) * FROM accepted
ORDER BY order_id, drop_date DESC, customer_id DESC NULLS LAST, order_date DESC NULLS LAST,
         order_status DESC NULLS LAST, items DESC NULLS LAST, subtotal DESC NULLS LAST, tax DESC NULLS LAST,
         shipping_cost DESC NULLS LAST, discount DESC NULLS LAST, shipping_address DESC NULLS LAST,
         payment_method DESC NULLS LAST, source DESC NULLS LAST"""


def upsert_orders(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Merge accepted orders into ``curated_orders`` below ``out``, the latest delivered version of each kept."""
    return merge_drops(_curated(spark, out), accepted_orders(spark, tables_dir))


ORDERS_WITH_LATEST_STATUS_SQL = SCORED_ORDERS_CTE + """, merged AS (
  SELECT order_id, max({'d': drop_date, 'cn': customer_id IS NOT NULL, 'c': coalesce(customer_id, ''),
                       'dn': order_date IS NOT NULL, 'o': coalesce(order_date, ''), 's': order_status}).s AS order_status
  FROM accepted GROUP BY order_id
), upd AS (
  SELECT DISTINCT update_id, order_id, order_status, ts FROM order_updates WHERE order_status IS NOT NULL
), latest AS (
  SELECT order_id, arg_max(order_status, (ts, update_id)) AS st, max(ts) AS sts,
         count(DISTINCT update_id) AS n FROM upd GROUP BY order_id
)
SELECT m.order_id, m.order_status, coalesce(l.st, m.order_status) AS current_status,
       l.sts AS status_ts, coalesce(l.n, 0) AS updates
FROM merged m LEFT JOIN latest l ON m.order_id = l.order_id"""


def orders_with_latest_status(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Merge accepted orders as :func:`upsert_orders` does, and write their current statuses to the same table."""
    table = _curated(spark, out)
    merge_drops(table, accepted_orders(spark, tables_dir))
    orders = write_statuses(table, load(spark, tables_dir, "order_updates"))
    return orders.select("order_id", "order_status", "current_status", "status_ts", "updates")


IO_JSONL_SQL = "SELECT " + ", ".join(RAW_ORDER_COLUMNS) + " FROM raw_orders"


def io_jsonl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw orders written as JSON lines and read back with the declared schema."""
    out = work_dir(spark, "orders-jsonl")
    sinks.write_jsonl(load(spark, tables_dir, "raw_orders"), out)
    return readers.read_jsonl(spark, out, RAW_ORDER)


IO_CSV_SQL = "SELECT * FROM shoppers"


def io_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shoppers written as CSV with a header and read back with the declared schema."""
    out = work_dir(spark, "shoppers-csv")
    sinks.write_csv(load(spark, tables_dir, "shoppers"), out)
    return readers.read_csv(spark, out, CUSTOMER)


SINK_COLUMNAR_SQL = """
SELECT *, 'orc' AS format FROM products UNION ALL SELECT *, 'parquet' AS format FROM products"""


def sink_columnar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products written as ORC and as Parquet, each read back and tagged with its format."""
    products = load(spark, tables_dir, "products")
    out = work_dir(spark, "products-columnar")
    sinks.write_columnar(products, f"{out}/orc", "orc")
    sinks.write_columnar(products, f"{out}/parquet", "parquet")
    orc = spark.read.schema(PRODUCT).orc(f"{out}/orc").withColumn("format", F.lit("orc"))
    parquet = spark.read.schema(PRODUCT).parquet(f"{out}/parquet").withColumn("format", F.lit("parquet"))
    return orc.unionByName(parquet)


SINK_REPLACE_PARTITIONED_SQL = SCORED_ORDERS_CTE + "SELECT * FROM accepted"


def sink_replace_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted orders as a year/month partitioned table, replaced twice; read back."""
    out = work_dir(spark, "curated-partitioned")
    accepted = accepted_orders(spark, tables_dir)
    first = sinks.replace_partitioned(accepted, out, ("year", "month"))
    second = sinks.replace_partitioned(accepted, out, ("year", "month"))
    if first != second:
        raise RuntimeError("replacing the table twice wrote different row counts")
    return read_curated(spark, out)


SINK_REPLACE_TABLE_SQL = "SELECT * FROM shoppers"


def sink_replace_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A catalog table replaced in full by the shoppers rows; no old row survives."""
    shoppers = load(spark, tables_dir, "shoppers")
    out = work_dir(spark, "replace-table")
    name = "lakecart_replace_" + out.rsplit("-", 1)[-1]
    sinks.replace_table(shoppers.limit(3).withColumn("email", F.lit("stale")), name, out)
    sinks.replace_table(shoppers, name, out)
    return spark.table(name).select(*CUSTOMER_COLUMNS)


SINK_REJECTS_SQL = SCORED_ORDERS_CTE + "SELECT * FROM rejected"


def sink_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected orders appended below one folder per drop date; read back."""
    out = work_dir(spark, "rejects")
    sinks.append_rejects(orders_rejected(scored_orders(spark, tables_dir)), out, "drop_date")
    return read_curated(spark, out)


SINK_APPEND_SQL = SCORED_ORDERS_CTE + "SELECT * FROM accepted"


def sink_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted orders appended one drop at a time, in the order of their dates; read back."""
    out = work_dir(spark, "append")
    sinks.append_by_date(accepted_orders(spark, tables_dir), f"{out}/orders", f"{out}/drops", "drop_date")
    return read_curated(spark, f"{out}/orders")


SINK_BUCKETED_SQL = "SELECT *, CAST(received_at AS DATE) AS event_date FROM clickstream"


def sink_bucketed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click events as a table partitioned by event day and bucketed on customer id."""
    clicks = load(spark, tables_dir, "clickstream")
    laid_out = clicks.withColumn("event_date", utc_date("received_at"))
    out = work_dir(spark, "clicks-bucketed")
    name = "lakecart_clicks_" + out.rsplit("-", 1)[-1]
    sinks.write_bucketed(laid_out, name, out, "event_date", "customer_id", 64)
    return spark.table(name).select(*laid_out.columns)
