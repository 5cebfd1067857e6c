"""Visit jobs: sessions of web and app, their conversion, and orders credited to channels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakecart.jobs.common import iso8601_sql, load
from lakecart.jobs.orders import SCORED_ORDERS_CTE, accepted_orders
from lakecart.operators import attribution, sessions
from lakecart.session import work_dir

_WEB_EVENTS = "SELECT *, " + iso8601_sql("timestamp") + " AS event_time FROM (SELECT DISTINCT * FROM clickstream)"

# Events numbered by session: a pause of more than 30 minutes starts the next one.
SESSION_EVENTS_CTE = """
WITH events AS (
  SELECT 'web' AS source, session_id AS visitor_id, event_time AS time, customer_id, event_type
  FROM (""" + _WEB_EVENTS + """) WHERE event_time IS NOT NULL
  UNION ALL
  SELECT 'app', install_id, CAST(ts AS TIMESTAMP), customer_id, event_type FROM (SELECT DISTINCT * FROM app_clicks)
  WHERE ts IS NOT NULL
), marked AS (
  SELECT *, CASE WHEN time - lag(time) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS cut
  FROM events WINDOW w AS (PARTITION BY source, visitor_id ORDER BY time)
), numbered AS (
  SELECT *, sum(cut) OVER (PARTITION BY source, visitor_id ORDER BY time) AS session FROM marked
)"""

SESSIONIZE_CLICKS_SQL = SESSION_EVENTS_CTE + """
SELECT source, visitor_id, min(time) AS session_start, max(time) AS session_end,
       CAST(floor((epoch_us(max(time)) - epoch_us(min(time))) / 1000000) AS BIGINT) AS duration_sec, count(*) AS events,
       last(customer_id ORDER BY time, customer_id) FILTER (WHERE customer_id IS NOT NULL) AS customer_id
FROM numbered GROUP BY source, visitor_id, session"""

CONVERSION_FUNNEL_SQL = SESSION_EVENTS_CTE + """,
s AS (SELECT source, visitor_id, session, min(time) AS start, min(time) FILTER (WHERE event_type = 'product_view') AS v
      FROM numbered GROUP BY ALL),
c AS (SELECT s.*, (SELECT min(time) FROM numbered n WHERE n.source = s.source AND n.visitor_id = s.visitor_id
        AND n.session = s.session AND n.event_type = 'add_to_cart' AND n.time >= s.v) AS c FROM s),
k AS (SELECT c.*, (SELECT min(time) FROM numbered n WHERE n.source = c.source AND n.visitor_id = c.visitor_id
        AND n.session = c.session AND n.event_type = 'checkout' AND n.time >= c.c) AS k FROM c),
p AS (SELECT k.*, (SELECT min(time) FROM numbered n WHERE n.source = k.source AND n.visitor_id = k.visitor_id
        AND n.session = k.session AND n.event_type = 'purchase' AND n.time >= k.k) AS p FROM k)
SELECT source, CAST(start AS DATE) AS session_date, count(*) AS sessions, count(v) AS viewed, count(c) AS carted,
       count(k) AS checked_out, count(p) AS purchased, count(p) / count(*) AS conversion_rate
FROM p GROUP BY 1, 2"""

CHANNEL_ATTRIBUTION_SQL = SCORED_ORDERS_CTE + """,
latest AS (
  SELECT * FROM (SELECT DISTINCT * FROM accepted) QUALIFY rank() OVER (PARTITION BY order_id ORDER BY drop_date DESC) = 1
), clicks AS (
  SELECT customer_id, event_time, min(referrer) AS referrer FROM (""" + _WEB_EVENTS + """)
  WHERE customer_id IS NOT NULL AND referrer IS NOT NULL AND event_time IS NOT NULL GROUP BY 1, 2
)
SELECT o.order_id, o.drop_date, o.customer_id, o.order_timestamp, o.order_total, c.referrer AS channel, c.event_time AS click_time
FROM latest o ASOF LEFT JOIN clicks c ON o.customer_id = c.customer_id AND o.order_timestamp >= c.event_time"""


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.visit_events(load(spark, tables_dir, "clickstream"), load(spark, tables_dir, "app_clicks"))


def sessionize_clicks(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Sessions of web and app visitors by pauses between events; writes the sessions table to ``out``."""
    out = out or work_dir(spark, "sessions")
    sessions.sessions(_events(spark, tables_dir)).write.parquet(f"{out}/sessions")
    return spark.read.parquet(f"{out}/sessions").select(
        "source", "visitor_id", "session_start", "session_end", "duration_sec", "events", "customer_id"
    )


def conversion_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source and day how many sessions got to each step of a purchase."""
    return sessions.daily_funnel(_events(spark, tables_dir))


def channel_attribution(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Each order with the channel of the buyer's last visit before it.

    Writes ``orders`` and the ``report`` of orders and revenue per channel below ``out``.
    """
    out = out or work_dir(spark, "attribution")
    orders = attribution.latest_deliveries(accepted_orders(spark, tables_dir))
    attribution.attribute_channels(orders, load(spark, tables_dir, "clickstream")).write.parquet(f"{out}/orders")
    attributed = spark.read.parquet(f"{out}/orders")
    attribution.channel_report(attributed).write.parquet(f"{out}/report")
    return attributed
