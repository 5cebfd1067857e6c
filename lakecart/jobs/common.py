"""Shared inputs and fixed parameters of the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakecart.schemas import (
    CLICK_EVENT,
    CUSTOMER,
    INVENTORY_CHANGE,
    ORDER_UPDATE,
    PRODUCT,
    RAW_ORDER,
)
from lakecart.session import configure

# Reporting instant of the jobs: midnight UTC on this date.
AS_OF = "2026-07-01"
# Run stamp written to processed_at by the jobs.
RUN_TS = "2026-07-01T00:00:00Z"

_DECLARED = {
    "raw_orders": RAW_ORDER,
    "shoppers": CUSTOMER,
    "products": PRODUCT,
    "clickstream": CLICK_EVENT,
    "order_updates": ORDER_UPDATE,
    "inventory_changes": INVENTORY_CHANGE,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table; tables with a record contract are read with it."""
    configure(spark)
    schema = _DECLARED.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


_ISO = r"'^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?))?(Z|[+-]\d{2}:\d{2})?$'"


def iso8601_sql(col: str) -> str:
    """DuckDB expression reading ISO-8601 text as a UTC ``TIMESTAMP`` (NULL otherwise).

    Used by the reference SQL of the jobs; the offset is applied by hand so
    the result does not depend on the SQL session's time zone.
    """
    d = f"regexp_extract({col}, {_ISO}, 1)"
    t = f"regexp_extract({col}, {_ISO}, 2)"
    o = f"regexp_extract({col}, {_ISO}, 3)"
    local = (
        f"try_cast({d} || ' ' || CASE WHEN {t} = '' THEN '00:00:00' "
        f"WHEN length({t}) = 5 THEN {t} || ':00' ELSE {t} END AS TIMESTAMP)"
    )
    minutes = (
        f"CASE WHEN {o} IN ('', 'Z') THEN 0 ELSE (CASE WHEN {o}[1] = '-' THEN -1 ELSE 1 END) "
        f"* (CAST({o}[2:3] AS INTEGER) * 60 + CAST({o}[5:6] AS INTEGER)) END"
    )
    return f"(CASE WHEN regexp_full_match({col}, {_ISO}) THEN {local} - to_minutes({minutes}) END)"
