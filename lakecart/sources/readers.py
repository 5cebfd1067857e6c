"""Readers: declared-schema scans of drops, catalog tables and text formats."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from lakecart.schemas import RAW_ORDER


def read_parquet(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Scan Parquet; with a schema, extra file columns are dropped and missing ones read as NULL."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_raw_orders(spark: SparkSession, path: str) -> DataFrame:
    """Read a raw order drop with the declared nested order schema, not the file's own."""
    return read_parquet(spark, path, RAW_ORDER)


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table by name."""
    return spark.table(name)


def dated_folder(root: str, run_date: str | dt.date, column: str = "drop_date") -> str:
    """The folder of one run date below a landing area laid out as ``column=YYYY-MM-DD``."""
    if isinstance(run_date, dt.date):
        run_date = run_date.isoformat()
    return f"{root.rstrip('/')}/{column}={run_date}"


def scan_dated_drop(
    spark: SparkSession,
    root: str,
    run_date: str | dt.date,
    schema: StructType = RAW_ORDER,
    column: str = "drop_date",
) -> DataFrame:
    """Read only one run date's drop from a landing area partitioned by date.

    Only that date's folder is listed, however many others there are; a date
    without a folder reads as no rows.
    """
    try:
        drop = spark.read.schema(schema).option("basePath", root).parquet(dated_folder(root, run_date, column))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    return drop.filter(F.col(column) == F.lit(str(run_date)).cast("date"))


def read_jsonl(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read JSON lines with a declared schema (no inference pass over the data)."""
    return spark.read.schema(schema).option("mode", "PERMISSIVE").json(path)


# Options that let any text survive a CSV round trip: quoted fields may hold
# separators, quotes and line breaks; padding is kept.  NULL is written as
# an unquoted empty field and empty text as a quoted one (""), and each
# reads back as itself.
CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


# A quoted empty field reads as this marker and is turned back into empty
# text; Spark would otherwise read it as NULL, like an unquoted empty field.
_EMPTY_MARK = "\u0000"


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV with a header and a declared schema; NULL and empty text stay apart."""
    reader = spark.read.schema(schema).option("emptyValue", _EMPTY_MARK)
    for key, value in CSV_OPTIONS.items():
        reader = reader.option(key, value)
    df = reader.csv(path)
    return df.select(
        *[
            F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, StringType)
            else F.col(f.name)
            for f in schema.fields
        ]
    )
