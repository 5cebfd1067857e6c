"""Sinks: Parquet/ORC/JSON/CSV files and session-catalog tables.

Plain Parquet has no atomic table replace, so none of these writers ever
overwrites a path that the same plan reads from; jobs that rewrite a table
write to a new location.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from lakecart.sources.readers import CSV_OPTIONS


def rebalanced(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Group rows by output partition before a partitioned write.

    Without this every task writes its own file into every partition it
    touches (tasks x partitions small files).  The rebalance hint shuffles
    rows by the partition columns and lets adaptive execution split a
    partition that is too large (a busy day) and merge small ones, so each
    partition gets a few files of the advisory size.
    """
    if not partition_cols:
        return df
    return df.hint("rebalance", *partition_cols)


def write_jsonl(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write rows as JSON lines; NULL fields are omitted from each object."""
    df.write.mode(mode).option("ignoreNullFields", "true").json(path)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a flat table as CSV with a header; any text survives the round trip."""
    writer = df.write.mode(mode)
    for key, value in CSV_OPTIONS.items():
        writer = writer.option(key, value)
    writer.option("emptyValue", '""').csv(path)


def write_columnar(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite") -> None:
    """Write a flat table as Parquet or ORC."""
    if fmt not in ("parquet", "orc"):
        raise ValueError(f"unsupported columnar format: {fmt}")
    df.write.mode(mode).format(fmt).save(path)


def replace_partitioned(
    df: DataFrame,
    path: str,
    partition_cols: Sequence[str] = ("year", "month"),
) -> int:
    """Create or fully replace a table partitioned by ``partition_cols``; return rows written.

    Rows with NULL partition values land in Spark's default partition and
    read back as NULL.  The count comes from an observation on the write
    itself, so the data is not scanned a second time.
    """
    written = Observation("rows_written")
    observed = rebalanced(df.observe(written, F.count(F.lit(1)).alias("rows")), partition_cols)
    (
        observed.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*partition_cols)
        .parquet(path)
    )
    return int(written.get["rows"])


def replace_table(df: DataFrame, name: str, path: str | None = None, fmt: str = "parquet") -> None:
    """Create or fully replace an unpartitioned catalog table."""
    writer = df.write.mode("overwrite").format(fmt)
    if path is not None:
        writer = writer.option("path", path)
    writer.saveAsTable(name)


def append_rejects(rejects: DataFrame, root: str, date_col: str = "drop_date") -> None:
    """Append rejected rows below one folder per run date.

    Only dates that have rejects get a folder, so a run without rejects
    writes nothing.  Appending the same run twice doubles its rows: callers
    that rerun a date use :func:`overwrite_partitions` instead.
    """
    rebalanced(rejects, [date_col]).write.mode("append").partitionBy(date_col).parquet(root)


def append_batch(df: DataFrame, path: str, partition_cols: Sequence[str] = ()) -> None:
    """Append a cleaned batch; rows already present are never touched."""
    writer = rebalanced(df, partition_cols).write.mode("append")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.parquet(path)


def append_by_date(df: DataFrame, path: str, staging: str, date_col: str) -> None:
    """Append the rows of each date as a batch of its own, earliest date first.

    Rows are laid out by date below ``staging`` once, so every batch reads
    only its own folder.
    """
    replace_partitioned(df, staging, [date_col])
    staged = df.sparkSession.read.schema(df.schema).parquet(staging)
    # One row per date.
    for row in staged.select(date_col).distinct().sort(date_col).collect():
        batch = staged.filter(F.col(date_col).eqNullSafe(F.lit(row[0]).cast("date")))
        # A batch holds one date, so no task writes to more than one folder.
        batch.write.mode("append").partitionBy(date_col).parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_cols: Sequence[str]) -> None:
    """Replace only the partitions present in ``df``; all other partitions stay untouched."""
    (
        rebalanced(df, partition_cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def write_bucketed(
    df: DataFrame,
    name: str,
    path: str,
    date_col: str,
    key: str,
    buckets: int,
) -> None:
    """Lay a table out by a date partition and a hash bucket of a high-cardinality key.

    Later joins and aggregations on ``key`` against a table bucketed the
    same way read co-located buckets and skip the shuffle.  Rows are dealt out
    by day and bucket first, so each gets one file, or a few if it is very large.
    """
    bucket = F.pmod(F.hash(key), F.lit(buckets))
    dealt = df.withColumn("__bucket", bucket).hint("rebalance", date_col, "__bucket").drop("__bucket")
    (
        dealt.write.mode("overwrite")
        .format("parquet")
        .option("path", path)
        .partitionBy(date_col)
        .bucketBy(buckets, key)
        .sortBy(key)
        .saveAsTable(name)
    )
