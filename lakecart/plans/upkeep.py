"""Table upkeep over Parquet tables: backfills, replays, staged publishing,
compaction, schema migration and load history.

Plain Parquet has no atomic replace, so jobs that rewrite a table write to
a new location and never over a path the same plan reads.  Partition-level
replacement uses Spark's dynamic partition overwrite, and a partition that
must be emptied is cleared with a static ``INSERT OVERWRITE`` of no rows,
so Spark itself removes the old files through its commit protocol.
"""

from __future__ import annotations

import datetime as dt
import functools
import math
import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecart.operators.orders import ACCEPT_SCORE, orders_accepted, transform_orders
from lakecart.schemas import RAW_ORDER_COLUMNS, SCORED_ORDER_COLUMNS
from lakecart.sources.sinks import rebalanced


def clear_partitions(spark: SparkSession, table: str, column: str, values: Sequence[dt.date]) -> None:
    """Empty the given partitions of a partitioned catalog table."""
    if not values:
        return
    data_cols = [f for f in spark.table(table).schema.fields if f.name != column]
    empty = spark.createDataFrame([], "struct<" + ",".join(f"`{f.name}`:{f.dataType.simpleString()}" for f in data_cols) + ">")
    view = f"lakecart_empty_{uuid.uuid4().hex[:8]}"
    empty.createOrReplaceTempView(view)
    try:
        for value in values:
            spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (`{column}` = DATE'{value.isoformat()}') SELECT * FROM {view}")
    finally:
        spark.catalog.dropTempView(view)


def replace_date_range(
    spark: SparkSession,
    table: str,
    batch: DataFrame,
    column: str,
    start: dt.date,
    end: dt.date,
) -> None:
    """Make the ``[start, end]`` partitions of a catalog table hold exactly ``batch``.

    The batch's partitions are replaced by dynamic overwrite; dates in the
    range that still hold rows but got none in the batch are emptied.
    Dates outside the range are never touched.
    """
    in_range = F.col(column).between(F.lit(start), F.lit(end))
    cols = spark.table(table).columns
    rebalanced(batch.select(*cols), [column]).write.option("partitionOverwriteMode", "dynamic").insertInto(
        table, overwrite=True
    )
    present = spark.table(table).filter(in_range).select(column).distinct()
    fresh = batch.select(column).distinct()
    # Dates still holding rows that the batch did not produce: bounded by
    # the days in the range.
    stale = [r[column] for r in present.join(fresh, column, "left_anti").collect()]
    clear_partitions(spark, table, column, stale)


def backfill_orders(
    spark: SparkSession,
    raw: DataFrame,
    start: str | dt.date,
    end: str | dt.date,
    table: str,
    run_ts: str | dt.datetime | None = None,
) -> None:
    """Rescore the drops of ``[start, end]`` into a curated table partitioned by drop date.

    Only the range's drop dates are replaced; a date in the range that no
    longer yields accepted rows is emptied; other dates are untouched.  A
    repeated run writes the same rows again, so it changes nothing.
    """
    start_d = dt.date.fromisoformat(str(start))
    end_d = dt.date.fromisoformat(str(end))
    in_range = F.col("drop_date").between(F.lit(start_d), F.lit(end_d))
    batch = orders_accepted(transform_orders(raw.filter(in_range), run_ts))
    replace_date_range(spark, table, batch, "drop_date", start_d, end_d)


def tax_fix(rate: float = 0.08) -> Callable[[DataFrame], DataFrame]:
    """Fill a NULL tax from a known subtotal at ``rate``, rounded half up to cents."""

    def fix(df: DataFrame) -> DataFrame:
        computed = F.round(F.col("subtotal").cast("decimal(20,8)") * F.lit(str(rate)).cast("decimal(6,4)"), 2).cast("double")
        return df.withColumn(
            "tax", F.when(F.col("tax").isNull() & F.col("subtotal").isNotNull(), computed).otherwise(F.col("tax"))
        )

    return fix


def replay_rejects(
    curated: DataFrame,
    rejects: DataFrame,
    fix: Callable[[DataFrame], DataFrame],
    run_ts: str | dt.datetime | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Fix rejected orders, rescore them, and split ``(admitted, still_rejected)``.

    A fixed row is admitted when it now scores at least 0.5 and its order id
    is not already curated.  Rows that stay rejected keep their stored
    values; repeated rows stay repeated.
    """
    stored = rejects.select(*SCORED_ORDER_COLUMNS)
    original = F.struct(*[F.col(c) for c in SCORED_ORDER_COLUMNS]).alias("__stored")
    rescored = transform_orders(fix(stored.select(*RAW_ORDER_COLUMNS, original)), run_ts)
    curated_ids = curated.select(F.col("order_id").alias("__cid")).distinct()
    flagged = rescored.join(curated_ids, F.col("order_id") == F.col("__cid"), "left").withColumn(
        "__admit", (F.col("data_quality_score") >= ACCEPT_SCORE) & F.col("__cid").isNull()
    )
    admitted = flagged.filter(F.col("__admit")).select(*SCORED_ORDER_COLUMNS)
    remaining = flagged.filter(~F.col("__admit")).select("__stored.*")
    return admitted, remaining


def publish_report(staged: DataFrame, max_reject_share: float = 0.03, max_dupe_share: float = 0.01, max_bad_date_share: float = 0.02) -> DataFrame:
    """Per drop date: batch size, accepted rows, reject share, repeated ids, bad dates, verdict."""
    accepted = F.col("data_quality_score") >= ACCEPT_SCORE
    per_id = (
        staged.filter(accepted)
        .groupBy("drop_date", "order_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("drop_date")
        .agg(F.count_if(F.col("n") > 1).alias("duplicate_ids"))
    )
    per_drop = staged.groupBy("drop_date").agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(accepted).alias("rows_accepted"),
        F.count_if(accepted & F.col("order_timestamp").isNull()).alias("bad_dates"),
    )
    joined = per_drop.join(per_id, "drop_date", "left").select(
        "drop_date",
        "rows_in",
        "rows_accepted",
        ((F.col("rows_in") - F.col("rows_accepted")) / F.col("rows_in")).alias("rejected_share"),
        F.coalesce(F.col("duplicate_ids"), F.lit(0)).alias("duplicate_ids"),
        "bad_dates",
    )
    return joined.withColumn(
        "published",
        (F.col("rows_accepted") >= 1)
        & (F.col("rejected_share") <= max_reject_share)
        & (F.col("duplicate_ids") <= max_dupe_share * F.col("rows_accepted"))
        & (F.col("bad_dates") <= max_bad_date_share * F.col("rows_accepted")),
    )


def publish_if_clean(
    spark: SparkSession,
    raw: DataFrame,
    staging_path: str,
    curated_path: str,
    run_ts: str | dt.datetime | None = None,
) -> DataFrame:
    """Stage every drop, check each one, and publish only the drops that pass.

    Scored drops are written to staging first; the report is computed from
    staging; passing drops' accepted rows then replace their drop-date
    partitions of the curated table.  A failing drop never reaches it.
    """
    scored = transform_orders(raw, run_ts)
    scored.write.mode("overwrite").parquet(staging_path)
    staged = spark.read.parquet(staging_path)
    report = publish_report(staged)
    report_path = f"{staging_path.rstrip('/')}_report"
    report.write.mode("overwrite").parquet(report_path)
    passing = spark.read.parquet(report_path).filter("published").select("drop_date")
    publishable = staged.filter(F.col("data_quality_score") >= ACCEPT_SCORE).join(passing, "drop_date", "left_semi")
    (
        rebalanced(publishable.select(*SCORED_ORDER_COLUMNS), ["drop_date"])
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("drop_date")
        .parquet(curated_path)
    )
    return spark.read.parquet(report_path)


def compact_table(
    src: DataFrame,
    dst: str,
    partition_cols: Sequence[str] = (),
    rows_per_file: int = 1_000_000,
) -> None:
    """Rewrite ``src`` into few large files at a new location; rows unchanged.

    A partition of up to ``rows_per_file`` rows is one file; a larger one is
    written by several tasks.  Without partition columns the row count decides
    how many files to write.
    """
    writer_df: DataFrame
    if partition_cols:
        files = F.ceil(F.count(F.lit(1)) / rows_per_file)
        large = src.groupBy(*[F.col(c).alias(f"__{c}") for c in partition_cols]).agg(files.alias("__files")).filter("__files > 1")
        same = functools.reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in partition_cols])
        # Rows are numbered where they are read; a large partition deals them out by number.
        numbered = src.withColumn("__row", F.monotonically_increasing_id()).join(large, same, "left")
        share = F.coalesce(F.pmod("__row", "__files"), F.lit(0))
        writer_df = numbered.withColumn("__share", share).repartition(*partition_cols, "__share").select(*src.columns)
    else:
        rows = src.count()
        writer_df = src.repartition(max(1, math.ceil(rows / rows_per_file)))
    writer = writer_df.write.mode("errorifexists").option("maxRecordsPerFile", rows_per_file)
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.parquet(dst)


def migrate_schema(
    batches: Sequence[DataFrame],
    rename: Mapping[str, str] | None = None,
    add: Mapping[str, object] | None = None,
    drop: Sequence[str] = (),
    order: Sequence[str] | None = None,
) -> DataFrame:
    """Bring batches of older schemas to the current one and stack them.

    Renames apply where the old name exists; dropped columns go; added
    columns take their default, also in old rows; a column an old batch
    never had reads as NULL.
    """
    rename = dict(rename or {})
    add = dict(add or {})
    migrated = []
    for batch in batches:
        present = {old: new for old, new in rename.items() if old in batch.columns}
        b = batch.withColumnsRenamed(present) if present else batch
        b = b.drop(*[c for c in drop if c in b.columns])
        migrated.append(b)
    out = migrated[0]
    for b in migrated[1:]:
        out = out.unionByName(b, allowMissingColumns=True)
    for name, default in add.items():
        fill: Column = F.lit(default)
        out = out.withColumn(name, F.coalesce(F.col(name), fill) if name in out.columns else fill)
    if order is not None:
        out = out.select(*order)
    return out


def read_as_of_load(history: DataFrame, load_id: int, column: str = "load_id") -> DataFrame:
    """The full load current at ``load_id``: the greatest load id not above it.

    The chosen id is a filter on the partition column, so only that load's
    files are read; an id below every load gives no rows.
    """
    chosen = history.filter(F.col(column) <= load_id).agg(F.max(column).alias("__chosen"))
    value = chosen.first()["__chosen"]
    if value is None:
        return history.limit(0)
    return history.filter(F.col(column) == F.lit(value))
