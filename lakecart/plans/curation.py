"""Order curation pipeline: raw drop -> curated table, rejects and a run report.

One scoring projection feeds two writes.  The run counts (rows processed,
accepted, rejected and per size band) are taken by an ``Observation`` on the
accepted write itself, so no extra pass over the data is needed for them.
Rejects are written with dynamic partition overwrite on their drop date, so
rerunning a drop replaces its rejects instead of doubling them.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lakecart.operators.orders import (
    ACCEPT_SCORE,
    ORDER_SIZE_BANDS,
    ORDER_SIZE_TOP,
    orders_accepted,
    orders_rejected,
    transform_orders,
)
from lakecart.schemas import SCORED_ORDER, SCORED_ORDER_COLUMNS
from lakecart.sources.sinks import overwrite_partitions, rebalanced

ORDER_BANDS = [label for _, label in ORDER_SIZE_BANDS] + [ORDER_SIZE_TOP]


@dataclass
class CurationRun:
    """What one curation run wrote and counted."""

    curated_path: str
    rejects_path: str
    rows_processed: int
    rows_accepted: int
    rows_rejected: int
    orders_by_category: dict[str, int]


def curate_orders(
    raw: DataFrame,
    curated_path: str,
    rejects_path: str,
    run_ts: str | dt.datetime | None = None,
    partition_cols: tuple[str, ...] = ("year", "month"),
) -> CurationRun:
    """Score a raw drop, publish accepted rows and set rejects aside under their drop date.

    The curated table is replaced in full, partitioned by ``partition_cols``;
    each drop date's rejects replace that date's previous rejects.
    """
    scored = transform_orders(raw, run_ts)
    counts = Observation("curation_run")
    accepted = F.col("data_quality_score") >= ACCEPT_SCORE
    observed = scored.observe(
        counts,
        F.count(F.lit(1)).alias("rows_processed"),
        F.count_if(accepted).alias("rows_accepted"),
        F.count_if(~accepted).alias("rows_rejected"),
        *[F.count_if(F.col("order_category") == b).alias(f"band_{b}") for b in ORDER_BANDS],
    )
    (
        rebalanced(orders_accepted(observed), partition_cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*partition_cols)
        .parquet(curated_path)
    )
    overwrite_partitions(orders_rejected(scored), rejects_path, ["drop_date"])
    got = counts.get
    return CurationRun(
        curated_path=curated_path,
        rejects_path=rejects_path,
        rows_processed=int(got["rows_processed"]),
        rows_accepted=int(got["rows_accepted"]),
        rows_rejected=int(got["rows_rejected"]),
        orders_by_category={b: int(got[f"band_{b}"]) for b in ORDER_BANDS if int(got[f"band_{b}"]) > 0},
    )


def read_curated(spark: SparkSession, path: str) -> DataFrame:
    """Read a curated or rejects table back in contract column order."""
    return spark.read.schema(SCORED_ORDER).parquet(path).select(*SCORED_ORDER_COLUMNS)


def run_report(spark: SparkSession, run: CurationRun) -> tuple[DataFrame, DataFrame]:
    """The run summary and the per-band counts as small DataFrames."""
    summary = spark.createDataFrame(
        [(run.rows_processed, run.rows_accepted, run.rows_rejected)],
        "rows_processed bigint, rows_accepted bigint, rows_rejected bigint",
    )
    bands = spark.createDataFrame(
        sorted(run.orders_by_category.items()), "order_category string, order_count bigint"
    )
    return summary, bands
