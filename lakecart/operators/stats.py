"""Exact order statistics per group, without gathering a group into one task.

Spark's exact ``percentile`` aggregate buffers every value of a group in
one task, which fails when one group holds a large share of the rows.  Here
values are range-partitioned on ``(group, value)`` instead, so a large
group spans many partitions.  Each partition counts its rows per group; a
running sum over those few counts gives every partition's starting rank,
and a row's rank is that start plus its position in the partition.

The ordered rows are stored before they are counted: computed twice, they
could be cut into other ranges, and ranks would no longer fit the counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakecart.session import Workspace


def ranked(df: DataFrame, group: str, value: str, partitions: int | None = None) -> DataFrame:
    """The non-NULL values per group as ``g``, ``v``, with the 0-based ``rank`` of each and the group's size ``n``.

    ``partitions`` (default: the session's shuffle partitions) sets how many
    ranges the values are cut into.
    """
    if partitions is None:
        partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    values = df.select(F.col(group).alias("g"), F.col(value).alias("v")).filter(F.col("v").isNotNull())
    ordered = (
        values.repartitionByRange(partitions, "g", "v")
        .sortWithinPartitions("g", "v")
        .withColumn("part", F.spark_partition_id())
        .withColumn("idx", F.monotonically_increasing_id())
    )
    ordered = Workspace(df.sparkSession, "ranks").store(ordered, "ordered")
    chunks = ordered.groupBy("part", "g").agg(
        F.count(F.lit(1)).alias("chunk_rows"),
        F.min("idx").alias("chunk_first_idx"),
    )
    before = Window.partitionBy("g").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("g")
    starts = chunks.select(
        "part",
        "g",
        "chunk_first_idx",
        F.coalesce(F.sum("chunk_rows").over(before), F.lit(0)).alias("chunk_start"),
        F.sum("chunk_rows").over(whole).alias("n"),
    )
    # ``starts`` has one row per (range partition, group); as each partition
    # holds a contiguous run of groups, that is at most partitions + groups
    # rows.  Adaptive execution broadcasts it when it is small.
    s = starts.alias("s")
    o = ordered.alias("o")
    return o.join(s, (F.col("o.part") == F.col("s.part")) & F.col("o.g").eqNullSafe(F.col("s.g"))).select(
        F.col("o.g").alias("g"),
        F.col("o.v").alias("v"),
        F.col("s.n").alias("n"),
        (F.col("s.chunk_start") + F.col("o.idx") - F.col("s.chunk_first_idx")).alias("rank"),
    )


def exact_percentiles(
    df: DataFrame,
    group: str,
    value: str,
    probs: Sequence[float],
    partitions: int | None = None,
) -> DataFrame:
    """Per group, the percentiles ``probs`` of ``value`` by linear interpolation.

    The percentile at ``p`` sits at position ``p * (n - 1)`` of the sorted
    non-NULL values (0-based), interpolating between its two neighbours.
    Returns ``group`` plus one column ``p<100*p>`` per probability.
    """
    rows = ranked(df, group, value, partitions)
    wanted = None
    for p in probs:
        pos = F.lit(p) * (F.col("n") - 1)
        hit = (F.col("rank") == F.floor(pos)) | (F.col("rank") == F.ceil(pos))
        wanted = hit if wanted is None else wanted | hit
    picked = rows.filter(wanted)
    outs = []
    for p in probs:
        pos = F.lit(p) * (F.col("n") - 1)
        lo = F.max(F.when(F.col("rank") == F.floor(pos), F.col("v")))
        hi = F.max(F.when(F.col("rank") == F.ceil(pos), F.col("v")))
        frac = F.max(pos - F.floor(pos))
        outs.append((lo + frac * (hi - lo)).alias(f"p{int(round(p * 100))}"))
    return picked.groupBy("g").agg(*outs).withColumnRenamed("g", group)
