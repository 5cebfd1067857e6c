"""Exact de-duplication by content hash, with the bytes compared inside each hash group.

Rows are grouped by a 128-bit hash of their normalised text, so mostly narrow
rows (hash, length, id) are shuffled.  Whole texts are compared only for
hashes that occur more than once; equal texts are combined inside each task
before that shuffle, so a text with a million copies costs one row per task.

Defined results: NULL text counts as empty; rows with a NULL id are kept
behind rows with an id; rows repeating an id and a text count as copies of
each other, and exactly one of them is kept; an empty table gives an empty
table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakecart.session import Workspace

# Space, tab, line feed, vertical tab, form feed and carriage return.
ASCII_SPACE = " \t\n\x0b\x0c\r"


def without_space(text: Column) -> Column:
    """The text without any ASCII white space; NULL counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), ASCII_SPACE, "")


def content_hash(text: Column) -> Column:
    """128-bit hash of a text's UTF-8 bytes."""
    return F.unhex(F.md5(text.cast("binary")))


def exact_copies(
    docs: DataFrame,
    work: Workspace,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    row_col: str | None = None,
    normalise: Callable[[Column], Column] = without_space,
    hash_of: Callable[[Column], Column] = content_hash,
) -> DataFrame:
    """One row per input row, naming the row of its group that stays.

    Of rows with equal normalised text the one with the most code points in
    its original text stays, then the smallest id.  Returns ``id_col``,
    ``row_col`` (a column that numbers the rows, if one is given), ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` (hex digest of
    the normalised text).  ``docs`` must give the same rows when it is read
    twice, as any table or file does.
    """
    rows = docs.select(
        F.col(id_col).alias("id"),
        F.length(F.coalesce(F.col(text_col), F.lit(""))).alias("chars"),
        normalise(F.col(text_col)).alias("norm"),
        (F.monotonically_increasing_id() if row_col is None else F.col(row_col)).alias("row"),
    )
    prints = work.store(
        rows.select(
            "id",
            "chars",
            hash_of(F.col("norm")).alias("hash"),
            F.unhex(F.sha2(F.col("norm").cast("binary"), 256)).alias("digest"),
            "row",
        ),
        "fingerprints",
    )

    # Different texts behind one hash: count distinct texts of repeated hashes.
    # Stored first, so that Spark knows its size when it picks the join.
    repeated = work.store(prints.groupBy("hash").count().where("count > 1").select("hash"), "repeated")
    texts = rows.select(hash_of(F.col("norm")).alias("hash"), "norm").join(repeated, "hash", "left_semi")
    clashing = (
        texts.groupBy("hash", "norm").agg(F.lit(1).alias("one"))
        .groupBy("hash").count().where("count > 1").select("hash", F.lit(True).alias("clash"))
    )
    clashing = work.store(clashing, "clashes")

    # Rows of a clashing hash are told apart by the digest of their text as well.
    keyed = prints.join(clashing, "hash", "left").withColumn(
        "variant", F.when(F.col("clash"), F.col("digest"))
    )
    group = [F.col("hash"), F.coalesce("variant", F.lit(b"")).alias("variant")]
    keyed = keyed.select("id", "chars", "row", "digest", *group)
    groups = keyed.groupBy("hash", "variant").agg(
        F.count(F.lit(1)).alias("group_size"),
        F.min(F.struct((-F.col("chars")).alias("c"), F.col("id").isNull().alias("n"), "id", "row")).alias("keep"),
    )
    return keyed.join(groups, ["hash", "variant"]).select(
        F.col("id").alias(id_col),
        *([] if row_col is None else [F.col("row").alias(row_col)]),
        F.col("keep.id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
