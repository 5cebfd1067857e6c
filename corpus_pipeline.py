"""From raw documents to packed training sequences, one filter after another.

Each stage takes the documents that the one before kept, reread from Parquet,
and all but the last return them with their columns unchanged.  ``run`` does
all stages and returns the packed pieces.

Stages number the rows they read, so that rows which share a document id are
still judged one by one; NULL ids and texts are allowed everywhere.  A number
stands for a row's file and its place there, so it stays the same however Spark
splits the files at the next reading, and no copy of the texts is needed.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecart.jobs.common import load
from lakecart.llm.decontaminate import benchmark_leaks
from lakecart.llm.exact_copies import exact_copies
from lakecart.llm.jobs import vocabulary
from lakecart.llm.near_copies import near_copies
from lakecart.llm.packing import pack, tokenised_pieces
from lakecart.llm.toxicity import fit_severity
from lakecart.session import Workspace, configure

_ROW, _FILE, _PLACE = "_row", "_file", "_place"


def _numbered(docs: DataFrame, work: Workspace) -> DataFrame:
    """The rows with a number each, the same at every reading.

    Only documents that are not simply whole Parquet files, each read once, are
    stored to keep their numbers.
    """
    try:
        placed = docs.select("*", F.col("_metadata.file_path").alias(_FILE), F.col("_metadata.row_index").alias(_PLACE))
    except AnalysisException:
        placed = None
    if placed is not None:
        files = placed.groupBy(_FILE).agg(F.count(F.lit(1)).alias("rows"), F.max(_PLACE).alias("last")).orderBy(_FILE).collect()
        if all(f.rows == f.last + 1 for f in files):
            firsts = [(f[_FILE], first) for f, first in zip(files, accumulate((f.rows for f in files), initial=0))]
            firsts = docs.sparkSession.createDataFrame(firsts, f"{_FILE} string, {_ROW} long")
            numbered = placed.join(F.broadcast(firsts), _FILE)
            return numbered.withColumn(_ROW, F.col(_ROW) + F.col(_PLACE)).drop(_FILE, _PLACE)
    return work.store(docs.withColumn(_ROW, F.monotonically_increasing_id()), "rows")


def _without(rows: DataFrame, dropped: DataFrame, work: Workspace) -> DataFrame:
    # Stored first, so that Spark knows its size when it picks the join.
    return rows.join(work.store(dropped, "dropped"), _ROW, "left_anti").drop(_ROW)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are more likely clean than toxic."""
    configure(spark)
    model = fit_severity(docs, load(spark, sf_dir, "labels"), Workspace(spark, "stage-toxicity"))
    return docs.where(model.score(F.col("text"))["toxic_chance"] < 0.5)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of those that differ in white space only."""
    configure(spark)
    work = Workspace(spark, "stage-copies")
    rows = _numbered(docs, work)
    return _without(rows, exact_copies(rows, work, row_col=_ROW).where("NOT kept").select(_ROW), work)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    configure(spark)
    work = Workspace(spark, "stage-near-copies")
    rows = _numbered(docs, work)
    groups = near_copies(rows.select(F.col(_ROW).alias("doc_id"), "text"), work)
    return _without(rows, groups.where("component_id <> doc_id").select(F.col("doc_id").alias(_ROW)), work)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that hold no benchmark question."""
    configure(spark)
    work = Workspace(spark, "stage-leaks")
    rows = _numbered(docs, work)
    leaks = benchmark_leaks(rows.select(F.col(_ROW).alias("doc_id"), "text"), load(spark, sf_dir, "benchmark"), work)
    return _without(rows, leaks.select(F.col("doc_id").alias(_ROW)).distinct(), work)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise what is left and place it in training sequences."""
    configure(spark)
    return pack(tokenised_pieces(docs, vocabulary(), remember=False), Workspace(spark, "stage-packing"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = load(spark, sf_dir, "documents")
    work = Workspace(spark, "corpus")
    for name, stage in STAGES[:-1]:
        docs = work.store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
