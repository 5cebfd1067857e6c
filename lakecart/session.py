"""Session settings the jobs rely on, and a place to write intermediate tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_DEFAULTS = {
    # Every timestamp in the lake is UTC; calendar parts and day windows
    # must not depend on where the driver happens to run.
    "spark.sql.session.timeZone": "UTC",
    # Re-plan at runtime: coalesce small shuffle partitions, split skewed
    # join partitions (one shopper places a large share of orders).
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Partitioned overwrites replace only the partitions a batch holds.
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings every lakecart job assumes, and return the session."""
    for key, value in _DEFAULTS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    # Python workers look for this library where the driver found it, besides
    # wherever the cluster installed it.
    home = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    paths = spark.sparkContext.environment.get("PYTHONPATH", "").split(os.pathsep)
    if home not in paths:
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join([home, *filter(None, paths)])
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from the session (``spark.checkpoint.dir`` or the context's
    checkpoint directory).  Only a single-process ``local`` session may go
    without: it gets a temporary folder.  On a cluster the executors could
    not see such a folder, so there a missing setting is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.split("[")[0] == "local":
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        root = "file://" + tempfile.mkdtemp(prefix="lakecart-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the checkpoint root for one job run.

    It is made through Spark's own file system and removed when the
    session's JVM ends.
    """
    path = f"{checkpoint_root(spark)}/lakecart-{name}-{uuid.uuid4().hex[:12]}"
    fs, folder = _file_system(spark, path)
    fs.mkdirs(folder)
    fs.deleteOnExit(folder)
    return path


def _file_system(spark: SparkSession, path: str):
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()), folder


class Workspace:
    """Intermediate tables of one run, written to the shared checkpoint folder.

    ``store`` cuts the lineage: what follows reads finished files, so a lost
    executor never makes earlier steps run again.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.path = work_dir(spark, name)
        self._stored: set[str] = set()
        self._tables: dict[str, str] = {}

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as Parquet under ``name`` and return it as read back."""
        path = f"{self.path}/{name}"
        df.write.option("compression", "zstd").parquet(path)
        self._stored.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def store_by(self, df: DataFrame, name: str, key: str) -> DataFrame:
        """Like ``store``, in buckets of ``key``: joins on it read the rows where they lie and shuffle the other side only.

        Spark keeps the layout in its catalog, where the table stays until it is dropped.
        """
        path, table = f"{self.path}/{name}", f"lakecart_{uuid.uuid4().hex}"
        buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        df.write.option("compression", "zstd").option("path", path).bucketBy(buckets, key).saveAsTable(table)
        self._stored.add(name)
        self._tables[name] = table
        return self.spark.table(table)

    def drop(self, name: str) -> None:
        """Remove a table that this workspace stored and no later step reads."""
        if name in self._tables:
            self.spark.sql(f"DROP TABLE {self._tables.pop(name)}")
        if name in self._stored:
            fs, folder = _file_system(self.spark, f"{self.path}/{name}")
            fs.delete(folder, True)
            self._stored.discard(name)
