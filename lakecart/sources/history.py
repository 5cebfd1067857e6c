"""A table kept as full loads, with a log that says which one is current.

Every load is written to a folder of its own and never changed.  The log gets
one small file per event: a load that passed its checks becomes current, one
that failed does not, and an earlier load can be made current again.  Readers
that opened a load keep reading it, and nothing is ever deleted.

One writer at a time is assumed, as for any plain Parquet table.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_LOG = (
    "event long, load_id long, folder string, rows long, bad_rows long, outcome string, note string, logged_at timestamp"
)
PASSED, FAILED, RESTORED = "passed", "failed", "restored"


@dataclass(frozen=True)
class LoadOutcome:
    """What became of one load."""

    load_id: int
    rows: int
    bad_rows: int
    passed: bool


class TableHistory:
    """Loads of one table below ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        log = f"{self.path}/log"
        hadoop = spark._jvm.org.apache.hadoop.fs.Path(log)
        started = hadoop.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hadoop)
        # One row per load or restore.
        self._events = spark.read.schema(_LOG).parquet(log).orderBy("event").collect() if started else []

    def _record(self, *event: object) -> None:
        number = self._events[-1].event + 1 if self._events else 0
        row = self.spark.createDataFrame([(number, *event, dt.datetime.now(dt.timezone.utc))], _LOG)
        row.coalesce(1).write.mode("append").parquet(f"{self.path}/log")
        self._events.append(row.first())

    def add(
        self, load_id: int, rows: DataFrame, *, bad: Column | None = None, max_bad_share: float = 0.0, note: str | None = None,
        may_be_empty: bool = False,
    ) -> LoadOutcome:
        """Write a full load, check what was written, and make it current if it passes.

        It passes with at least one row, unless it may be empty, and at most
        ``max_bad_share`` of rows for which ``bad`` is true.
        """
        folder = f"loads/{load_id}-{uuid.uuid4().hex[:8]}"
        rows.write.parquet(f"{self.path}/{folder}")
        written = self.spark.read.schema(rows.schema).parquet(f"{self.path}/{folder}")
        n, n_bad = written.agg(F.count(F.lit(1)), F.count_if(F.lit(False) if bad is None else bad)).first()
        passed = (n > 0 or may_be_empty) and n_bad <= max_bad_share * n
        self._record(load_id, folder, n, n_bad, PASSED if passed else FAILED, note)
        return LoadOutcome(load_id, n, n_bad, passed)

    def restore(self, load_id: int) -> None:
        """Make the newest passing load of that id current again."""
        loads = [e for e in self._events if e.load_id == load_id and e.outcome == PASSED]
        if not loads:
            raise ValueError(f"no load {load_id} has passed")
        last = loads[-1]
        self._record(load_id, last.folder, last.rows, last.bad_rows, RESTORED, last.note)

    def _current(self):
        return next((e for e in reversed(self._events) if e.outcome != FAILED), None)

    def current_id(self) -> int | None:
        event = self._current()
        return None if event is None else event.load_id

    def next_id(self) -> int:
        """An id above those of all loads so far."""
        return max((e.load_id for e in self._events), default=0) + 1

    def notes(self) -> set[str]:
        """Notes of all loads that passed."""
        return {e.note for e in self._events if e.outcome == PASSED and e.note is not None}

    def current(self) -> DataFrame | None:
        """The current load, or ``None`` before the first that passed."""
        event = self._current()
        return None if event is None else self.spark.read.parquet(f"{self.path}/{event.folder}")

    def failed(self, load_id: int) -> DataFrame:
        """A load that failed, for review."""
        event = next(e for e in reversed(self._events) if e.load_id == load_id and e.outcome == FAILED)
        return self.spark.read.parquet(f"{self.path}/{event.folder}")

    def report(self) -> DataFrame:
        """Rows, share of bad rows and outcome of every load and restore, in order."""
        log = self.spark.createDataFrame(self._events, _LOG)
        return log.select(
            "event", "load_id", "rows", F.try_divide(F.col("bad_rows").cast("double"), F.col("rows").cast("double")).alias("bad_share"), "outcome"
        ).orderBy("event")


def load_all(
    history: TableHistory,
    loads: DataFrame,
    load_ids: list[int],
    bad: Column,
    max_bad_share: float,
    on_failure: Callable[[LoadOutcome], None],
) -> None:
    """Add the loads of ``loads`` (column ``load_id``) in order; every failed one is handed to ``on_failure``.

    The table stays at the last load that passed.
    """
    for load_id in sorted(load_ids):
        outcome = history.add(load_id, loads.where(F.col("load_id") == load_id), bad=bad, max_bad_share=max_bad_share)
        if not outcome.passed:
            on_failure(outcome)
