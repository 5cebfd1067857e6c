"""The curated orders table, kept from run to run: merge new drops, write statuses back."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lakecart.operators.merge import merge_latest, with_current_status
from lakecart.schemas import SCORED_ORDER_COLUMNS
from lakecart.sources.history import TableHistory


def merge_drops(table: TableHistory, accepted: DataFrame) -> DataFrame:
    """Insert new orders into the table and replace older versions; return the table.

    Merging the same drops again, or in another order, gives the same rows.
    """
    batch = accepted.select(*SCORED_ORDER_COLUMNS)
    current = table.current()
    merged = merge_latest(batch.limit(0) if current is None else current.select(*SCORED_ORDER_COLUMNS), batch)
    table.add(table.next_id(), merged, may_be_empty=True)
    return table.current()


def write_statuses(table: TableHistory, updates: DataFrame) -> DataFrame:
    """Add each order's current status to the table, with the time and number of its messages."""
    orders = table.current().select(*SCORED_ORDER_COLUMNS)
    table.add(table.next_id(), with_current_status(orders, updates), may_be_empty=True)
    return table.current()
