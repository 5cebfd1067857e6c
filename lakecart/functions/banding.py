"""Threshold banding: turn a number into a label with a ``when`` chain.

Bands are checked in order and the first match wins; a NULL input matches
no comparison and falls through to the last label.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def band(value: Column, upper_bounds: Sequence[tuple[float, str]], otherwise: str) -> Column:
    """Label ``value`` by the first ``(bound, label)`` with ``value < bound``."""
    expr = None
    for bound, label in upper_bounds:
        cond = value < F.lit(bound)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(otherwise) if expr is not None else F.lit(otherwise)


def band_desc(value: Column, lower_bounds: Sequence[tuple[float, str]], otherwise: str) -> Column:
    """Label ``value`` by the first ``(bound, label)`` with ``value >= bound``."""
    expr = None
    for bound, label in lower_bounds:
        cond = value >= F.lit(bound)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(otherwise) if expr is not None else F.lit(otherwise)


def band_at_most(value: Column, upper_bounds: Sequence[tuple[float, str]], otherwise: str) -> Column:
    """Label ``value`` by the first ``(bound, label)`` with ``value <= bound``."""
    expr = None
    for bound, label in upper_bounds:
        cond = value <= F.lit(bound)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(otherwise) if expr is not None else F.lit(otherwise)
