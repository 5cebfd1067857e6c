"""Connected components of a table of links, by joins and minima only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecart.session import Workspace


def _state(edges: DataFrame) -> tuple[int, int]:
    row = edges.agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("h")).first()
    return row.n, row.h


def component_roots(edges: DataFrame, work: Workspace, name: str = "links") -> DataFrame:
    """``(node, root)`` for every node of ``edges(a, b)``; the root is the component's smallest node.

    Alternates two steps that hang nodes below the smallest neighbour they
    know until nothing changes: first each node's larger neighbours, then the
    node and its smaller neighbours.  The number of rounds grows with the
    logarithm of the longest chain, and every round is written out, so lineage
    stays short.  Neighbours are never gathered in one row.
    """

    def hang(pairs: DataFrame, larger: bool) -> DataFrame:
        least = pairs.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
        moved = pairs.where("b > a" if larger else "b < a").join(least, "a")
        kept = moved.select(F.greatest("b", "low").alias("a"), F.least("b", "low").alias("b"))
        if not larger:
            kept = kept.union(least.select("a", F.col("low").alias("b")))
        return kept.where("a <> b").distinct()

    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = work.store(edges, f"{name}-0")
    state, turn = _state(edges), 0
    while state[0]:
        turn += 1
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = work.store(hang(hang(both, larger=True), larger=False), f"{name}-{turn}")
        work.drop(f"{name}-{turn - 1}")
        state, before = _state(edges), state
        if state == before:
            break
    roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(edges.select("b", "b").distinct())
