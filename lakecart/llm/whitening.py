"""Whitening of embeddings along their leading principal components.

Entries are read as whole numbers in steps of ``1 / STEPS``, so sums are exact
whatever the order of rows.  The covariance has one entry per pair of
dimensions, however many vectors there are, and its leading eigenvalues are
found on the driver by spectrum slicing:

1. the LDL' factors of the covariance minus a shift have as many positive
   pivots as there are eigenvalues above the shift; bisection on that count
   isolates the k-th largest eigenvalue;
2. Rayleigh quotient iteration sharpens it, with cubic convergence;
3. counts just below and above the result certify that it is the k-th.

Defined results: vectors that are NULL, hold NULL or non-finite entries, or
have fewer dimensions than the longest are left out; repeated rows count as
often as they occur; components along which vectors do not vary have no rows,
so a table with one distinct vector, or none, gives no rows; columns other
than ``vec_id`` and ``embedding`` are not read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakecart.session import Workspace

COMPONENTS = 8
STEPS = 1024
SHIFT = 100_000
# Variances below this share of the whole are rounding errors.
NO_VARIANCE = 1e-13

_EPS = np.finfo(float).eps


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``shift``, from the pivots of its LDL' factors."""
    a = matrix - shift * np.eye(len(matrix))
    share = (1 + np.sqrt(17)) / 8
    above = 0
    while len(a):
        column = np.abs(a[1:, 0])
        r = int(column.argmax()) + 1 if len(column) else 0
        top = column[r - 1] if len(column) else 0.0
        size = 1
        if abs(a[0, 0]) < share * top:
            other = np.abs(a[r])
            other[r] = 0
            if abs(a[0, 0]) * other.max() < share * top**2:
                # A pivot of one row would let the factors grow.
                size = 1 if abs(a[r, r]) >= share * other.max() else 2
                order = np.arange(len(a))
                order[[size - 1, r]] = order[[r, size - 1]]
                a = a[np.ix_(order, order)]
        pivot, left = a[:size, :size], a[size:, :size]
        above += int((np.linalg.eigvalsh(pivot) > 0).sum())
        a = a[size:, size:] - (left @ np.linalg.solve(pivot, left.T) if np.any(left) else 0.0)
    return above


def _sharpen(
    matrix: np.ndarray, shift: float, values: list[float], found: np.ndarray, scale: float
) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from ``shift``, at right angles to the vectors already found."""
    # Eigenvalues already found move to zero, so that equal ones give new vectors.
    rest = matrix - (found.T * values) @ found
    vector = np.random.default_rng(0).standard_normal(len(matrix))
    value, least = shift, np.inf
    best = (shift, vector)
    for step in range(30):
        try:
            vector = np.linalg.solve(rest - value * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:
            value += _EPS * scale
            continue
        for _ in range(2):
            vector = vector - found.T @ (found @ vector)
            vector = vector / np.linalg.norm(vector)
        if step < 2:
            # Two solutions at the fixed shift turn the start towards the nearest eigenvector.
            continue
        value = float(vector @ matrix @ vector)
        error = float(np.linalg.norm(matrix @ vector - value * vector))
        if error >= least:
            break
        least, best = error, (value, vector)
        if error <= _EPS * scale:
            break
    return best


def leading_components(covariance: np.ndarray, most: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit eigenvectors as rows.

    Eigenvalues that are zero but for rounding are left out.
    """
    scale = float(np.trace(covariance)) if len(covariance) else 0.0
    values, vectors = [], np.zeros((0, len(covariance)))
    floor = NO_VARIANCE * scale
    count = eigenvalues_above(covariance, floor) if scale > 0 else 0
    for k in range(1, min(most, count) + 1):
        low, high, above_low, above_high = floor, scale * (1 + 1e-9), count, 0
        while True:
            middle = (low + high) / 2
            alone = above_low == k and above_high == k - 1
            tied = high - low <= 8 * _EPS * scale
            if alone or tied:
                value, vector = _sharpen(covariance, middle, values, vectors, scale)
                slack = 64 * _EPS * scale
                if low - slack <= value <= high + slack:
                    break
                if tied:
                    raise ArithmeticError(f"eigenvalue {k} was isolated but its vector was not found")
            above = eigenvalues_above(covariance, middle)
            if above >= k:
                low, above_low = middle, above
            else:
                high, above_high = middle, above
        near = 1e-12 * scale
        if not eigenvalues_above(covariance, value - near) >= k > eigenvalues_above(covariance, value + near):
            raise ArithmeticError(f"the counts do not confirm eigenvalue {k}")
        values.append(value)
        vectors = np.vstack([vectors, vector])
    return np.array(values), vectors


def _rows(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _total(vectors: DataFrame, width: int, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all vectors of a matrix that ``part`` makes of each block of them.

    Tasks add their blocks up first and hand on one matrix each, row by row.
    """
    arrow = pa.list_(pa.int64() if kind == "long" else pa.float64())

    def of_task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                own = part(_rows(batch.column(0), width))
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(list(total), arrow)], ["i", "cells"])

    def of_row(table: pa.Table) -> pa.Table:
        cells = _rows(table["cells"].combine_chunks(), len(table["cells"][0])).sum(0)
        return pa.table({"i": table["i"][:1], "cells": pa.array([cells], arrow)})

    schema = f"i int, cells array<{kind}>"
    rows = vectors.mapInArrow(of_task, schema).groupBy("i").applyInArrow(of_row, schema).collect()
    return np.array([r.cells for r in sorted(rows, key=lambda r: r.i)])


def _covariance(vectors: DataFrame, width: int, mean: np.ndarray, n: int) -> np.ndarray:
    def products(x: np.ndarray) -> np.ndarray:
        centred = x - mean
        return centred.T @ centred

    return _total(vectors, width, products, "double") / n


def _finite(entry: Column) -> Column:
    entry = entry.cast("double")
    return F.coalesce(~F.isnan(entry) & (F.abs(entry) < float("inf")), F.lit(False))


def whiten(embeddings: DataFrame, work: Workspace, *, components: int = COMPONENTS) -> DataFrame:
    """One row per vector and component, numbered from 1 by falling variance.

    ``whitened`` is the centred vector's projection on the component over its
    standard deviation; ``explained`` the component's share of the variance;
    ``deviation`` the vector's squared distance from the mean times the square
    of ``n``, exact (NULL where a long cannot hold it); ``identity_error``
    how far the whitened covariance is from the identity at most.
    """
    whole = embeddings.where(F.forall("embedding", _finite)).select(
        "vec_id",
        F.transform("embedding", lambda c: F.floor(c.cast("double") * STEPS).cast("long") + SHIFT).alias("x"),
    )
    vectors = work.store(whole, "vectors")
    width = vectors.agg(F.max(F.size("x"))).first()[0] or 0
    vectors = vectors.where(F.size("x") == width)
    n = vectors.count()

    values, axes, total, sums = np.zeros(0), np.zeros((0, width)), 1.0, np.zeros(width, dtype=np.int64)
    if width and n:
        sums = _total(vectors.select("x"), width, lambda x: x.sum(0, keepdims=True), "long")[0]
        covariance = _covariance(vectors.select("x"), width, sums / n, n)
        values, axes = leading_components(covariance, components)
        total = float(np.trace(covariance))
    spread = np.sqrt(values)

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _rows(batch.column(1), width)
            off = n * x - sums
            fits = (off.astype(float) ** 2).sum(1) < 2.0**63
            whitened = (x - sums / n) @ axes.T / spread
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array((off * off).sum(1), pa.int64(), mask=~fits),
                    pa.array(list(whitened), pa.list_(pa.float64())),
                ],
                ["vec_id", "deviation", "whitened"],
            )

    id_type = embeddings.schema["vec_id"].dataType.simpleString()
    kept = vectors if len(values) else vectors.limit(0)
    projected = work.store(kept.mapInArrow(project, f"vec_id {id_type}, deviation long, whitened array<double>"), "whitened")
    error = 0.0
    if len(values):
        mean = _total(projected.select("whitened"), len(values), lambda w: w.sum(0, keepdims=True), "double")[0] / n
        after = _covariance(projected.select("whitened"), len(values), mean, n)
        error = float(np.abs(after - np.eye(len(values))).max())

    shares = F.array(*[F.lit(float(v) / total) for v in values]).cast("array<double>")
    return projected.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).cast("int").alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("at")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
