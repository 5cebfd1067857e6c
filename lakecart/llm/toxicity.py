"""Severity of toxic language by cumulative-link ordinal regression.

A text is described by which words and word beginnings it holds.  One weight
per feature, shared by all grades, gives a text its score; ordered thresholds
on that score split the grades, so ``P(grade > k) = sigmoid(score - cut[k])``.
The expected severity is the sum of these chances.

Training labels only say whether a text is toxic.  The grades above zero are
set by how many different features typical of toxic texts a toxic text holds,
cut into thirds.

The model is fitted on a bounded sample of the labelled texts
(``MAX_LABELLED``, chosen by a hash of the id, so alike at every run).
Features are counted on the executors; only the chosen ones, at most
``MAX_FEATURES``, reach the Spark driver.  Scoring reads every text whole,
without a shuffle.

Defined results: NULL and empty texts have severity 0; labels without a text,
or NULL, are ignored; of repeated labels the largest counts; without toxic
labels every text has severity 0; an empty table gives an empty table.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

from lakecart.session import Workspace

MAX_LABELLED = 12_000
MAX_FEATURES = 5_000
# A feature must be in this many sampled texts, and differ by so many standard errors.
LEAST_TEXTS = 4
LEAST_Z = 5.0
# Letters of a word beginning: toxic words of inflected languages show by their stem.
STEMS = (4, 5)
GRADES = 4

_WORDS = re.compile(r"[^\W\d_]+").findall
_SCORES = StructType([StructField("severity", DoubleType()), StructField("toxic_chance", DoubleType())])


def _features(text: str | None) -> set[str]:
    words = set(_WORDS((text or "").lower()))
    return words.union(*({w[:n] + "*" for w in words if len(w) > n} for n in STEMS))


@dataclass(frozen=True)
class SeverityModel:
    """Weights of features and the rising thresholds between grades."""

    weights: dict[str, float]
    cuts: tuple[float, ...]

    def exceed(self, text: str | None) -> np.ndarray:
        """Chance that the grade lies above 0, 1, ..."""
        words = set(_WORDS((text or "").lower()))
        known = words & self.weights.keys()
        for n in STEMS:
            known |= {w[:n] + "*" for w in words if len(w) > n} & self.weights.keys()
        score = sum(sorted(self.weights[f] for f in known))
        return 1 / (1 + np.exp(np.clip(np.array(self.cuts) - score, -500, 500)))

    def score(self, text: Column) -> Column:
        """``(severity, toxic_chance)`` of a text column."""

        def scores(texts: pd.Series) -> pd.DataFrame:
            above = np.array([self.exceed(t) if t else np.zeros(len(self.cuts)) for t in texts]).reshape(len(texts), -1)
            return pd.DataFrame({"severity": above.sum(1), "toxic_chance": above[:, 0]})

        return F.pandas_udf(scores, _SCORES)(text)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def fit_ordinal(
    row: np.ndarray, column: np.ndarray, grades: np.ndarray, width: int, steps: int = 1500, penalty: float = 1e-5
) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds of a cumulative-link model.

    ``row`` and ``column`` list the features that each text has.  Thresholds
    are a first value and positive steps up, so they stay in order.  Fitted by
    gradient descent with momentum and per-parameter step sizes.
    """
    top = int(grades.max())
    share = np.clip([(grades > k).mean() for k in range(top)], 1e-3, 1 - 1e-3)
    cuts = np.maximum.accumulate(-np.log(share / (1 - share)) + 1e-2 * np.arange(top))
    params = np.concatenate((np.zeros(width), cuts[:1], np.log(np.maximum(np.diff(cuts), 1e-2))))
    mean, square = np.zeros_like(params), np.zeros_like(params)
    n = len(grades)
    for step in range(1, steps + 1):
        weights, first, gaps = params[:width], params[width], np.exp(params[width + 1 :])
        cuts = first + np.concatenate(([0.0], np.cumsum(gaps)))
        score = np.bincount(row, weights[column], minlength=n)
        edges = np.concatenate(([-np.inf], cuts, [np.inf]))
        high, low = _sigmoid(edges[grades + 1] - score), _sigmoid(edges[grades] - score)
        chance = np.maximum(high - low, 1e-12)
        up, down = high * (1 - high) / chance, low * (1 - low) / chance
        by_cut = np.bincount(grades, -up, minlength=top + 1)[:top] + np.bincount(grades, down, minlength=top + 1)[1:]
        gradient = np.concatenate((
            np.bincount(column, (up - down)[row], minlength=width) / n + penalty * weights,
            [by_cut.sum() / n],
            gaps * (np.cumsum(by_cut[::-1])[::-1][1:]) / n,
        ))
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient**2
        params = params - 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return params[:width], params[width] + np.concatenate(([0.0], np.cumsum(np.exp(params[width + 1 :]))))


def fit_severity(docs: DataFrame, labels: DataFrame, work: Workspace, *, max_labelled: int = MAX_LABELLED) -> SeverityModel:
    """Fit the model on texts of ``docs`` that ``labels(doc_id, toxic)`` covers."""
    nothing = SeverityModel({}, (500.0,) * (GRADES - 1))
    sample = (
        labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    )
    sample = work.store(sample, "labelled")
    features = F.pandas_udf(lambda texts: texts.map(lambda t: sorted(_features(t))), ArrayType(StringType()))
    texts = work.store(
        docs.where("text IS NOT NULL").select("doc_id", "text").join(sample, "doc_id")
        .select(F.monotonically_increasing_id().alias("row"), "toxic", features("text").alias("features")),
        "features",
    )
    sizes = {r.toxic: r["count"] for r in texts.groupBy("toxic").count().collect()}
    clean, toxic = sizes.get(0, 0), sizes.get(1, 0)
    if not clean or not toxic:
        return nothing

    # Difference between the two shares, in standard errors.
    p, q = (F.col("t") / toxic), (F.col("n") / (clean + toxic))
    z = (p - q) / F.sqrt(q * (1 - q) * (1 / toxic - 1 / (clean + toxic)) + 1e-12)
    chosen = (
        texts.select("toxic", F.explode("features").alias("feature"))
        .groupBy("feature").agg(F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("t"))
        .where(F.col("n") >= LEAST_TEXTS).withColumn("z", z).where(F.abs("z") >= LEAST_Z)
        .orderBy(F.desc(F.abs("z")), "feature").limit(MAX_FEATURES)
    )
    chosen = work.store(chosen.select("feature", "z"), "chosen")
    names = {r.feature: (k, r.z > 0) for k, r in enumerate(chosen.orderBy("feature").collect())}
    if not names:
        return nothing
    held = F.array_intersect("features", F.array(*map(F.lit, names)))
    rows = texts.select("row", "toxic", held.alias("features")).orderBy("row").collect()
    row = np.array([k for k, r in enumerate(rows) for _ in r.features], dtype=np.int64)
    column = np.array([names[f][0] for r in rows for f in r.features], dtype=np.int64)
    typical = np.array([sum(names[f][1] for f in r.features) for r in rows])
    is_toxic = np.array([r.toxic for r in rows]) == 1
    thirds = np.quantile(typical[is_toxic], [1 / 3, 2 / 3])
    grades = np.where(is_toxic, 1 + (typical > thirds[0]) + (typical > thirds[1]), 0)
    weights, cuts = fit_ordinal(row, column, grades, len(names))
    return SeverityModel({f: float(weights[k]) for f, (k, _) in names.items()}, tuple(map(float, cuts)))


def with_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """``doc_id``, expected ``severity``, ``toxic_chance`` and ``toxic`` (more likely toxic than not) per row."""
    scored = docs.select("doc_id", model.score(F.col("text")).alias("s"))
    return scored.select("doc_id", "s.severity", "s.toxic_chance", (F.col("s.toxic_chance") >= 0.5).alias("toxic"))
