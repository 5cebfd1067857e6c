"""Scores of buyers by recency, frequency and monetary value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakecart.operators.stats import ranked

SCORES = 5


def _measures() -> dict[str, Column]:
    """What each score ranks, with more being better; NULL is worse than any number."""
    columns = {
        "recency_score": -F.col("recency_days").cast("double"),
        "frequency_score": F.col("purchase_frequency"),
        "monetary_score": F.round("total_revenue", 2),
    }
    return {name: F.coalesce(column, F.lit(float("-inf"))) for name, column in columns.items()}


def rfm_scores(ltv: DataFrame, scores: int = SCORES) -> DataFrame:
    """Per buyer a score from 1 (worst) to ``scores`` per measure, by how many buyers are strictly worse.

    A buyer scores above ``k`` when at least ``k / scores`` of all buyers are
    worse, that is when its value exceeds one value of the whole ranking.
    Only those few values are looked up; no task orders all buyers, and equal
    buyers always score alike.
    """
    buyers = ltv.where(F.col("customer_id").isNotNull()).select(
        "customer_id", "recency_days", "purchase_frequency", "total_revenue"
    )
    measures = _measures()
    stacked = buyers.select(
        F.explode(F.array(*[F.struct(F.lit(name).alias("measure"), column.alias("value")) for name, column in measures.items()])).alias("m")
    ).select("m.*")
    rows = ranked(stacked, "measure", "value")
    # A score above k needs so many worse buyers at least; the last of them in order is the value to exceed.
    steps = [F.struct(F.lit(k).alias("k"), F.ceil(F.col("n") * k / scores).alias("worse")) for k in range(1, scores)]
    last = F.filter(F.array(*steps), lambda s: s["worse"] == F.col("rank") + 1)
    above: dict[str, list[float]] = {name: [] for name in measures}
    for row in rows.select("g", "v", F.explode(last)).collect():
        above[row.g].append(row.v)

    def score(name: str, value: Column) -> Column:
        total = F.lit(1)
        for limit in above[name]:
            total = total + (value > F.lit(limit)).cast("int")
        return total.cast("int").alias(name)

    scored = buyers.select("*", *[score(name, column) for name, column in measures.items()])
    return scored.withColumn("rfm", F.concat(*[F.col(name).cast("string") for name in measures]))


def rfm_report(scored: DataFrame) -> DataFrame:
    """Buyers per combination of scores."""
    return scored.groupBy("rfm").agg(F.count(F.lit(1)).alias("buyers")).orderBy("rfm")
