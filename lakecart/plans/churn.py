"""Churn probabilities of buyers, learned from how earlier buyers went on.

A snapshot describes every buyer as known at one moment: only orders dated and
delivered, and events that happened and arrived, before it count.  The model
learns from snapshots that are old enough for their outcome to be known at the
moment of scoring, so training and scoring are split by time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakecart.functions.banding import band_at_most
from lakecart.functions.timeparse import parse_iso8601
from lakecart.operators.customers import ACTIVITY_STATUSES, LAST_STATUS, churn_risk
from lakecart.operators.orders import timestamp_literal
from lakecart.session import Workspace

# A buyer without an order for so many days has churned.
HORIZON_DAYS = 180
# Days before the last possible snapshot at which further ones are taken for training.
SNAPSHOTS = [0, 30, 60]
WINDOWS = [30, 90]
FEATURES = ["recency", "tenure", "orders", "value", "pace", "overdue"]
FEATURES += [f"{what}_{days}" for what in ("orders", "clicks") for days in WINDOWS] + ["click_recency"]


def click_times(web: DataFrame, app: DataFrame) -> DataFrame:
    """``customer_id``, ``time`` and ``received_at`` of all events of known customers."""
    both = web.select("customer_id", parse_iso8601("timestamp").alias("time"), "received_at").union(
        app.select("customer_id", "ts", "received_at")
    )
    return both.where(F.col("customer_id").isNotNull() & F.col("time").isNotNull())


def _days(to: Column, since: Column) -> Column:
    return (F.unix_micros(to) - F.unix_micros(since)) / 86_400_000_000


def snapshot(orders: DataFrame, clicks: DataFrame, at: dt.datetime) -> DataFrame:
    """One row per buyer with an order before ``at``: the model's features, as known then."""
    now = timestamp_literal(at)
    known = orders.where(
        F.col("customer_id").isNotNull() & (F.col("order_timestamp") < now) & (F.col("drop_date") < F.lit(at.date()))
    )
    age = _days(now, F.col("order_timestamp"))
    bought = known.groupBy("customer_id").agg(
        F.min(age).alias("last"), F.max(age).alias("tenure"), F.count_distinct("order_id").alias("n"),
        F.avg(F.col("order_total").cast("decimal(38,10)")).cast("double").alias("mean"),
        *[F.count_if(age <= days).alias(f"orders_{days}") for days in WINDOWS],
    )
    seen = _days(now, F.col("time"))
    visited = clicks.where((F.col("time") < now) & (F.col("received_at") < now)).groupBy("customer_id").agg(
        F.min(seen).alias("seen"), *[F.count_if(seen <= days).alias(f"clicks_{days}") for days in WINDOWS]
    )
    pause = F.col("tenure") / F.col("n")
    return bought.join(visited, "customer_id", "left").select(
        "customer_id",
        F.col("last").alias("recency_days"),
        F.log1p("last").alias("recency"),
        F.log1p("tenure").alias("tenure"),
        F.log1p("n").alias("orders"),
        F.log1p(F.greatest("mean", F.lit(0.0))).alias("value"),
        F.log1p(pause).alias("pace"),
        F.log1p(F.col("last") / (pause + 1)).alias("overdue"),
        *[F.log1p(F.coalesce(f"{what}_{days}", F.lit(0))).alias(f"{what}_{days}") for what in ("orders", "clicks") for days in WINDOWS],
        F.log1p(F.coalesce("seen", F.lit(1000.0))).alias("click_recency"),
    )


def with_outcome(rows: DataFrame, orders: DataFrame, start: dt.datetime, end: dt.datetime, known_by: dt.datetime | None = None) -> DataFrame:
    """Add ``churned``: no order dated from ``start`` up to ``end``, among those delivered before ``known_by``."""
    at = F.col("order_timestamp")
    later = orders.where((at >= timestamp_literal(start)) & (at < timestamp_literal(end)))
    if known_by is not None:
        later = later.where(F.col("drop_date") < F.lit(known_by.date()))
    back = later.select("customer_id", F.lit(False).alias("churned")).distinct()
    return rows.join(back, "customer_id", "left").withColumn("churned", F.coalesce("churned", F.lit(True)))


def train(orders: DataFrame, clicks: DataFrame, score_at: dt.datetime, horizon_days: int = HORIZON_DAYS) -> PipelineModel | None:
    """A model of who churns, from snapshots whose outcome is known at ``score_at``; ``None`` without both outcomes."""
    rows = None
    for before in SNAPSHOTS:
        at = score_at - dt.timedelta(days=horizon_days + before)
        end = at + dt.timedelta(days=horizon_days)
        own = with_outcome(snapshot(orders, clicks, at), orders, at, end, score_at)
        rows = own if rows is None else rows.union(own)
    # Stored, as fitting reads the rows many times.
    work = Workspace(orders.sparkSession, "churn")
    rows = work.store(rows.withColumn("label", F.col("churned").cast("double")), "training")
    if rows.select("label").distinct().count() < 2:
        return None
    fitted = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        LogisticRegression(regParam=0.01),
    ]).fit(rows)
    # A fitted model keeps its training summary, and with it the session, which cannot be
    # sent to tasks once a query of the session was observed.  A saved model has no summary.
    fitted.save(f"{work.path}/model")
    return PipelineModel.load(f"{work.path}/model")


def score(model: PipelineModel | None, rows: DataFrame) -> DataFrame:
    """Add ``churn_probability``, rounded so that reruns agree whatever order sums were taken in.

    Without a model everyone gets 0.5.
    """
    if model is None:
        return rows.withColumn("churn_probability", F.lit(0.5))
    chance = F.round(vector_to_array("probability")[1], 6)
    return model.transform(rows).withColumn("churn_probability", chance)


def fixed_risk() -> Column:
    """The banded churn risk by days since the last order, for comparison."""
    return churn_risk(band_at_most(F.ceil("recency_days"), ACTIVITY_STATUSES, LAST_STATUS))


def quality(scored: DataFrame, columns: list[str]) -> DataFrame:
    """Per column the chance that a churned buyer scores above another one, ties counting half."""
    rows = scored.select(F.col("churned").cast("double").alias("label"), *[F.col(c).cast("double") for c in columns])
    found = [(c, BinaryClassificationEvaluator(rawPredictionCol=c, numBins=0).evaluate(rows)) for c in columns]
    return scored.sparkSession.createDataFrame(found, "score string, area_under_roc double")
