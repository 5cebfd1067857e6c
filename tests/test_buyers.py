"""Buyer scores, related products, churn and exact ranks on made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from itertools import permutations

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import Observation, functions as F

from lakecart.jobs.buyers import rfm_scores as rfm_job, train_churn_model
from lakecart.operators import affinity
from lakecart.operators.rfm import rfm_scores
from lakecart.operators.stats import exact_percentiles
from lakecart.plans import churn


def test_scores_count_strictly_worse_buyers(spark):
    rng = random.Random(3)
    rows = [
        (f"C{k}", rng.choice([None, 1, 2, 3, 50]), rng.choice([None, 0.5, 1.0, rng.random()]), rng.choice([None, 10.0, 10.001, rng.random() * 100]))
        for k in range(203)
    ] + [(None, 1, 1.0, 1.0)]
    got = rfm_scores(spark.createDataFrame(rows, "customer_id string, recency_days int, purchase_frequency double, total_revenue double"))
    buyers = rows[:-1]
    low = float("-inf")
    keys = [lambda r: low if r[1] is None else -r[1], lambda r: low if r[2] is None else r[2], lambda r: low if r[3] is None else round(r[3], 2)]
    wanted = {r[0]: "".join(str(1 + 5 * sum(key(o) < key(r) for o in buyers) // len(buyers)) for key in keys) for r in buyers}
    assert {r.customer_id: r.rfm for r in got.collect()} == wanted


@pytest.mark.parametrize("n", [0, 1, 2, 3])
def test_scores_of_few_buyers(spark, n):
    rows = [(f"C{k}", k, 1.0, float(k)) for k in range(n)]
    got = rfm_scores(spark.createDataFrame(rows, "customer_id string, recency_days int, purchase_frequency double, total_revenue double"))
    assert [r.monetary_score for r in got.orderBy("total_revenue").collect()] == [1 + 5 * k // n for k in range(n)]


def test_report_counts_all_buyers(spark, sf001, scratch):
    scored = rfm_job(spark, sf001, f"{scratch}/rfm")
    assert spark.read.parquet(f"{scratch}/rfm/report").agg(F.sum("buyers")).first()[0] == scored.count()


def test_percentiles_do_not_need_a_shuffle_to_be_reused(spark):
    values = spark.range(200_000).select(F.pmod("id", F.lit(2)).alias("g"), F.rand(5).alias("v"))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = exact_percentiles(values, "g", "v", [0.25, 0.75]).orderBy("g").collect()
        wanted = values.groupBy("g").agg(F.percentile("v", 0.25), F.percentile("v", 0.75)).orderBy("g").collect()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert [tuple(r) for r in got] == [pytest.approx(tuple(r), rel=1e-12) for r in wanted]


@pytest.mark.parametrize("block", [3, affinity.BLOCK])
def test_pairs_of_large_baskets_count_once(spark, block):
    rng = random.Random(4)
    held = {(f"O{k}", f"P{rng.randint(0, 12)}") for k in range(30) for _ in range(rng.choice([1, 2, 25]))}
    baskets = defaultdict(set)
    for order, product in held:
        baskets[order].add(product)
    wanted = Counter(p for own in baskets.values() for p in permutations(own, 2) if p[0] < p[1])
    got = affinity.pair_counts(spark.createDataFrame(sorted(held), "order_id string, product_id string"), block)
    assert {(r.a, r.b): r.together for r in got.collect()} == wanted


def test_churn_model_is_saved_and_ignores_later_rows(spark, sf001, scratch, monkeypatch):
    scored = {r.customer_id: r for r in train_churn_model(spark, sf001, f"{scratch}/churn").collect()}
    assert all(0 <= r.churn_probability <= 1 for r in scored.values())
    assert {r.score for r in spark.read.parquet(f"{scratch}/churn/report").collect()} == {"churn_probability", "churn_risk_score"}

    # Made-up orders dated or delivered after the scoring date must not change a probability.
    at = dt.datetime(2026, 1, 2)
    model = PipelineModel.load(f"{scratch}/churn/model")
    early, late = at - dt.timedelta(days=9), at + dt.timedelta(days=9)
    orders = [("A", "O1", early, early.date(), 10.0), ("B", "O2", early, early.date(), 20.0)]
    later = [("A", "O3", late, late.date(), 10.0), ("A", "O4", early, late.date(), 10.0), ("C", "O5", at, at.date(), 1.0)]
    clicks = spark.createDataFrame([("A", early, early), ("B", early, late)], "customer_id string, time timestamp, received_at timestamp")
    schema = "customer_id string, order_id string, order_timestamp timestamp, drop_date date, order_total double"
    chances = [
        {r.customer_id: r.churn_probability for r in churn.score(model, churn.snapshot(spark.createDataFrame(rows, schema), clicks, at)).collect()}
        for rows in (orders, orders + later)
    ]
    assert chances[0] == chances[1] and set(chances[0]) == {"A", "B"}


def test_new_churn_model_scores_after_an_observed_query(spark):
    counts = Observation("counts")
    spark.range(5).observe(counts, F.count(F.lit(1)).alias("rows")).collect()
    assert counts.get == {"rows": 5}

    # Made-up buyers: those with an even number order again within the horizon.
    at = dt.datetime(2026, 1, 2)
    rows = [
        (f"C{k}", f"O{k}-{turn}", day, day.date(), 10.0 + k)
        for k in range(20) for turn in range(2)
        for day in [at - dt.timedelta(days=300 + k - turn * (150 if k % 2 == 0 else 1))]
    ]
    orders = spark.createDataFrame(rows, "customer_id string, order_id string, order_timestamp timestamp, drop_date date, order_total double")
    clicks = spark.createDataFrame([], "customer_id string, time timestamp, received_at timestamp")
    model = churn.train(orders, clicks, at.replace(tzinfo=dt.timezone.utc))
    scored = churn.score(model, churn.snapshot(orders, clicks, at)).collect()
    assert len(scored) == 20 and all(0 <= r.churn_probability <= 1 for r in scored)
