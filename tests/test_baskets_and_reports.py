"""Baskets, sketches and exact percentiles against brute-force answers."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from lakecart.jobs.common import load
from lakecart.operators.reports import approx_buyers_by_month
from lakecart.operators.stats import exact_percentiles


def item(price, qty, pct):
    return ("P", "n", "c", qty, price, pct)


def test_exact_percentiles_match_brute_force(spark):
    rng = random.Random(7)
    rows = [("hot", float(rng.randint(0, 1000))) for _ in range(3000)]
    rows += [("cold", float(rng.random())) for _ in range(7)] + [(None, 1.0), (None, 3.0), ("one", 5.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: (r["p25"], r["p75"]) for r in exact_percentiles(df, "g", "v", [0.25, 0.75], partitions=16).collect()}
    for g in {r[0] for r in rows}:
        values = sorted(v for k, v in rows if k == g)
        def pct(p):
            pos = p * (len(values) - 1)
            lo, hi = int(pos // 1), min(int(pos // 1) + 1, len(values) - 1)
            return values[lo] + (pos - lo) * (values[hi] - values[lo])
        assert abs(got[g][0] - pct(0.25)) < 1e-9 and abs(got[g][1] - pct(0.75)) < 1e-9


def test_buyer_sketch_is_exact_for_small_months(spark):
    rows = [(2025, 1, f"C{i}") for i in range(100)] + [(2025, 1, ""), (2025, 1, None), (2025, 2, "C1"), (None, None, "C9")]
    df = spark.createDataFrame(rows, "year int, month int, customer_id string")
    got = {(r["year"], r["month"]): r["buyers_approx"] for r in approx_buyers_by_month(df).collect()}
    assert got == {(2025, 1): 101.0, (2025, 2): 1.0, (None, None): 1.0}
