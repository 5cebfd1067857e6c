"""Sessions, funnels and channels against plain loops over made-up events, one visitor sending most of them."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from lakecart.jobs.visits import channel_attribution
from lakecart.operators.attribution import attribute_channels
from lakecart.operators.sessions import FUNNEL, daily_funnel, session_funnel, sessions

START = dt.datetime(2026, 1, 1)
GAP = dt.timedelta(minutes=30)
EVENTS = "source string, visitor_id string, time timestamp, customer_id string, event_type string"


@pytest.fixture(scope="module")
def events():
    rng = random.Random(1)
    types = [name for name, _ in FUNNEL] + ["page_view", "Purchase", None]
    rows = []
    for visitor in ["hot"] * 12 + ["a", "b", "", None]:
        at = START + dt.timedelta(minutes=rng.randint(0, 600))
        for _ in range(250):
            at += dt.timedelta(minutes=rng.choice([0, 0, 1, 7, 29, 30, 31, 90]), seconds=rng.choice([0, 0, 1]))
            rows.append(("web", visitor, at, rng.choice([None, "C1", "C2"]), rng.choice(types)))
    rng.shuffle(rows)
    return rows


def by_session(rows):
    visitors = defaultdict(list)
    for row in rows:
        visitors[row[1]].append(row)
    for own in visitors.values():
        own.sort(key=lambda r: r[2])
        session = [own[0]]
        for row in own[1:]:
            if row[2] - session[-1][2] > GAP:
                yield session
                session = []
            session.append(row)
        yield session


def test_sessions(spark, events):
    got = sessions(spark.createDataFrame(events, EVENTS).repartition(7)).collect()
    wanted = []
    for own in by_session(events):
        known = [(r[2], r[3]) for r in own if r[3] is not None]
        first, last = own[0][2], own[-1][2]
        wanted.append(("web", own[0][1], first, last, int((last - first).total_seconds()), len(own), max(known)[1] if known else None))
    assert sorted(map(tuple, got), key=str) == sorted(wanted, key=str)


def test_funnel_follows_the_order_of_times(spark, events):
    def reached(own):
        after, steps = dt.datetime.min, 0
        for name, _ in FUNNEL:
            times = [r[2] for r in own if r[4] == name and r[2] >= after]
            if not times:
                break
            after, steps = min(times), steps + 1
        return steps

    df = spark.createDataFrame(events, EVENTS).repartition(7)
    got = {(r.visitor_id, r.session_start): r.reached for r in session_funnel(df, [name for name, _ in FUNNEL]).collect()}
    assert got == {(own[0][1], own[0][2]): reached(own) for own in by_session(events)}
    days = daily_funnel(df).collect()
    assert sum(r.sessions for r in days) == len(got)
    assert all(r.sessions >= r.viewed >= r.carted >= r.checked_out >= r.purchased for r in days)


def test_channels(spark):
    rng = random.Random(2)
    def moment():
        return START + dt.timedelta(hours=rng.randint(0, 24 * 20))

    clicks = [(rng.choice(["hot"] * 8 + ["a", "", None]), moment(), rng.choice(["mail", "search", "", None])) for _ in range(400)]
    orders = [(f"O{k}", rng.choice(["hot"] * 6 + ["a", "", "new", None]), rng.choice([moment(), moment(), None]), 1.5) for k in range(300)]
    orders += orders[:3]
    click_rows = [(c, t.isoformat() + "Z", r) for c, t, r in clicks]
    got = attribute_channels(
        spark.createDataFrame(orders, "order_id string, customer_id string, order_timestamp timestamp, order_total double").repartition(5),
        spark.createDataFrame(click_rows, "customer_id string, timestamp string, referrer string").repartition(5),
    ).collect()

    def expected(order):
        _, customer, at, _ = order
        seen = [(t, r) for c, t, r in clicks if at and customer is not None and c == customer and r is not None and t <= at]
        last = max((t for t, _ in seen), default=None)
        return (*order, min((r for t, r in seen if t == last), default=None), last)

    assert sorted(map(tuple, got), key=str) == sorted(map(expected, orders), key=str)


def test_channel_report_adds_up(spark, sf001, scratch):
    attributed = channel_attribution(spark, sf001, f"{scratch}/channels")
    report = spark.read.parquet(f"{scratch}/channels/report").collect()
    assert sum(r.orders for r in report) == attributed.count()
    assert None in {r.channel for r in report}
