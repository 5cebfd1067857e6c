"""Physical plans: pruned scans, pushed filters, aggregation before joins, no Python."""

from __future__ import annotations

import contextlib
import io
import re

from lakecart.jobs import customers, orders, quality


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)


def _formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_customer_360_reads_only_needed_order_columns(spark, sf001):
    plan = _formatted(customers.customer_360_table(spark, sf001))
    order_scans = [s for s in _read_schemas(plan) if "order_date" in s]
    assert order_scans, plan
    for schema in order_scans:
        assert "items" not in schema and "shipping_address" not in schema and "payment_method" not in schema
    assert "PushedFilters: [IsNotNull(customer_id)]" in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_customer_metrics_aggregate_before_joining(spark, sf001):
    plan = _plan(customers.customer_360_table(spark, sf001))
    join_at = min(i for i in (plan.find("SortMergeJoin"), plan.find("BroadcastHashJoin"), plan.find("ShuffledHashJoin")) if i >= 0)
    assert "HashAggregate" in plan[join_at:] or "ObjectHashAggregate" in plan[join_at:]


def test_reference_check_counts_keys_before_the_anti_join(spark, sf001):
    plan = _formatted(quality.check_references(spark, sf001))
    assert "LeftAnti" in plan
    assert plan.count("HashAggregate") >= 12


def test_totals_scan_prunes_nested_columns(spark, sf001):
    plan = _formatted(orders.total_revenue(spark, sf001))
    for schema in _read_schemas(plan):
        assert "items" not in schema and "shipping_address" not in schema
