"""Plan shape: filters and columns reach the scans, no Python runs per row, no Cartesian
products, and the small sides that are broadcast are the size-bounded ones."""

import pytest

from starloom.plans import audits, customers, reports
from starloom.plans.warehouse import Sources


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_scan_is_pruned_and_filtered(spark, sf001):
    p = plan(Sources(spark, sf001).sales_facts())
    assert "PushedFilters: [IsNotNull(l_linenumber)" in p
    assert "l_comment" not in p and "o_comment" not in p


def daily_snapshot_plan(spark, source_dir):
    return Sources(spark, source_dir).daily_sales_snapshot()


def monthly_snapshot_plan(spark, source_dir):
    return Sources(spark, source_dir).monthly_sales_snapshot()


QUERIES = [
    reports.net_sales_by_region_year, reports.top_customers_by_region, reports.region_moving_average_7d,
    reports.part_pareto_share, reports.sales_cube_region_brand_year, daily_snapshot_plan, monthly_snapshot_plan,
    audits.audit_foreign_keys, customers.sales_by_customer_nation_as_of, reports.snapshot_reconciliation,
]


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_no_python_rows_and_no_cartesian(spark, sf001, query):
    p = plan(query(spark, sf001))
    for bad in ("CartesianProduct", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in p
    # A nested-loop join may only test the one literal row of an unknown member against a
    # broadcast side (Catalyst pushes calendar anti-joins into the union branches).
    lines = p.splitlines()
    for i, line in enumerate(lines):
        if "BroadcastNestedLoopJoin" in line:
            assert any("Range (0, 1," in nxt for nxt in lines[i + 1:i + 4]), "\n".join(lines[i:i + 6])


def test_snapshot_semi_joins_the_broadcast_calendar(spark, sf001):
    p = plan(daily_snapshot_plan(spark, sf001))
    assert "BroadcastHashJoin" in p and "LeftSemi" in p


def test_top_k_limits_before_the_shuffle(spark, sf001):
    df = reports.top_customers_by_region(spark, sf001)
    df.collect()
    assert "WindowGroupLimit" in plan(df)
