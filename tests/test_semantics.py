"""Warehouse semantics on small hand-built rows: NULL keys, returns, rounding, the calendar."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from starloom.plans.warehouse import (
    DAILY_SALES_SNAPSHOT,
    MONTHLY_SALES_SNAPSHOT,
    SALES_FACTS,
    daily_sales_snapshot,
    date_dim,
    monthly_sales_snapshot,
    sales_facts,
)

LINE = ("l_orderkey bigint, l_linenumber int, l_partkey bigint, l_quantity decimal(18,2), "
        "l_extendedprice decimal(18,2), l_discount decimal(18,2), l_tax decimal(18,2), l_returnflag string, "
        "l_linestatus string, l_shipdate date, l_commitdate date, l_receiptdate date")
HEADER = "o_orderkey bigint, o_custkey bigint, o_orderdate date"
d = dt.date


@pytest.fixture(scope="module")
def tables(spark):
    lines = spark.createDataFrame([
        # an ordinary line
        (1, 1, 10, D("2"), D("100.00"), D("0.10"), D("0.05"), "N", "F", d(1995, 1, 5), d(1995, 1, 6), d(1995, 1, 7)),
        # returned: net sales 0, counted in the returned measures
        (1, 2, 11, D("1"), D("50.00"), D("0.00"), D("0.00"), "R", "O", d(1995, 1, 5), d(1995, 1, 6), d(1995, 1, 7)),
        # lower-case and padded codes are not the proper codes
        (1, 3, 11, D("1"), D("10.00"), D("0.00"), D("0.00"), "r", "f", d(1995, 1, 5), d(1995, 1, 6), d(1995, 1, 7)),
        # rounding half up: 1.50 x 0.97 = 1.455 -> 1.46
        (2, 1, None, D("1"), D("1.50"), D("0.03"), D("0.00"), "A", None, None, None, None),
        # NULL price: net NULL even when returned
        (2, 2, 12, D("1"), None, D("0.00"), D("0.00"), "R", "F", d(1999, 5, 1), d(1999, 5, 2), d(1999, 5, 3)),
        # no line number: dropped
        (2, None, 12, D("1"), D("5.00"), D("0.00"), D("0.00"), "N", "F", d(1995, 2, 1), d(1995, 2, 1), d(1995, 2, 1)),
        # no order: dropped
        (99, 1, 12, D("1"), D("5.00"), D("0.00"), D("0.00"), "N", "F", d(1995, 2, 1), d(1995, 2, 1), d(1995, 2, 1)),
        # an exact copy of the first line stays
        (1, 1, 10, D("2"), D("100.00"), D("0.10"), D("0.05"), "N", "F", d(1995, 1, 5), d(1995, 1, 6), d(1995, 1, 7)),
    ], LINE)
    headers = spark.createDataFrame([(1, 7, d(1995, 1, 1)), (2, None, None)], HEADER)
    facts = sales_facts(lines, headers)
    calendar = date_dim(spark, d(1995, 1, 1), d(1995, 1, 31))
    daily = daily_sales_snapshot(facts, calendar, 32)
    return facts, calendar, daily, monthly_sales_snapshot(daily)


def test_fact_rows_and_measures(tables):
    facts = tables[0]
    assert facts.columns == SALES_FACTS.names
    rows = {(r.order_num, r.line_item_num): r for r in facts.collect()}
    assert facts.count() == 6
    assert rows[(1, 1)].net_sales == D("94.50")
    assert rows[(1, 2)].is_returned == 1 and rows[(1, 2)].net_sales == D("0.00")
    assert rows[(1, 3)].is_returned == 0 and rows[(1, 3)].is_fulfilled == 0
    r = rows[(2, 1)]
    assert r.net_sales == D("1.46")
    assert (r.customer_key, r.part_key, r.order_date_key, r.receipt_date_key) == (-1, -1, -1, -1)
    assert rows[(2, 2)].net_sales is None
    assert rows[(1, 1)].order_date_key == 19950101 and rows[(1, 1)].receipt_date_key == 19950107


def test_daily_snapshot(tables):
    _, calendar, daily, _ = tables
    assert daily.columns == DAILY_SALES_SNAPSHOT.names
    rows = {(r.receipt_date_key, r.customer_key, r.part_key): r for r in daily.collect()}
    # 31 calendar days plus the unknown day; Jan 7 has sales for two parts, the unknown day has one
    assert len(rows) == 30 + 2 + 1
    r = rows[(19950107, 7, 10)]
    assert (r.num_parts, r.gross_sales, r.net_sales) == (D("4.00"), D("200.00"), D("189.00"))
    r = rows[(19950107, 7, 11)]
    assert (r.num_parts_returned, r.sales_returned, r.gross_sales) == (D("1.00"), D("50.00"), D("60.00"))
    assert rows[(-1, -1, -1)].net_sales == D("1.46")
    assert rows[(19950102, -1, -1)].gross_sales == 0
    # the 1999 receipt is outside the calendar and dropped
    assert not any(k[0] == 19990503 for k in rows)
    assert daily.where(F.greatest(*[F.col(c).isNull() for c in daily.columns])).count() == 0


def test_monthly_snapshot(tables):
    monthly = tables[3]
    assert monthly.columns == MONTHLY_SALES_SNAPSHOT.names
    rows = {(r.reciept_month_key, r.customer_key, r.part_key): r for r in monthly.collect()}
    assert set(rows) == {(199501, -1, -1), (199501, 7, 10), (199501, 7, 11), (-1, -1, -1)}
    assert rows[(199501, -1, -1)].net_sales == 0


def test_calendar_attributes(spark):
    cal = {r.key: r for r in date_dim(spark).collect()}
    assert len(cal) == 2558
    jan1 = cal[19930101]
    assert (jan1.week_of_year, jan1.year, jan1.day_of_week_name, jan1.day_of_week, jan1.is_weekend) == (
        53, 1993, "Friday", 6, False)
    assert cal[19920104].is_weekend and cal[19920104].month_name == "January"
    assert cal[-1].day_of_week_name == "unknown day of week" and cal[-1].date is None


def test_reversed_calendar_is_rejected(spark):
    with pytest.raises(ValueError):
        date_dim(spark, d(1999, 1, 1), d(1998, 1, 1))


def test_snapshot_equals_outer_join_form(spark, sf001):
    from starloom.operators.facts import default_unknown_keys
    from starloom.operators.snapshots import join_date_spine
    from starloom.plans.warehouse import MEASURES, Sources, snapshot_measures

    src = Sources(spark, sf001)
    facts = src.sales_facts()
    joined = join_date_spine(facts, src.date_dim(), "receipt_date_key")
    direct = default_unknown_keys(joined, ["customer_key", "part_key"]).groupBy(
        "receipt_date_key", "customer_key", "part_key").agg(*[e.alias(n) for n, e in snapshot_measures().items()])
    cols = ["receipt_date_key", "customer_key", "part_key", *MEASURES]
    assert sorted(direct.select(*cols).collect()) == sorted(src.daily_sales_snapshot(facts).select(*cols).collect())
