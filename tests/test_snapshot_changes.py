"""The ledger of snapshot changes on made-up arrivals, against rebuilding the snapshot."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from starloom.plans.fact_merge import merge_lines, winning_lines
from starloom.plans.snapshot_changes import SnapshotLedger, arrival_changes
from starloom.plans.warehouse import MEASURES, daily_sales_snapshot, date_dim, monthly_sales_snapshot, sales_facts
from tests.test_streaming import T, frame, header, line

DAY = dt.date(1995, 1, 9)
# A late header, a correction, a contradiction that is settled later, a copy, and a receipt that moves to another month.
LINES = [
    line(1, 1, "2", DAY, T(1995, 1, 10)), line(1, 1, "2", DAY, T(1995, 2, 3)), line(1, 1, "5", DAY, T(1995, 3, 3)),
    line(2, 1, "3", DAY, T(1995, 1, 11)), line(2, 1, "4", DAY, T(1995, 2, 1)),
    line(3, 1, "1", DAY, T(1995, 2, 5)), line(3, 1, "7", DAY, T(1995, 2, 5)), line(3, 1, "7", DAY, T(1995, 4, 1), "R"),
    line(4, 1, "2", DAY, T(1995, 2, 5)), line(4, 1, "2", dt.date(1995, 3, 1), T(1995, 4, 5)),
    line(4, 2, "2", dt.date(2095, 3, 1), T(1995, 4, 5)), {**line(4, 3, "2", DAY, T(1995, 4, 5)), "l_receiptdate": None},
]
HEADERS = [header(1, 7, DAY, T(1995, 1, 1)), header(2, 8, DAY, T(1995, 3, 9)), header(3, None, DAY, T(1995, 1, 2)), header(4, 7, None, T(1995, 2, 2))]
MONTHS = [199501, 199502, 199503, 199504]


@pytest.fixture(scope="module")
def arrivals(spark):
    return frame(spark, "order_line", LINES).checkpoint(), frame(spark, "order_header", HEADERS).checkpoint()


def rebuilt(spark, arrivals, month):
    """The snapshot from all that had arrived by the end of a month, without the rows of zeros."""
    known = [df.where((F.year("ingested_at") * 100 + F.month("ingested_at")) <= month) for df in arrivals]
    facts = sales_facts(winning_lines(merge_lines(None, known[0])), known[1])
    monthly = monthly_sales_snapshot(daily_sales_snapshot(facts, date_dim(spark), 2558))
    return sorted(tuple(r) for r in monthly.collect() if any(r[m] != D(0) for m in MEASURES))


def test_every_month_equals_a_rebuild_and_replays_change_nothing(spark, arrivals, tmp_path):
    whole = SnapshotLedger(spark, str(tmp_path / "whole"))
    whole.post(arrival_changes(*arrivals))
    steps = SnapshotLedger(spark, str(tmp_path / "steps"))
    for month in [*MONTHS, 199502]:
        known = [df.where((F.year("ingested_at") * 100 + F.month("ingested_at")) <= month) for df in arrivals]
        steps.post(arrival_changes(*known, since=month))
    assert sorted(steps.changes().collect()) == sorted(whole.changes().collect())
    for month in MONTHS:
        assert sorted(map(tuple, whole.snapshot(month).collect())) == rebuilt(spark, arrivals, month)
    assert {r.arrival_month_key for r in whole.changes().where("customer_key = 7 AND receipt_month_key = 199501").collect()} == {199501, 199502, 199503, 199504}
