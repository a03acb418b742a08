"""Streaming jobs on small made-up arrivals, stopped and restarted, against the batch build."""

import datetime as dt
import tempfile
from decimal import Decimal as D
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from starloom.operators.changes import current_records, initial_state, merge_current_state, valid_changes
from starloom.plans.customers import ATTRIBUTES, KEY
from starloom.plans.warehouse import (
    daily_sales_snapshot,
    date_dim,
    monthly_sales_snapshot,
    sales_facts,
)
from starloom.sources.tables import SOURCE_SCHEMAS
from starloom.streaming import customers, dedup, overdue, receipts

T = dt.datetime


def frame(spark, table, rows):
    """Rows given as dicts; the other columns of the extract are NULL."""
    schema = ", ".join(f"{c} {t}" for c, t in SOURCE_SCHEMAS[table].items())
    cols = list(SOURCE_SCHEMAS[table])
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], schema)


def line(order, number, qty, receipt, arrived, flag="N"):
    return {"l_orderkey": order, "l_linenumber": number, "l_partkey": 5, "l_quantity": D(qty),
            "l_extendedprice": D(qty) * 10, "l_discount": D("0.05"), "l_tax": D("0.01"), "l_returnflag": flag,
            "l_linestatus": "F", "l_shipdate": receipt - dt.timedelta(days=2), "l_commitdate": receipt,
            "l_receiptdate": receipt, "ingested_at": arrived}


def header(order, cust, day, arrived):
    return {"o_orderkey": order, "o_custkey": cust, "o_orderdate": day, "ingested_at": arrived}


# Made-up arrivals in three batches: a line before its header, a copy, an order that never comes.
ARRIVALS = [
    {"order_header": [header(1, 7, dt.date(1995, 1, 1), T(1995, 1, 1))],
     "order_line": [line(1, 1, "2", dt.date(1995, 1, 9), T(1995, 1, 10)),
                    line(2, 1, "3", dt.date(1995, 2, 9), T(1995, 1, 11))]},
    {"order_header": [header(2, 8, dt.date(1995, 1, 3), T(1995, 1, 12))],
     "order_line": [line(1, 1, "2", dt.date(1995, 1, 9), T(1995, 1, 10)),
                    line(2, 2, "1", dt.date(1995, 2, 1), T(1995, 6, 1), "R")]},
    {"order_header": [header(3, None, None, T(1995, 7, 1))],
     "order_line": [line(9, 1, "4", dt.date(1995, 3, 1), T(1995, 3, 2)),
                    {**line(3, 1, "1", dt.date(1995, 3, 1), T(1995, 7, 2)), "l_receiptdate": None}]},
]


def land(spark, landing, batch):
    for table, rows in batch.items():
        if rows:
            frame(spark, table, rows).coalesce(1).write.mode("append").parquet(f"{landing}/{table}")


def all_rows(spark, table):
    return frame(spark, table, [r for b in ARRIVALS for r in b.get(table, [])])


def run_in_phases(spark, run, arrivals=ARRIVALS):
    base = tempfile.mkdtemp(prefix="stream-")
    landing, checkpoint = f"{base}/landing", f"{base}/checkpoint"
    land(spark, landing, arrivals[0])
    run(landing, base, checkpoint)          # stop after the first arrivals
    for batch in arrivals[1:]:
        land(spark, landing, batch)
    return run(landing, base, checkpoint)   # restart from the saved progress


def batch_facts(spark):
    return sales_facts(all_rows(spark, "order_line"), all_rows(spark, "order_header"))


def test_dedup_keeps_each_distinct_row_once(spark):
    got = run_in_phases(spark, lambda l, b, c: dedup.stream_order_line_dedup(spark, l, f"{b}/out", c))
    assert sorted(got.collect()) == sorted(all_rows(spark, "order_line").distinct().collect())


def test_receipts_split_on_time_and_late(spark):
    root = {}

    def run(l, b, c):
        root["r"] = f"{b}/rc"
        return receipts.stream_daily_receipts(spark, l, root["r"], c)

    got = {r.receipt_date: (r.lines, r.num_parts, r.late_lines) for r in run_in_phases(spark, run).collect()}
    # 1995-02-01 was received on time by nothing: its one line came four months late
    assert got == {dt.date(1995, 1, 9): (2, D("4.00"), 0), dt.date(1995, 2, 9): (1, D("3.00"), 0),
                   dt.date(1995, 2, 1): (0, D("0.00"), 1), dt.date(1995, 3, 1): (1, D("4.00"), 0)}
    assert receipts.late_receipts(spark, root["r"]).count() == 2  # the late line and the undated one


def change(seq, key, op, at, name=None, arrived=None):
    return {"change_seq": seq, "c_custkey": key, "op": op, "changed_at": at, "c_name": name,
            "ingested_at": arrived or at}


@pytest.mark.parametrize("split", [1, 2])
def test_customer_upserts_equal_batch_merge(spark, split):
    # Made-up change feed: a late older change, a replay, a bad code, a delete then re-insert.
    feed = [change(1, 1, "U", T(1993, 1, 1), "a"), change(3, 1, "U", T(1993, 3, 1), "c"),
            change(2, 1, "U", T(1993, 2, 1), "b", arrived=T(1993, 4, 1)), change(3, 1, "U", T(1993, 3, 1), "c"),
            change(4, 2, "D", T(1993, 3, 2)), change(5, 2, "I", T(1993, 3, 3), "new"),
            change(6, 3, "x", T(1993, 3, 4), "bad"), change(7, 4, "D", T(1993, 3, 5))]
    arrivals = [{"customer_updates": feed[:split * 3]}, {"customer_updates": feed[split * 3:]}]
    accounts = spark.createDataFrame([(1, "m1", 1, None, None, None), (2, "m2", 2, None, None, None),
                                      (4, "m4", 4, None, None, None)],
                                     "c_custkey bigint, c_name string, c_nationkey int, c_address string, "
                                     "c_phone string, c_mktsegment string").withColumn(
        "c_acctbal", F.lit(None).cast("decimal(12,2)")).select(KEY, *ATTRIBUTES)
    got = run_in_phases(spark, lambda l, b, c: customers.stream_customer_upserts(spark, l, accounts, f"{b}/cu", c),
                        arrivals)
    want = current_records(merge_current_state(initial_state(accounts, KEY, ATTRIBUTES),
                                               valid_changes(frame(spark, "customer_updates", feed)), KEY, ATTRIBUTES))
    assert sorted(got.collect()) == sorted(want.select(*got.columns).collect())
    assert {(r.c_custkey, r.c_name, r.last_change_seq) for r in got.collect()} == {(1, "c", 3), (2, "new", 5)}


def test_overdue_orders_are_reported_once(spark):
    day, late = dt.date(1995, 1, 1), lambda k: T(1995, 4, 1) + dt.timedelta(days=k)  # order 1 falls due on 1 April
    arrivals = [
        {"order_header": [header(1, 7, day, T(1995, 1, 1)), header(2, None, day, T(1995, 1, 1)), header(3, 7, day, T(1995, 1, 1)), header(4, 7, None, T(1995, 1, 1))],
         "order_line": [line(2, 1, "1", day, late(-1)), line(5, 1, "1", day, T(1995, 1, 1))]},
        {"order_header": [header(5, 8, day, late(9)), header(6, 8, day, late(9)), header(7, 8, dt.date(1995, 3, 1), late(10))], "order_line": [line(3, 1, "1", day, late(0))]},
        {"order_header": [], "order_line": [line(1, 1, "1", day, late(20)), line(1, 2, "1", day, late(21)), line(9, 1, "1", day, late(21))]},
    ]
    found = run_in_phases(spark, lambda l, b, c: overdue.stream_overdue_orders(spark, l, f"{b}/overdue", c, 100), arrivals)
    assert sorted(map(tuple, found.collect())) == [(1, 7, late(0), late(20)), (3, 7, late(0), late(0)), (6, 8, late(9), None)]


def test_overdue_alert_is_withdrawn_when_a_timely_line_turns_up(spark):
    day = dt.date(1995, 1, 1)  # orders 1 and 2 fall due on 1 April
    arrivals = [
        {"order_header": [header(1, 7, day, T(1995, 1, 1)), header(2, 7, day, T(1995, 1, 1))], "order_line": [line(3, 1, "1", day, T(1995, 5, 1))]},
        {"order_header": [], "order_line": [line(1, 1, "1", day, T(1995, 3, 1))]},
    ]
    found = run_in_phases(spark, lambda l, b, c: overdue.stream_overdue_orders(spark, l, f"{b}/overdue", c, 100), arrivals)
    assert [tuple(r) for r in found.collect()] == [(2, 7, T(1995, 4, 1), None)]
