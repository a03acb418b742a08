"""Change-feed merges against a brute-force, one change at a time replay."""

import datetime as dt
import random
from decimal import Decimal as D

from pyspark.sql import functions as F

from starloom.functions.times import ntz
from starloom.operators.changes import (
    current_records,
    initial_state,
    merge_current_state,
    quarantine_changes,
    valid_changes,
    version_history,
)
from starloom.plans import fact_merge
from starloom.plans.customers import customer_change_quarantine, customers_history_scd2
from starloom.plans.fact_merge import conflicting_keys, merge_lines, winning_lines
from starloom.sources.store import Warehouse
from starloom.sources.tables import read_typed

ATTRS = ["c_name", "c_nationkey"]
FEED = "change_seq bigint, c_custkey bigint, op string, changed_at timestamp_ntz, c_name string, c_nationkey int"
START = dt.datetime(1992, 1, 1)


def made_up_feed(seed=3, keys=6, n=60):
    """Random changes for a few keys (made up for the test), with replays and bad op codes."""
    rnd = random.Random(seed)
    rows, t = [], dt.datetime(1993, 1, 1)
    for seq in range(1, n + 1):
        t += dt.timedelta(hours=rnd.choice([0, 0, 5, 30]))  # some changes share a time
        op = rnd.choice(["I", "U", "U", "D", "X", None])
        key = rnd.choice([0, 0, 0] + list(range(1, keys)))  # key 0 is hot
        name = None if op == "D" else rnd.choice(["a", "b", None])
        rows.append((seq, key, op, t, name, None if op == "D" else rnd.randint(0, 3)))
    rows += rnd.sample(rows, 10)  # replays
    rnd.shuffle(rows)  # arrival order is not sequence order
    return rows


def brute_force(master, feed):
    state = {k: (name, nk, None) for k, name, nk in master}
    history = {k: [[START, None, name, nk]] for k, name, nk in master}
    seen = set()
    for seq, key, op, t, name, nk in sorted(feed, key=lambda r: r[0]):
        if op not in ("I", "U", "D") or seq in seen:
            continue
        seen.add(seq)
        versions = history.setdefault(key, [])
        if versions and versions[-1][1] is None and (key in state):
            versions[-1][1] = t
        if op == "D":
            state.pop(key, None)
        else:
            state[key] = (name, nk, seq)
            versions.append([t, None, name, nk])
    return state, history


def test_type1_and_type2_match_replay(spark):
    master = [(0, "m0", 1), (1, "m1", 2), (2, None, None)]
    feed = made_up_feed()
    want_state, want_hist = brute_force(master, feed)
    accounts = spark.createDataFrame(master, "c_custkey bigint, c_name string, c_nationkey int")
    changes = spark.createDataFrame(feed, FEED)

    state = merge_current_state(initial_state(accounts, "c_custkey", ATTRS), valid_changes(changes), "c_custkey", ATTRS)
    got = {r.c_custkey: (r.c_name, r.c_nationkey, r.last_change_seq) for r in current_records(state).collect()}
    assert got == want_state

    hist = version_history(accounts, valid_changes(changes), "c_custkey", ATTRS, ntz("1992-01-01 00:00:00"))
    got_hist = {}
    for r in hist.orderBy("c_custkey", "version").collect():
        got_hist.setdefault(r.c_custkey, []).append([r.valid_from, r.valid_to, r.c_name, r.c_nationkey])
        assert r.is_current == (r.valid_to is None)
    assert got_hist == {k: v for k, v in want_hist.items() if v}


def test_batches_replays_and_late_changes(spark):
    master = [(0, "m0", 1), (1, "m1", 2)]
    feed = made_up_feed(seed=11)
    want_state, _ = brute_force(master, feed)
    accounts = spark.createDataFrame(master, "c_custkey bigint, c_name string, c_nationkey int")
    state = initial_state(accounts, "c_custkey", ATTRS)
    # merge in three arrival batches, then the first batch again
    batches = [feed[:25], feed[25:50], feed[50:], feed[:25]]
    for b in batches:
        state = merge_current_state(state, valid_changes(spark.createDataFrame(b, FEED)), "c_custkey", ATTRS)
        state = state.checkpoint()
    got = {r.c_custkey: (r.c_name, r.c_nationkey, r.last_change_seq) for r in current_records(state).collect()}
    assert got == want_state


def test_quarantine_keeps_copies(spark):
    rows = [(1, 5, None, START, None, None), (2, 5, "x", START, None, None), (2, 5, "x", START, None, None),
            (3, 5, " I", START, None, None), (4, 5, "I", START, "a", 1)]
    q = quarantine_changes(spark.createDataFrame(rows, FEED), keep=["change_seq", "op"])
    assert sorted((r.change_seq, r.reason) for r in q.collect()) == [
        (1, "null op"), (2, "unknown op"), (2, "unknown op"), (3, "unknown op")]


LINE = "l_orderkey bigint, l_linenumber int, l_quantity decimal(18,2), l_comment string, ingested_at timestamp_ntz"


def test_fact_upsert_is_batch_independent(spark):
    t = dt.datetime(1995, 1, 1)
    rows = [
        (1, 1, D("1"), None, t), (1, 1, D("2"), None, t + dt.timedelta(days=2)),  # correction wins
        (1, 1, D("2"), None, t + dt.timedelta(days=2)),  # its exact copy counts once
        (1, 2, D("1"), "a", t), (1, 2, D("3"), "b", t),  # distinct rows tie: quarantined
        (2, 1, D("5"), None, t + dt.timedelta(days=1)), (2, None, D("5"), None, t),  # no line number
    ]
    once = merge_lines(None, spark.createDataFrame(rows, LINE))
    state = None
    for day in [rows[4:], rows[:2], rows[2:4], rows[:2]]:  # out of order, one batch repeated
        state = merge_lines(state, spark.createDataFrame(day, LINE)).checkpoint()
    for s in (once, state):
        won = sorted((r.l_orderkey, r.l_linenumber, r.l_quantity) for r in winning_lines(s).collect())
        assert won == [(1, 1, D("2")), (2, 1, D("5"))]
        assert [(r.l_orderkey, r.l_linenumber) for r in conflicting_keys(s).collect()] == [(1, 2)]


def test_reopened_stores_go_on_where_they_were(spark, sf0001, tmp_path):
    from starloom.plans.customers import CustomerStore, change_feed, customers_dim_upsert, opening_accounts
    feed = change_feed(spark, sf0001)
    store = CustomerStore(spark, str(tmp_path / "accounts"))
    store.initialize(opening_accounts(spark, sf0001))
    store.merge(feed.where("change_seq % 2 = 0"))
    reopened = CustomerStore(spark, str(tmp_path / "accounts")).merge(feed.where("change_seq % 2 = 1"))
    assert sorted(reopened.collect()) == sorted(customers_dim_upsert(spark, sf0001).collect())


def test_history_and_its_quarantine_are_stored(spark, sf001, tmp_path):
    history = customers_history_scd2(spark, sf001, str(tmp_path))
    wh = Warehouse(spark, str(tmp_path))
    assert wh.read("customers_history").count() == history.count() > 0
    assert wh.read("customers_history_quarantine").count() == customer_change_quarantine(spark, sf001).count() > 0


def test_segments_of_a_merge_state_are_folded(spark, sf0001, tmp_path, monkeypatch):
    monkeypatch.setattr(fact_merge, "SEGMENTS", 2)
    lines = read_typed(spark, sf0001, "order_line")
    for part in (0, 1, 2, 1):  # one batch is sent again, and the store is reopened for each
        store = fact_merge.FactUpsert(spark, str(tmp_path / "split"))
        store.merge(lines.where(F.pmod(F.xxhash64("l_orderkey", "ingested_at"), F.lit(3)) == part))
    assert (store.version, store.folded) == (3, 3)
    once = merge_lines(None, lines)
    assert sorted(map(str, store.state().collect())) == sorted(map(str, once.collect()))


def test_stored_merge_state_has_no_second_copy_of_a_line(spark, sf0001, tmp_path):
    lines = read_typed(spark, sf0001, "order_line")
    store = fact_merge.FactUpsert(spark, str(tmp_path / "state"))
    store.merge(lines)
    doubled = spark.read.parquet(str(tmp_path / "state/segments")).where("__lo IS NOT NULL")
    assert doubled.count() == conflicting_keys(merge_lines(None, lines)).count()
