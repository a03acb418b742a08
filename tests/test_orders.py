"""Order reports and their operators on small made-up rows, and the sketches against exact counts."""

import datetime as dt
import itertools
import random
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from starloom.operators.baskets import item_pairs
from starloom.operators.levels import interval_changes, running_levels
from starloom.operators.ranking import count_below
from starloom.plans import orders
from tests.oracle import duck


def test_pairs_of_a_huge_basket_go_to_many_tasks(spark):
    rng = random.Random(2)
    baskets = {0: range(1500), **{k: rng.sample(range(40), rng.randint(1, 9)) for k in range(1, 80)}}
    items = spark.createDataFrame([(b, i) for b, own in baskets.items() for i in own], "basket int, item int")
    want = Counter(p for own in baskets.values() for p in itertools.combinations(sorted(own), 2))
    found = item_pairs(items, "basket", "item", share=100).collect()
    assert {(r.first, r.second): r.together for r in found} == want and len(found) == len(want)
    dealt = item_pairs(items.where("basket = 0"), "basket", "item", share=100)
    assert dealt.count() == 1500 * 1499 // 2


def test_counting_strictly_smaller_values(spark):
    values = [random.Random(3).choice([1, 2, 2, 5, 9]) for _ in range(300)]
    df = spark.createDataFrame(list(enumerate(values)), "id int, v int")
    for descending in (False, True):
        found = {r.id: r.below for r in count_below(df, "v", "below", descending).collect()}
        assert found == {k: sum((o > v) if descending else (o < v) for o in values) for k, v in enumerate(values)}


def test_levels_equal_listing_every_day(spark):
    rows = [(1, 3, 10), (2, 2, 99), (3, 1, 99), (1, 9, None), (None, 4, 7), (4, None, 7), (3, 4, 5)]
    df = spark.createDataFrame(rows, "a int, b int, worth int")
    changes = interval_changes(df, F.col("a"), F.col("b"), {"open": F.lit(1), "worth": F.col("worth")})
    found = running_levels(spark.range(10).withColumnRenamed("id", "day"), "day", [changes]).collect()
    held = lambda d: [w for a, b, w in rows if a is not None and b is not None and a <= d < b]
    assert {r.day: (r.open, r.worth) for r in found} == {d: (len(held(d)), sum(w or 0 for w in held(d))) for d in range(10)}


def tables(spark, tmp_path, headers, lines):
    """Made-up orders ``(key, customer, date, total)`` and lines ``(order, number, part, price, ship, receipt)``."""
    at = dt.datetime(1995, 1, 1)
    spark.createDataFrame([(*h, at) for h in headers], "o_orderkey long, o_custkey long, o_orderdate date, o_totalprice decimal(15,2), ingested_at timestamp_ntz").write.parquet(f"{tmp_path}/order_header.parquet")
    df = spark.createDataFrame([(*row, at) for row in lines], "l_orderkey long, l_linenumber int, l_partkey long, price int, l_shipdate date, l_receiptdate date, ingested_at timestamp_ntz")
    money = {c: F.lit(v).cast("decimal(15,2)") for c, v in (("l_quantity", 1), ("l_discount", 0), ("l_tax", 0))}
    df.withColumns({**money, "l_extendedprice": F.col("price").cast("decimal(15,2)"), "l_returnflag": F.lit("N"), "l_linestatus": F.lit("F"),
                    "l_commitdate": F.col("l_shipdate"), "l_comment": F.lit(None).cast("string")}).drop("price").write.parquet(f"{tmp_path}/order_line.parquet")
    return str(tmp_path)


def test_a_pause_of_thirty_one_days_ends_a_phase(spark, tmp_path):
    day = lambda k: dt.date(1995, 1, 1) + dt.timedelta(days=k)
    headers = [(k, 7, day(d), None) for k, d in enumerate([0, 30, 61, 61, 200])] + [(9, 8, day(0), None)]
    folder = tables(spark, tmp_path, headers, [(h[0], 1, 1, 10, None, None) for h in headers])
    found = sorted(map(tuple, orders.customer_buying_sessions(spark, folder).select("customer_key", "session", "orders", "days_since_previous").collect()))
    assert found == [(7, 1, 2, None), (7, 2, 2, 31), (7, 3, 1, 139), (8, 1, 1, None)]


def test_shares_add_up_to_the_total(spark, tmp_path):
    d = dt.date(1995, 1, 1)
    headers = [(1, 1, d, "10.00"), (2, 1, d, "-1.00"), (3, 1, d, None), (4, 1, d, "0.05")]
    prices = {1: [1, 1, 1], 2: [1, 1, 1], 3: [5], 4: [0, None, -3]}
    folder = tables(spark, tmp_path, [(k, c, day, total and Decimal(total)) for k, c, day, total in headers],
                    [(o, n, 1, p, d, d) for o, own in prices.items() for n, p in enumerate(own, 1)])
    found = {(r.order_num, r.line_item_num): r.allocated_total and str(r.allocated_total) for r in orders.allocate_order_totals(spark, folder).collect()}
    assert found == {(1, 1): "3.34", (1, 2): "3.33", (1, 3): "3.33", (2, 1): "-0.33", (2, 2): "-0.33", (2, 3): "-0.34", (3, 1): None,
                     (4, 1): "0.02", (4, 2): "0.02", (4, 3): "0.01"}


def test_brand_reach_is_within_three_percent(spark, sf001):
    from starloom.plans.reference_sql import reference_sql
    con = duck(sf001)
    for table in ("sales_facts", "parts_dim"):
        con.execute(f"CREATE TEMP TABLE {table} AS {reference_sql(table)}")
    exact = {}
    for kind, key in (("month", "m"), ("quarter", "m // 100 * 10 + (m % 100 + 2) // 3"), ("year", "m // 100")):
        sql = f"""SELECT CASE WHEN p.key IS NULL THEN 'unknown brand' ELSE p.brand END, '{kind}', {key}, COUNT(DISTINCT customer_key)
                  FROM (SELECT *, receipt_date_key // 100 AS m FROM sales_facts) f LEFT JOIN parts_dim p ON f.part_key = p.key
                  WHERE customer_key <> -1 AND receipt_date_key BETWEEN 19920101 AND 19981231 GROUP BY 1, 2, 3"""
        exact |= {r[:3]: r[3] for r in con.execute(sql).fetchall()}
    found = {tuple(r)[:3]: r.approx_customers for r in orders.brand_reach_by_period(spark, sf001).collect()}
    assert found.keys() == exact.keys() and all(abs(found[k] - n) <= 0.03 * n for k, n in exact.items())
