"""The order snapshot doesn't depend on how its lines are split into batches."""

import datetime as dt
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from starloom.plans.fulfilment import FulfilmentStore
from starloom.sources.tables import SOURCE_SCHEMAS, read_typed


def test_batches_and_a_reopened_store_equal_one_merge(spark, sf0001, tmp_path):
    lines, headers = read_typed(spark, sf0001, "order_line"), read_typed(spark, sf0001, "order_header")
    once = FulfilmentStore(spark, f"{tmp_path}/once").merge(lines, headers)
    part = F.pmod(F.xxhash64("l_orderkey", "ingested_at"), F.lit(3))
    known = headers.where(F.col("o_orderkey") % 2 == 0)
    for number, orders in enumerate((known, known, headers)):
        split = FulfilmentStore(spark, f"{tmp_path}/split").merge(lines.where(part == number), orders)
    # The last batch is sent again.
    split = FulfilmentStore(spark, f"{tmp_path}/split").merge(lines.where(part == 2), headers)
    assert Counter(split.collect()) == Counter(once.collect())
    assert once.count() == headers.count()
    assert once.where("lines = 0 and first_ship_date_key = -1 and days_to_ship is null").count() > 0


def test_a_merge_combines_only_the_lines_of_its_orders(spark, tmp_path):
    first, later = dt.datetime(1995, 1, 1), dt.datetime(1995, 3, 1)
    day, price = dt.date(1995, 1, 2), Decimal("10.00")

    def line(order, number, comment, arrived):
        return (order, number, 7, price, price, Decimal("0.00"), Decimal("0.00"), "N", "F", day, day, day, comment, arrived)

    schema = ", ".join(f"{c} {t}" for c, t in SOURCE_SCHEMAS["order_line"].items())
    # Made up for the test: two rows of line (2, 1) differ in nothing but the comment, so neither counts.
    old = spark.createDataFrame([line(1, 1, "a", first), line(2, 1, "a", first), line(2, 1, None, first), line(2, 2, "a", first)], schema)
    new = spark.createDataFrame([line(1, 2, "b", later)], schema)
    headers = spark.createDataFrame([(1, 5, day), (2, 5, day)], "o_orderkey bigint, o_custkey bigint, o_orderdate date")
    store = FulfilmentStore(spark, str(tmp_path))
    store.merge(old, headers)
    merged = store.merge(new, headers)
    assert sorted((r.order_num, r.lines) for r in merged.collect()) == [(1, 2), (2, 1)]
    state = store.lines.state(headers.where("o_orderkey = 1").select("o_orderkey"))
    assert sorted((r.l_orderkey, r.l_linenumber) for r in state.collect()) == [(1, 1), (1, 2)]
    assert "l_comment" not in state.schema["__hi"].dataType["row"].dataType.names
    assert [r.o_orderkey for r in spark.read.parquet(f"{tmp_path}/changed").collect()] == [1]
