"""Generic operators against plain single-task windows and brute force."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from starloom.operators import snapshots
from starloom.operators.audit import repeated_keys
from starloom.operators.facts import derive_measures, status_flags
from starloom.operators.ranking import global_rank, top_k
from starloom.operators.sequence import forward_fill, lead_and_ordinal
from starloom.operators.snapshots import order_by_grain, sum_by_grain


def made_up_events(spark, n=400, seed=5):
    rnd = random.Random(seed)
    rows = []
    for seq in rnd.sample(range(10_000), n):
        key = 0 if rnd.random() < 0.4 else rnd.randint(1, 20)  # key 0 holds 40% of rows
        rows.append((key, seq, rnd.choice([None, 1, 2, 3]), rnd.random() < 0.7))
    return spark.createDataFrame(rows, "k bigint, seq bigint, v int, counted boolean")


def test_lead_and_ordinal_match_plain_window(spark):
    df = made_up_events(spark)
    got = lead_and_ordinal(df, "k", "seq", ["v", "seq"], counted=F.col("counted"), chunks=7)
    w = Window.partitionBy("k").orderBy("seq")
    want = df.select("k", "seq", F.lead("v").over(w).alias("next_v"), F.lead("seq").over(w).alias("next_seq"),
                     F.sum(F.when(F.col("counted"), 1).otherwise(0)).over(w.rowsBetween(Window.unboundedPreceding, 0))
                     .cast("int").alias("ordinal"))
    cols = ["k", "seq", "next_v", "next_seq", "ordinal"]
    assert sorted(got.select(*cols).collect()) == sorted(want.select(*cols).collect())


def test_forward_fill_matches_plain_window(spark):
    df = made_up_events(spark, seed=9)
    got = forward_fill(df, "k", "seq", "v", chunks=5, filled_name="f")
    w = Window.partitionBy("k").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("f", F.last("v", ignorenulls=True).over(w))
    assert sorted(got.select("k", "seq", "f").collect()) == sorted(want.select("k", "seq", "f").collect())


def test_global_rank_matches_plain_window(spark):
    rnd = random.Random(2)
    rows = [(i, rnd.choice([1, 2, 2, 3, 5, 8])) for i in range(300)]  # many ties
    df = spark.createDataFrame(rows, "id bigint, x bigint")
    order = [F.col("x").desc(), F.col("id").asc()]
    got = global_rank(df, order, "x", partitions=6, running_name="run", total_name="tot")
    w = Window.orderBy(*order)
    want = df.select("id", F.row_number().over(w).cast("bigint").alias("rank"),
                     F.sum("x").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("run"))
    assert sorted(got.select("id", "rank", "run").collect()) == sorted(want.collect())
    assert {r.tot for r in got.select("tot").distinct().collect()} == {sum(x for _, x in rows)}


def test_top_k_keeps_first_k_per_group(spark):
    df = spark.createDataFrame([(g, i) for g in range(3) for i in range(g * 4)], "g int, i int")
    got = top_k(df, ["g"], [F.col("i").desc()], 3).collect()
    assert sorted((r.g, r.i, r.rank) for r in got) == [
        (1, 1, 3), (1, 2, 2), (1, 3, 1), (2, 5, 3), (2, 6, 2), (2, 7, 1)]


def test_hot_key_is_split_across_chunks(spark):
    from starloom.operators.sequence import _chunked

    df = made_up_events(spark, n=2000, seed=13)
    hot = df.where("k = 0").count()
    sizes = [r["count"] for r in _chunked(df, "seq", 16).where("k = 0").groupBy("__chunk").count().collect()]
    assert len(sizes) >= 12 and max(sizes) <= hot / 4


def test_flags_take_exact_codes_and_measures_keep_all_columns(spark):
    df = spark.createDataFrame([("F", 2), ("f", 3), (" F", 4), (None, 5)], "status string, n int")
    found = derive_measures(status_flags(df, {"done": ("status", "F")}), {"twice": F.col("n") * 2})
    assert found.columns == ["status", "n", "done", "twice"]
    assert sorted((r.n, r.done, r.twice) for r in found.collect()) == [(2, 1, 4), (3, 0, 6), (4, 0, 8), (5, 0, 10)]


def test_sums_by_grain_are_zero_without_values_and_come_in_order(spark):
    df = spark.createDataFrame([(2, 1, 5), (-1, 1, None), (2, 1, None), (2, 0, 7)], "day int, part int, n int")
    found = order_by_grain(sum_by_grain(df, ["day", "part"], ["n"]), ["day", "part"])
    assert list(map(tuple, found.collect())) == [(-1, 1, 0), (2, 0, 7), (2, 1, 5)]
    per_task = order_by_grain(df.repartition(2, "day"), ["day", "part"], per_file=True).withColumn("task", F.spark_partition_id()).collect()
    assert [tuple(r)[:2] for r in per_task if r.day == 2] == [(2, 0), (2, 1), (2, 1)]


def test_keys_are_counted_in_all_shuffle_partitions(spark):
    keys = spark.createDataFrame([(1, None), (1, None), (1, 2), (3, 4), (3, 4), (3, 4)], "a int, b int")
    repeats = repeated_keys(keys, ["a", "b"])
    assert sorted(map(tuple, repeats.collect())) == [(1, None, 2), (3, 4, 3)]
    assert repeats.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_long_periods_are_dealt_over_enough_tasks(spark, monkeypatch):
    monkeypatch.setattr(snapshots, "ROWS_A_TASK", 1000)
    days = F.when(F.col("id") % 10 == 0, 19980102 + F.col("id") % 7 * 100).otherwise(19980101)
    daily = spark.range(20_000).select(days.alias("day"), F.col("id").alias("customer"), F.lit(1).alias("sales"))
    monthly = snapshots.rollup_period(daily, F.floor(F.col("day") / 100), "month", ["customer"], ["sales"], 20_000)
    tasks = monthly.groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) >= 18 and max(t["count"] for t in tasks) < 2000 and sum(t["count"] for t in tasks) == 20_000
