"""The warehouse job: stored tables, rebuilds, stage order, write guards, SQL functions."""

import datetime as dt
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from starloom.functions import register_sql_functions
from starloom.operators.difference import in_changed_parts, row_changes
from starloom.plans import audits
from starloom.plans.refresh import refresh_warehouse
from starloom.plans.warehouse import DATE_DIM, Sources
from starloom.sources.store import Warehouse
from starloom.sources.tables import read_typed
from starloom.spec import ColumnSpec, TableSpec


def test_not_null_guard_fails_the_write(spark):
    target = tempfile.mkdtemp(prefix="wh-")
    bad = spark.createDataFrame([(None,)], "key bigint").select(
        "key", *[F.lit(None).cast(c.type).alias(c.name) for c in DATE_DIM.columns[1:]])
    with pytest.raises(Exception, match="NULL in NOT NULL column date_dim.key"):
        Warehouse(spark, target).write(bad, DATE_DIM)


def test_sql_functions(spark):
    register_sql_functions(spark)
    row = spark.sql("SELECT date_key(DATE'1996-03-07') AS k, net_sales(1.50, 0.03, 0.00, 0) AS a, "
                    "net_sales(10.00, 0.10, 0.05, 1) AS b, net_sales(NULL, 0.10, 0.05, 1) AS c").first()
    assert (row.k, str(row.a), str(row.b), row.c) == (19960307, "1.46", "0.00", None)


def test_strict_cast_fails_instead_of_null(spark, tmp_path):
    path = str(tmp_path)
    # A made-up part row whose price does not fit DECIMAL(18,2).
    spark.createDataFrame([(1, "1e30")], "p_partkey bigint, p_retailprice string").selectExpr(
        "p_partkey", "CAST(p_retailprice AS DOUBLE) AS p_retailprice").write.parquet(f"{path}/part_catalog.parquet")
    with pytest.raises(Exception, match="does not fit"):
        read_typed(spark, path, "part_catalog", ["p_partkey", "p_retailprice"]).collect()
    with pytest.raises(ValueError, match="lacks columns"):
        read_typed(spark, path, "part_catalog", ["p_partkey", "p_name"])


def test_a_write_that_breaks_off_leaves_the_earlier_content(spark):
    target = tempfile.mkdtemp(prefix="wh-")
    wh, spec = Warehouse(spark, target, "broken"), TableSpec("counts", (ColumnSpec("n", "int", False),))
    rows = lambda *n: spark.createDataFrame([(k,) for k in n], "n int")
    wh.write(rows(1, 2), spec)
    held = wh.read(spec)
    # What is left of a write that was killed: files, but no sign of a commit.
    rows(7).write.parquet(f"{target}/counts/000001-killed")
    Path(f"{target}/counts/000001-killed/_SUCCESS").unlink()
    seen = lambda: (sorted(r.n for r in wh.read(spec).collect()), sorted(r.n for r in spark.newSession().table("broken.counts").collect()))
    assert seen() == ([1, 2], [1, 2])
    with pytest.raises(Exception, match="NULL in NOT NULL column"):
        wh.write(rows(3, None), spec)
    assert seen() == ([1, 2], [1, 2])
    wh.write(wh.read(spec).withColumn("n", F.col("n") + 10), spec)  # it may read what it replaces
    assert seen() == ([11, 12], [11, 12]) and sorted(r.n for r in held.collect()) == [1, 2] and len(wh.versions("counts")) == 2


def test_changed_rows_count_repeats(spark):
    before = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (3, "c")], "k int, v string")
    after = spark.createDataFrame([(1, "a"), (1, "a"), (1, "a"), (2, None), (3, "d")], "k int, v string")
    assert tuple(row_changes(before, after).first()) == (4, 2, 1, 5)
    assert tuple(row_changes(before.limit(0), after.limit(0)).first()) == (0, 0, 0, 0)


def test_changes_are_looked_for_in_changed_periods_only(spark):
    rows = [(day, n, None if n % 3 else "x") for day in (1, 2, None) for n in range(40)]
    before = spark.createDataFrame([*rows, (1, 0, "x")], "day int, n int, s string")
    after = spark.createDataFrame([*rows[1:], (2, 0, "x"), (None, 1, "y")], "day int, n int, s string")
    assert tuple(row_changes(before, after, "day").first()) == tuple(row_changes(before, after).first()) == (121, 2, 2, 121)
    assert tuple(row_changes(before, before, "day").first()) == (121, 0, 0, 121)


def test_months_of_a_snapshot_lie_together(spark, sf001):
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")
    try:
        src = Sources(spark, sf001)
        for snapshot, month in ((src.daily_sales_snapshot(), F.floor(F.col("receipt_date_key") / 100)),
                                (src.monthly_sales_snapshot(), F.col("reciept_month_key"))):
            sold = snapshot.where("customer_key <> -1")
            tasks = sold.select(month.alias("month"), F.spark_partition_id().alias("task")).distinct().groupBy("month").count()
            assert tasks.agg(F.max("count")).first()[0] == 1
    finally:
        spark.conf.set(coalesce, "true")


def test_refreshing_again_changes_nothing(spark, sf0001):
    target = tempfile.mkdtemp(prefix="wh-")
    first = refresh_warehouse(spark, sf0001, target, database="again").collect()
    assert all(r.rows_before == 0 and r.rows_added == r.rows_after > 0 for r in first) and len(first) == 7
    second = refresh_warehouse(spark, sf0001, target, database="again").collect()
    assert all(r.rows_added == r.rows_removed == 0 and r.rows_before == r.rows_after for r in second)


def test_measures_do_not_depend_on_the_broadcast_limit(spark, sf0001, monkeypatch):
    from starloom.operators import joins
    from starloom.plans import reports
    expected = sorted(reports.weekend_sales_share(spark, sf0001).collect())
    monkeypatch.setattr(joins.broadcast_if_bounded, "__defaults__", (10,))
    assert sorted(reports.weekend_sales_share(spark, sf0001).collect()) == expected


def test_snapshot_audit_sees_differences_that_cancel_out(spark):
    columns = "reciept_month_key long, customer_key long, part_key long, num_parts int, num_parts_returned int, gross_sales int, sales_returned int, net_sales int"
    stored = [(199801, 1, 1, 1, 0, 5, 0, 5), (199801, 2, 1, 1, 0, 7, 0, 7), (199802, 1, 1, 1, 0, 5, 0, 5)]
    rebuilt = [(199801, 1, 1, 1, 0, 7, 0, 7), (199801, 2, 1, 1, 0, 5, 0, 5), (199802, 1, 1, 1, 0, 5, 0, 5), (-1, 1, 1, 1, 0, 3, 0, 3)]
    found = audits.audit_snapshot_months(*[spark.createDataFrame(r, columns) for r in (stored, rebuilt)]).collect()
    assert sorted(map(tuple, found)) == [(-1, 0, 1, 1, 3, False), (199801, 2, 2, 2, 0, False), (199802, 1, 1, 0, 0, True)]


def test_equal_months_are_not_compared_row_by_row(spark):
    rows = [(month, customer, 5, before) for month in (199801, 199802) for customer in range(50) for before in (0, 1)]
    changed = [(199802, 7, 6, 0), (199802, 7, 4, 1)]
    both = spark.createDataFrame(rows + changed, "month long, customer long, sales long, __before int")
    compared = in_changed_parts(both, "month").collect()
    assert {r.month for r in compared} == {199802} and {(199802, 7, 6, 0), (199802, 7, 4, 1)} <= set(map(tuple, compared))
