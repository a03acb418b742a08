"""The stored function of earlier reports: what it returns, and that calling it joins nothing again."""

import datetime as dt
from decimal import Decimal

from starloom.plans.known_sales import publish_known_sales

LINES = """l_orderkey bigint, l_linenumber int, l_partkey bigint, l_quantity decimal(18,2), l_extendedprice decimal(18,2),
    l_discount decimal(18,2), l_tax decimal(18,2), l_returnflag string, l_linestatus string, l_shipdate date, l_commitdate date,
    l_receiptdate date, l_comment string, ingested_at timestamp_ntz"""
HEADERS = "o_orderkey bigint, o_custkey bigint, o_orderdate date, ingested_at timestamp_ntz"


def day(n: int) -> dt.datetime:
    return dt.datetime(1995, 1, n)


def line(order: int, part: int, arrived: int, comment: str | None = None) -> tuple:
    return (order, 1, part, *map(Decimal, (1, 10, 0, 0)), "N", "O", None, None, None, comment, day(arrived))


def test_versions_are_known_from_their_arrival_to_the_next(spark, tmp_path):
    lines = [
        line(1, 10, 2), line(1, 10, 2), line(1, 11, 5),  # a copy, then a correction
        line(2, 20, 2), line(2, 21, 4, "a"), line(2, 21, 4, "b"), line(2, 22, 8),  # the second arrival contradicts itself
        line(3, 30, 2), line(3, 31, 4),  # the order arrives after the correction
    ]
    spark.createDataFrame(lines, LINES).write.parquet(f"{tmp_path}/order_line.parquet")
    headers = [(1, 7, None, day(1)), (2, None, None, day(3)), (3, 7, None, day(6))]
    spark.createDataFrame(headers, HEADERS).write.parquet(f"{tmp_path}/order_header.parquet")
    name = publish_known_sales(spark, str(tmp_path), f"{tmp_path}/warehouse", "known_sales_test")
    session = spark.newSession()
    session.sql("USE known_sales_test")

    def parts(n: int) -> list[int]:
        known = session.sql(f"SELECT part_key FROM {name}(TIMESTAMP_NTZ '{day(n)}')")
        assert "Exchange" not in known._jdf.queryExecution().executedPlan().toString()
        return sorted(r[0] for r in known.collect())

    assert [parts(n) for n in (2, 3, 4, 5, 6, 7, 9)] == [[], [10], [10, 20], [10], [11], [11, 31], [11, 22, 31]]
