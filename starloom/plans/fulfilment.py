"""An accumulating snapshot of orders: one row per order, with its milestones so far.

The row of an order is updated as its lines arrive, are corrected or arrive again.  Current lines
come from the merge state of the line fact, so any split of the arrivals into batches gives the
same snapshot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import date_key
from ..functions.money import net_sales
from ..operators.facts import default_unknown_key, status_flag
from ..session import run_dir
from ..sources.store import latest_version
from ..sources.tables import read_typed
from ..spec import ColumnSpec as C
from ..spec import TableSpec, conform
from .fact_merge import FactUpsert, winning_lines
from .warehouse import DEFAULT_END, DEFAULT_START, store_table

ORDER_FULFILMENT = TableSpec(
    "order_fulfilment_snapshot",
    (C("order_num", "bigint", False), C("customer_key", "bigint", False), C("order_date_key", "bigint", False),
     C("first_ship_date_key", "bigint", False), C("last_ship_date_key", "bigint", False), C("last_receipt_date_key", "bigint", False),
     C("lines", "bigint", False), C("fulfilled_lines", "bigint", False), C("returned_lines", "bigint", False),
     C("late_lines", "bigint", False), C("net_sales", "decimal(38,2)", False), C("days_to_ship", "int"), C("days_to_receive", "int")),
    primary_key=("order_num",),
    foreign_keys=(("customer_key", "customers_dim"), ("order_date_key", "date_dim"), ("first_ship_date_key", "date_dim"),
                  ("last_ship_date_key", "date_dim"), ("last_receipt_date_key", "date_dim")),
)
#: The columns of a line that tell its version and from which milestones are worked out.
LINE_COLUMNS = ["l_orderkey", "l_linenumber", "l_extendedprice", "l_discount", "l_tax", "l_linestatus", "l_returnflag",
                "l_shipdate", "l_commitdate", "l_receiptdate", "ingested_at"]
#: Arrivals of so many last days are merged into the snapshot of all earlier ones.
UPDATE_DAYS = 30


def _in_calendar(day: str) -> Column:
    """The date, or NULL for one outside the calendar, such as a placeholder or a typing error."""
    return F.when(F.col(day).between(F.lit(DEFAULT_START), F.lit(DEFAULT_END)), F.col(day))


def order_milestones(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """A row for every order of ``headers``, from its current ``lines``; zeros and -1 without any.

    Lines are added up per order before they meet the headers, so the join is on a key that the
    aggregation has shuffled already.
    """
    money = {c: F.col(f"l_{c}").cast("decimal(18,2)") for c in ("extendedprice", "discount", "tax")}
    dated = lines.select(
        F.col("l_orderkey").alias("o_orderkey"), *[c.alias(name) for name, c in money.items()],
        status_flag("l_linestatus", "F").alias("is_fulfilled"), status_flag("l_returnflag", "R").alias("is_returned"),
        *[_in_calendar(f"l_{c}date").alias(c) for c in ("ship", "commit", "receipt")])
    per_order = dated.withColumn("net", net_sales("extendedprice", "discount", "tax", "is_returned")).groupBy("o_orderkey").agg(
        F.min("ship").alias("first_ship"), F.max("ship").alias("last_ship"), F.max("receipt").alias("last_receipt"),
        F.count("*").alias("lines"), F.sum("is_fulfilled").alias("fulfilled_lines"), F.sum("is_returned").alias("returned_lines"),
        F.count_if(F.col("receipt") > F.col("commit")).alias("late_lines"), F.sum("net").alias("net_sales"))
    orders = headers.select("o_orderkey", "o_custkey", _in_calendar("o_orderdate").alias("ordered")).join(per_order, "o_orderkey", "left")
    return conform(orders.select(
        F.col("o_orderkey").alias("order_num"), default_unknown_key(F.col("o_custkey").cast("bigint")).alias("customer_key"),
        default_unknown_key(date_key("ordered")).alias("order_date_key"),
        *[default_unknown_key(date_key(c)).alias(f"{c}_date_key") for c in ("first_ship", "last_ship", "last_receipt")],
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("lines", "fulfilled_lines", "returned_lines", "late_lines", "net_sales")],
        F.datediff("first_ship", "ordered").alias("days_to_ship"), F.datediff("last_receipt", "ordered").alias("days_to_receive"),
    ), ORDER_FULFILMENT)


def without_texts(lines: DataFrame) -> DataFrame:
    """``lines`` with a hash in place of the columns that milestones don't need, such as comments.

    Versions of a line that differ only in those columns still differ.
    """
    others = [c for c in lines.columns if c not in LINE_COLUMNS]
    return lines.select(*LINE_COLUMNS, F.xxhash64(*others, *[F.col(c).isNull() for c in others]).alias("others"))


class FulfilmentStore:
    """The snapshot and the merge state of its lines under ``root``.

    A merge works out only the orders that it touches and copies the others.  The keys of these orders are
    stored first: Spark then knows how few they are, and finds their lines without a shuffle of all others.
    A merge that was broken off can be sent again, also after the store is reopened.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.lines = FactUpsert(spark, f"{self.root}/lines")
        stored = latest_version(spark, f"{self.root}/orders")
        self.version = -1 if stored is None else stored

    def snapshot(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/orders/v={self.version:06d}")

    def _stored(self, name: str, orders: DataFrame) -> DataFrame:
        """``orders`` of the merge at work, written and read again."""
        path = f"{self.root}/{name}/v={self.version + 1:06d}"
        orders.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def merge(self, lines: DataFrame, headers: DataFrame) -> DataFrame:
        """The snapshot after ``lines`` arrive; ``headers`` has all orders known by now."""
        self.lines.merge(without_texts(lines))
        if self.version < 0:
            merged = order_milestones(winning_lines(self.lines.state()), headers)
        else:
            touched = self._stored("touched", lines.select(F.col("l_orderkey").alias("order_num")).distinct())
            untouched = self.snapshot().join(touched, "order_num", "left_anti")
            changed = self._stored("changed", headers.join(untouched, headers["o_orderkey"] == untouched["order_num"], "left_anti"))
            own = winning_lines(self.lines.state(changed.select("o_orderkey")))
            merged = untouched.unionByName(order_milestones(own, changed))
        merged.write.mode("overwrite").parquet(f"{self.root}/orders/v={self.version + 1:06d}")
        self.version += 1
        return self.snapshot()


def order_fulfilment_snapshot(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Every order's milestones from order to last receipt, stored.

    The snapshot of the earlier arrivals is updated with those of the last 30 days.
    """
    lines = read_typed(spark, source_dir, "order_line")
    headers = read_typed(spark, source_dir, "order_header", ["o_orderkey", "o_custkey", "o_orderdate"])
    arrived = F.to_date("ingested_at")
    latest = F.lit(lines.agg(F.max(arrived)).first()[0]).cast("date")
    recent = F.coalesce(arrived > F.date_sub(latest, UPDATE_DAYS), F.lit(False))
    store = FulfilmentStore(spark, run_dir(spark, "order-fulfilment"))
    store.merge(lines.where(~recent), headers)
    return store_table(spark, store.merge(lines.where(recent), headers), ORDER_FULFILMENT, target)
