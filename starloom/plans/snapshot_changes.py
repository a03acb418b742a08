"""The monthly snapshot as a ledger of signed changes.

What the arrivals of a month change is posted as differences: a new line adds its sums, a corrected one
the difference to what it was, and a re-delivered copy nothing.  The snapshot after any month is the sum of
the changes up to it, so posting costs what changed, and systems that hold a copy can follow the changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import date_key, month_key
from ..functions.times import epoch_micros
from ..session import run_dir
from ..sources.tables import WAREHOUSE_COLUMNS, read_typed
from .warehouse import DEFAULT_END, DEFAULT_START, MEASURES, sales_facts

KEYS = ["receipt_month_key", "customer_key", "part_key"]
LINE = ["order_num", "line_item_num"]


def _month_of(arrived: str) -> Column:
    return (F.year(arrived) * 100 + F.month(arrived)).cast("long")


def arrival_changes(lines: DataFrame, headers: DataFrame, since: int | None = None, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """What each arrival month changes in the snapshot's sums, per receipt month, customer and part.

    At the end of a month a line counts as its latest arrival has it, if its order's header has arrived too.
    Lines whose latest arrivals contradict each other don't count, nor do receipts outside the calendar.
    With ``since`` (``yyyyMM``) only the changes of that and later months are worked out, from the lines of
    the orders that something arrived for.
    """
    if since is not None:
        late = lambda df, key: df.where(_month_of("ingested_at") >= since).select(F.col(key).alias("touched"))
        touched = late(lines, "l_orderkey").union(late(headers, "o_orderkey")).distinct()
        lines = lines.join(touched, lines["l_orderkey"] == touched["touched"], "left_semi")
    known = headers.select(F.col("o_orderkey").alias("l_orderkey"), F.col("ingested_at").alias("header_at"))
    # A line as delivered, since two versions are the same only if every column is.
    delivered = lines.withColumn("delivered", F.struct(*lines.columns))
    facts = sales_facts(delivered.join(known, "l_orderkey"), headers, keep=("ingested_at", "header_at", "delivered"))
    in_calendar = (F.col("receipt_date_key") == -1) | F.col("receipt_date_key").between(date_key(F.lit(start)), date_key(F.lit(end)))
    returned = F.col("is_returned")
    amounts = {"num_parts": F.col("num_parts"), "num_parts_returned": F.col("num_parts") * returned, "gross_sales": F.col("gross_sales"),
               "sales_returned": F.col("gross_sales") * returned, "net_sales": F.col("net_sales")}
    sums = F.struct(month_key("receipt_date_key").alias("receipt_month_key"), "customer_key", "part_key",
                    *[F.coalesce(v, F.lit(0)).cast("decimal(28,2)").alias(n) for n, v in amounts.items()])
    version = F.struct("delivered", F.when(in_calendar, sums).alias("sums"))
    at = epoch_micros("ingested_at")
    states = facts.groupBy(*LINE, F.greatest(_month_of("ingested_at"), _month_of("header_at")).alias("arrival_month_key")).agg(
        F.max(F.struct(at.alias("at"), version.alias("row"))).alias("high"), F.min(F.struct((-at).alias("at"), version.alias("row"))).alias("low"))
    now = F.when(F.col("high.row") == F.col("low.row"), F.col("high.row.sums"))
    # One row for each month in which something arrived for a line.
    order = Window.partitionBy(*LINE).orderBy("arrival_month_key")
    steps = states.select(*LINE, "arrival_month_key", now.alias("now")).withColumn("before", F.lag("now").over(order))
    signed = F.explode(F.array(F.struct(F.lit(1).alias("sign"), F.col("now").alias("sums")), F.struct(F.lit(-1).alias("sign"), F.col("before").alias("sums"))))
    posted = steps.select("arrival_month_key", signed.alias("change")).where("change.sums IS NOT NULL").groupBy(
        "arrival_month_key", *[F.col(f"change.sums.{k}").alias(k) for k in KEYS]).agg(
        *[F.sum(F.col(f"change.sums.{m}") * F.col("change.sign")).cast("decimal(38,2)").alias(f"{m}_change") for m in MEASURES])
    changed = posted.where(" OR ".join(f"{m}_change <> 0" for m in MEASURES))
    return changed if since is None else changed.where(F.col("arrival_month_key") >= since)


class SnapshotLedger:
    """Stored changes under ``root``, in a folder for each arrival month."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.path = spark, f"{root.rstrip('/')}/changes"

    def post(self, changes: DataFrame) -> None:
        """Add the changes of one or more arrival months; a month that was posted before is replaced."""
        (changes.hint("rebalance", "arrival_month_key").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("arrival_month_key").parquet(self.path))

    def changes(self) -> DataFrame:
        stored = self.spark.read.parquet(self.path)
        return stored.select(F.col("arrival_month_key").cast("long"), *KEYS, *[f"{m}_change" for m in MEASURES])

    def snapshot(self, until: int | None = None) -> DataFrame:
        """The sums after the arrivals of month ``until``, or of all; combinations that came to nothing are left out."""
        posted = self.changes() if until is None else self.changes().where(F.col("arrival_month_key") <= until)
        sums = posted.groupBy(*KEYS).agg(*[F.sum(f"{m}_change").cast("decimal(38,2)").alias(m) for m in MEASURES])
        return sums.where(" OR ".join(f"{m} <> 0" for m in MEASURES))


def snapshot_change_feed(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """All changes of the monthly snapshot by the month whose arrivals caused them, as stored."""
    lines = read_typed(spark, source_dir, "order_line")
    headers = read_typed(spark, source_dir, "order_header", [*WAREHOUSE_COLUMNS["order_header"], "ingested_at"])
    ledger = SnapshotLedger(spark, target or run_dir(spark, "snapshot-changes"))
    ledger.post(arrival_changes(lines, headers))
    return ledger.changes()
