"""Alerts for orders of which nothing has arrived 90 days after the order date.

Time is arrival time.  Each micro-batch stores what it tells of its orders, one row per order, and moves the
time on to its latest arrival.  The orders that have fallen due by then without a line raise their alerts,
whether anything arrives for them or not.  The first line that comes after an alert completes it.  All writes
are keyed by batch id, so a replay raises the same alerts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.times import epoch_micros
from .sources import run_to_end, stream_extract

DUE_DAYS = 90


class OverdueOrders:
    """What is known of each order, by the batch that told it, and the alerts raised, under ``root``.

    Times are microseconds since 1970.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _batch_dir(self, part: str, batch_id: int) -> str:
        return f"{self.root}/{part}/batch={batch_id:09d}"

    def follow(self, events: DataFrame, batch_id: int) -> None:
        """Store the batch's headers and lines, and the alerts that it raises or completes."""
        told = events.groupBy("order_num").agg(
            F.max("customer_key").alias("customer_key"), F.max("due").alias("due"),
            F.min(F.when(~F.col("is_header"), F.col("arrived"))).alias("first_line"), F.max("arrived").alias("latest"))
        told.write.mode("overwrite").parquet(self._batch_dir("orders", batch_id))
        known = self.spark.read.parquet(f"{self.root}/orders").where(F.col("batch") <= batch_id)
        earlier = lambda c: F.when(F.col("batch") < batch_id, F.col(c))
        now, before = known.agg(F.max("latest"), F.max(earlier("latest"))).first()
        orders = known.groupBy("order_num").agg(
            F.max("customer_key").alias("customer_key"), F.max("due").alias("due"), F.min("first_line").alias("first_line"),
            F.max(earlier("due")).alias("due_before"), F.min(earlier("first_line")).alias("line_before"))

        def overdue(due: str, line: str, time: int | None):
            late = (F.col(due) <= F.lit(time).cast("long")) & (F.col(line).isNull() | (F.col(line) >= F.col(due)))
            return F.coalesce(late, F.lit(False))

        raised = overdue("due_before", "line_before", before)
        news = F.when(raised, ~F.col("first_line").eqNullSafe(F.col("line_before"))).otherwise(overdue("due", "first_line", now))
        orders.where(news).select("order_num", "customer_key", "due", "first_line").write.mode("overwrite").parquet(
            self._batch_dir("alerts", batch_id))


def stream_overdue_orders(spark: SparkSession, landing_dir: str, root: str, checkpoint: str, max_files: int = 1) -> DataFrame:
    """Follow the landed headers and lines to their end and return all alerts so far.

    Orders without a date never fall due.  An alert is withdrawn if a line that had arrived in time turns up
    in a later batch.
    """
    headers = stream_extract(spark, landing_dir, "order_header", max_files)
    lines = stream_extract(spark, landing_dir, "order_line", max_files)
    arrived, none = epoch_micros("ingested_at"), F.lit(None).cast("long")
    due = F.greatest(epoch_micros(F.date_add("o_orderdate", DUE_DAYS).cast("timestamp_ntz")), arrived)
    events = headers.select(
        F.col("o_orderkey").alias("order_num"), F.lit(True).alias("is_header"), F.coalesce("o_custkey", F.lit(-1)).cast("long").alias("customer_key"),
        F.when(F.col("o_orderdate").isNotNull(), due).alias("due"), arrived.alias("arrived")).union(
        lines.select("l_orderkey", F.lit(False), none, none, arrived))
    run_to_end(events.writeStream.foreachBatch(OverdueOrders(spark, root).follow), checkpoint)
    return overdue_orders(spark, root)


def overdue_orders(spark: SparkSession, root: str) -> DataFrame:
    """The stored alerts, one row per overdue order; ``first_line_at`` is NULL while nothing has arrived."""
    time = lambda c: F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00")) + F.make_dt_interval(secs=F.col(c).cast("decimal(38,6)") / 1000000)
    alerts = spark.read.parquet(f"{root.rstrip('/')}/alerts").groupBy("order_num", "customer_key", "due").agg(F.min("first_line").alias("first_line"))
    # An alert with a line from before its due time is withdrawn.
    kept = alerts.where("first_line IS NULL OR first_line >= due")
    return kept.select("order_num", "customer_key", time("due").alias("due_at"), time("first_line").alias("first_line_at"))
