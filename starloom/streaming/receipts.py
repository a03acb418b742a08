"""Received lines per receipt day, counted as lines arrive, with late arrivals diverted.

A line with receipt date d is on time when it arrives before 00:00 of d + 30 days; later
lines, and lines without a receipt date, go to a late table.  Each micro-batch stores its
on-time partial sums per receipt day and its late lines under its batch id; the daily table is
the sum of the partials.  A day's on-time counts can only change through lines that arrive
before its deadline, so they are final once the deadline passes in arrival time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .sources import run_to_end, stream_extract

LATENESS_DAYS = 30


def on_time(receipt: str = "l_receiptdate", arrived: str = "ingested_at"):
    deadline = F.date_add(F.col(receipt), LATENESS_DAYS).cast("timestamp_ntz")
    return F.col(receipt).isNotNull() & (F.col(arrived) < deadline)


def stream_daily_receipts(spark: SparkSession, landing_dir: str, root: str, checkpoint: str, max_files: int = 1) -> DataFrame:
    root = root.rstrip("/")
    lines = stream_extract(spark, landing_dir, "order_line", max_files)

    def each(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("__on_time", on_time()).persist()
        late = batch.where(~F.col("__on_time")).drop("__on_time")
        late.write.mode("overwrite").parquet(f"{root}/late/batch={batch_id:09d}")
        partial = batch.groupBy(F.col("l_receiptdate").alias("receipt_date")).agg(
            F.count_if(F.col("__on_time")).alias("lines"),
            F.sum(F.when(F.col("__on_time"), F.col("l_quantity"))).alias("num_parts"),
            F.sum(F.when(F.col("__on_time"), F.col("l_extendedprice"))).alias("gross_sales"),
            F.count_if(~F.col("__on_time")).alias("late_lines"))
        partial.write.mode("overwrite").parquet(f"{root}/partials/batch={batch_id:09d}")
        batch.unpersist()

    run_to_end(lines.writeStream.foreachBatch(each), checkpoint)
    return daily_receipts(spark, root)


def daily_receipts(spark: SparkSession, root: str) -> DataFrame:
    """The daily receipt table: the stored partials summed per receipt day."""
    partials = spark.read.parquet(f"{root.rstrip('/')}/partials")
    out = partials.where(F.col("receipt_date").isNotNull()).groupBy("receipt_date").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.coalesce(F.sum("num_parts"), F.lit(0)).cast("decimal(38,2)").alias("num_parts"),
        F.coalesce(F.sum("gross_sales"), F.lit(0)).cast("decimal(38,2)").alias("gross_sales"),
        F.sum("late_lines").cast("bigint").alias("late_lines"))
    return out


def late_receipts(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/late").drop("batch")
