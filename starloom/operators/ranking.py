"""Rankings: top-k per group and a global rank with running totals.

Top-k uses a ranking window filtered to the first k; Spark plans it with a partial group limit
before the shuffle, so each task forwards at most k rows per group and a group holding much of
the data does not reach one task whole.

The global rank sorts by range partitioning, which splits even tied or hot values across tasks
by the tie-breaking columns, then adds each partition's offset (rows and sums of the partitions
before it) from a summary with one row per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import shared_dir


def top_k(df: DataFrame, group: list[str], order: list[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order`` (ties must be broken by ``order``)."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)


def global_rank(
    df: DataFrame,
    order: list[Column],
    value: str,
    partitions: int | None = None,
    rank_name: str = "rank",
    running_name: str = "running",
    total_name: str | None = None,
) -> DataFrame:
    """Rank every row by ``order`` (a total order) and add the running sum of ``value``.

    ``rank`` counts 1, 2, 3 without gaps; ``running`` is the sum of ``value`` over rows ranked
    up to and including this one; ``total_name``, when given, holds the sum over all rows.
    The sorted rows are checkpointed to the shared folder so the range partitioning is
    computed once and survives lost executors.
    """
    spark = df.sparkSession
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_rows = (
        df.repartitionByRange(n, *order)
        .withColumn("__part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    within = Window.partitionBy("__part").orderBy(*order)
    local = sorted_rows.withColumns({
        "__local_rank": F.row_number().over(within),
        "__local_sum": F.sum(value).over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    })
    summary = sorted_rows.groupBy("__part").agg(F.count(F.lit(1)).alias("__rows"), F.sum(value).alias("__sum"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = summary.select(
        "__part",
        F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__rows_before"),
        F.coalesce(F.sum("__sum").over(before), F.lit(0)).alias("__sum_before"),
        F.sum("__sum").over(everything).alias("__grand_total"),
    )
    # One summary row per partition: the offsets are tiny and broadcast.
    out = local.join(F.broadcast(offsets), "__part")
    return out.withColumns({
        rank_name: (F.col("__rows_before") + F.col("__local_rank")).cast("bigint"),
        running_name: F.col("__sum_before") + F.col("__local_sum"),
        **({total_name: F.col("__grand_total")} if total_name else {}),
    }).drop("__part", "__local_rank", "__local_sum", "__rows_before", "__sum_before", "__grand_total")


def count_below(df: DataFrame, value: str, into: str, descending: bool = False) -> DataFrame:
    """Add how many rows have a strictly smaller ``value``, or with ``descending`` a strictly larger one.

    Only the distinct values are put in order, with the number of rows of each, and ranges of them go to
    different tasks.  ``df`` is read twice, so it should be stored.  NULL values aren't supported.
    """
    counts = df.groupBy(F.col(value).alias("__value")).agg(F.count("*").alias("__rows"))
    order = F.col("__value").desc() if descending else F.col("__value").asc()
    below = global_rank(counts, [order], "__rows").select("__value", (F.col("running") - F.col("__rows")).cast("bigint").alias(into))
    return df.join(below, df[value] == below["__value"]).drop("__value")
