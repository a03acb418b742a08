"""Dividing sequences by their beginnings into containers of a bounded size.

A container holds the sequences that begin with the same steps.  One that is too large bursts: its
sequences go on to containers one step further down.  Steps that all of them share are passed at
once, so a long common beginning costs no more bursts than a short one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import run_dir


def beginning(path: Column | str, steps: Column | int, width: int) -> Column:
    """The first ``steps`` steps of a path, a string or binary value with ``width`` places for each."""
    path = F.col(path) if isinstance(path, str) else path
    return F.substring(path, F.lit(1), (F.lit(steps) if isinstance(steps, int) else steps) * F.lit(width))


def _shared_steps(low: str, high: str, width: int) -> Column:
    """How many steps two paths share from their beginnings on."""
    shorter = F.floor(F.least(F.length(low), F.length(high)) / width).cast("int")
    step = lambda path, k: F.substring(F.col(path), (k - 1) * width + 1, F.lit(width))
    equal = F.transform(F.sequence(F.lit(1), shorter), lambda k: step(low, k) == step(high, k))
    differs = F.array_position(equal, False).cast("int")
    return F.when(shorter == 0, 0).when(differs == 0, shorter).otherwise(differs - 1)


def burst(rows: DataFrame, path: str, width: int, size: Column, most: int) -> tuple[DataFrame, DataFrame]:
    """``rows`` with ``top``, the steps that a row's container has in common, and the ``heads``.

    The sizes in a container add up to at most ``most``, or all of it is one and the same path.
    ``heads`` has the ``prefix`` and ``depth`` of every beginning that lies above the containers.  A
    path that ends at a head has fewer steps than its ``top``.
    """
    spark, folder = rows.sparkSession, run_dir(rows.sparkSession, "containers")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    waiting, settled, heads, turn = stored(rows.withColumn("top", F.lit(0)), "rows-0"), [], [], 0
    while True:
        own = beginning(path, F.col("top"), width)
        sizes = waiting.groupBy(own.alias("prefix")).agg(
            F.sum(size).alias("size"), F.max("top").alias("from"), F.min(path).alias("low"), F.max(path).alias("high"))
        large = stored(sizes.where((F.col("size") > most) & (F.col("low") != F.col("high"))).select(
            "prefix", "from", "low", _shared_steps("low", "high", width).alias("shared")), f"large-{turn}")
        if large.isEmpty():
            break
        heads.append(large.select(F.explode(F.sequence("from", "shared")).alias("depth"), "low").select(
            beginning("low", F.col("depth"), width).alias("prefix"), "depth"))
        further = large.select("prefix", "shared")
        settled.append(waiting.join(further, own == F.col("prefix"), "left_anti"))
        turn += 1
        waiting = stored(waiting.join(further, own == F.col("prefix")).withColumn("top", F.col("shared") + 1).select(
            *waiting.columns), f"rows-{turn}")
    for frame in settled:
        waiting = waiting.unionByName(frame)
    above = large.select("prefix", F.col("from").alias("depth"))
    for frame in heads:
        above = above.unionByName(frame)
    return waiting, above
