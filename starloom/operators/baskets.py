"""Which items occur together in baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Items of one basket that a task pairs with all of its items.
SHARE_ITEMS = 256


def item_pairs(items: DataFrame, basket: str, item: str, share: int = SHARE_ITEMS) -> DataFrame:
    """``first``, ``second`` and ``together``: how many baskets hold both of two different items.

    ``items`` has each (basket, item) once, and is read twice, so it should be stored.  Each pair comes
    once, the smaller item first.  A large basket is dealt into shares: each share meets the
    whole basket in a task of its own, so one huge basket doesn't keep a single task busy.
    """
    sizes = items.groupBy(basket).agg(F.ceil(F.count("*") / share).alias("shares")).where("shares > 1")
    dealt = items.join(sizes, basket, "left").withColumn("shares", F.coalesce("shares", F.lit(1)).cast("long"))
    first = dealt.select(basket, F.pmod(F.xxhash64(item), "shares").alias("share"), F.col(item).alias("first"))
    second = dealt.select(basket, F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1)).alias("share"), F.col(item).alias("second"))
    return first.join(second, [basket, "share"]).where("first < second").groupBy("first", "second").agg(F.count("*").alias("together"))
