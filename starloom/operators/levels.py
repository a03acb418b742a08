"""How much is open at each point of time, from when things begin and end.

Each interval adds to the level where it begins and takes away where it ends, and a running sum over
the calendar gives the levels.  The cost is two changes an interval, however long it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def interval_changes(rows: DataFrame, start: Column, end: Column, amounts: dict[str, Column]) -> DataFrame:
    """``at`` and the summed changes of ``amounts`` there, for intervals that hold ``start`` but not ``end``.

    A row without a start or end, or with an end at or before its start, has no interval.
    """
    change = lambda at, sign: F.struct(at.alias("at"), *[(F.coalesce(c, F.lit(0)) * sign).alias(n) for n, c in amounts.items()])
    ends = rows.where(start < end).select(F.explode(F.array(change(start, 1), change(end, -1))).alias("change"))
    return ends.select("change.*").groupBy("at").agg(*[F.sum(n).alias(n) for n in amounts])


def running_levels(points: DataFrame, at: str, changes: list[DataFrame]) -> DataFrame:
    """``points`` with the level of every amount at each of them; levels without changes are 0.

    ``points`` must be few, such as the days of a calendar, and name every time at which a level changes:
    the running sum goes over them in one task.
    """
    names = []
    for frame in changes:
        own = [c for c in frame.columns if c != "at"]
        points = points.join(frame.withColumnRenamed("at", at), at, "left")
        names += own
    so_far = Window.orderBy(at).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return points.withColumns({n: F.coalesce(F.sum(n).over(so_far), F.lit(0)) for n in names})
