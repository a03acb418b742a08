"""Periodic-snapshot building blocks: grouped sums, flag-weighted sums, the calendar-complete
snapshot and roll-ups to coarser periods."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .facts import default_unknown_key
from .joins import broadcast_if_bounded

UNKNOWN_KEY = -1
#: Most rows that a task aggregates, about 400 MB of memory.
ROWS_A_TASK = 500_000


def total(c: Column | str) -> Column:
    """SUM that skips NULLs and gives 0 when there is nothing to add."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(c), F.lit(0))


def flagged_total(c: Column | str, flag: Column | str) -> Column:
    """SUM of ``c x flag`` for a 0/1 flag, 0 when there is nothing to add."""
    c = F.col(c) if isinstance(c, str) else c
    f = F.col(flag) if isinstance(flag, str) else flag
    return F.coalesce(F.sum(c * f), F.lit(0))


def by_period(df: DataFrame, period: str, keys: list[str], rows: int | None = None) -> DataFrame:
    """``df`` shuffled into ranges of ``period`` and ``keys``, so that a period's rows lie in few tasks.

    Sums by these columns and any others then need no other shuffle, and their result can be stored split by
    period as it lies.  Ranges hold about equally many rows, however long a period is.  There are as many as the
    session has shuffle partitions, and more if ``rows``, the number of rows or a bound on it, takes more.
    If a single task could take all rows, no period is split.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if rows is None:
        return df.repartitionByRange(tasks, period, *keys)
    needed = -(-rows // ROWS_A_TASK)
    return df.repartitionByRange(max(tasks, needed), period, *(keys if needed > 1 else []))


def sum_by_grain(df: DataFrame, keys: list[str], measures: list[str]) -> DataFrame:
    """Grouped sums; each measure is 0 for a group with nothing to add."""
    return df.groupBy(*keys).agg(*[total(m).alias(m) for m in measures])


def periodic_snapshot(
    facts: DataFrame,
    calendar: DataFrame,
    date_key: str,
    dims: list[str],
    measures: dict[str, Column],
    calendar_rows: int | None = None,
    calendar_key: str = "key",
    stored_period: Column | None = None,
    fact_rows: int | None = None,
) -> DataFrame:
    """Sums per period and dimension keys, complete over the calendar.

    ``measures`` maps output name to an aggregate expression (``total``/``flagged_total``).
    Facts whose period key is not a calendar key are dropped; each calendar key with no kept
    fact gives one row with every dimension key -1 and every measure 0.

    The plan avoids shuffling facts towards a few thousand calendar keys: facts are
    semi-joined to the (broadcast, size-bounded) calendar keys, aggregated on the full grain
    with map-side partial aggregation.  The empty periods come from an anti-join of the calendar with
    the distinct periods of the facts, which read only the period key.

    ``stored_period`` is the coarser period by which the result is stored; its rows then lie ``by_period``,
    in tasks whose number goes by ``fact_rows``.
    """
    keys = calendar.select(F.col(calendar_key).alias("__period"))
    small_keys = broadcast_if_bounded(keys, calendar_rows)
    kept = facts.withColumns({d: default_unknown_key(d) for d in dims}).join(
        small_keys, F.col(date_key) == F.col("__period"), "left_semi"
    )
    dealt, by = kept, []
    if stored_period is not None:
        by = ["__stored_period"]
        dealt = by_period(kept.withColumn(*by, stored_period), *by, [*dims, date_key], fact_rows)
    grouped = dealt.groupBy(*by, date_key, *dims).agg(*[expr.alias(name) for name, expr in measures.items()]).drop(*by)
    seen = kept.select(F.col(date_key).alias("__period")).distinct()
    empty = keys.join(broadcast_if_bounded(seen, calendar_rows), "__period", "left_anti")
    zeros = empty.select(
        F.col("__period").alias(date_key),
        *[F.lit(UNKNOWN_KEY).cast("long").alias(d) for d in dims],
        *[F.lit(0).alias(name) for name in measures],
    )
    return grouped.unionByName(zeros.coalesce(1))


def join_date_spine(facts: DataFrame, calendar: DataFrame, date_key: str, calendar_key: str = "key") -> DataFrame:
    """Right outer join of facts to the calendar: every calendar row stays, facts outside it go.

    This is the direct form of the periodic snapshot's input; ``periodic_snapshot`` computes
    the same result without shuffling facts towards the calendar keys.
    """
    cal = calendar.select(F.col(calendar_key).alias("__period"))
    return facts.join(cal, facts[date_key] == cal["__period"], "right").drop(date_key).withColumnRenamed(
        "__period", date_key)


def rollup_period(
    snapshot: DataFrame, period: Column, period_name: str, dims: list[str], measures: list[str], rows: int | None = None
) -> DataFrame:
    """Sum a snapshot of at most ``rows`` rows to a coarser period given by ``period`` (an expression of its columns).

    The result's rows lie ``by_period``.
    """
    return sum_by_grain(by_period(snapshot.withColumn(period_name, period), period_name, dims, rows), [period_name, *dims], measures)


def order_by_grain(df: DataFrame, keys: list[str], per_file: bool = False) -> DataFrame:
    """Ascending order by the grain; -1 keys come first.

    With ``per_file`` the rows of each task are in order and none moves to another, which is what a
    stored table needs: readers skip by the ranges of its files.
    """
    order = [F.col(k).asc() for k in keys]
    return df.sortWithinPartitions(*order) if per_file else df.orderBy(*order)
