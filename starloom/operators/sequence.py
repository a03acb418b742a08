"""Per-key sequence windows that stay balanced when one key holds much of the data.

A window partitioned by key sends every row of a key to one task.  These operators split each
key's sequence into chunks of the ordering column (fixed-width ranges of a global, rising
number such as a change sequence or a timestamp), run the window within (key, chunk), and
carry values across chunk borders through a summary with one row per (key, chunk).  The summary
window is partitioned by key but holds at most ``chunks`` rows per key, so no task sees more
than one chunk of a hot key plus that bounded summary.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNKS = 256


def _chunked(df: DataFrame, order: str, chunks: int) -> DataFrame:
    """Add ``__chunk``: which of ``chunks`` equal ranges of ``order`` (a number) a row is in."""
    lo, hi = df.agg(F.min(order), F.max(order)).first()
    if lo is None:
        return df.withColumn("__chunk", F.lit(0).cast("long"))
    width = max(1, math.ceil((hi - lo + 1) / chunks))
    return df.withColumn("__chunk", F.floor((F.col(order) - F.lit(lo)) / F.lit(width)).cast("long"))


def lead_and_ordinal(
    df: DataFrame,
    key: str,
    order: str,
    carry: list[str],
    counted: Column | None = None,
    chunks: int = DEFAULT_CHUNKS,
    ordinal_name: str = "ordinal",
) -> DataFrame:
    """For each row, the ``carry`` values of the next row of the same key (``next_<c>``, NULL
    for the last row, ``has_next`` false), and the running count of ``counted`` rows of the key
    up to and including this row (``ordinal_name``).

    ``order`` must be a numeric column that is unique within a key.
    """
    flag = F.lit(1) if counted is None else F.when(counted, 1).otherwise(0)
    rows = _chunked(df, order, chunks).withColumn("__flag", flag)
    w = Window.partitionBy(key, "__chunk").orderBy(order)
    local = rows.withColumns({
        "__has_local_next": F.lead(F.col(order)).over(w).isNotNull(),
        "__local_ord": F.sum("__flag").over(w.rowsBetween(Window.unboundedPreceding, 0)),
        **{f"__local_next_{c}": F.lead(c).over(w) for c in carry},
    })
    summary = rows.groupBy(key, "__chunk").agg(
        F.min_by(F.struct(*carry), F.col(order)).alias("__first"), F.sum("__flag").alias("__n"))
    ws = Window.partitionBy(key).orderBy("__chunk")
    summary = summary.select(
        key, "__chunk",
        F.lead("__first").over(ws).alias("__next_first"),
        F.coalesce(F.sum("__n").over(ws.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__ord_before"),
    )
    out = local.join(summary, [key, "__chunk"])
    cols = {
        f"next_{c}": F.when(F.col("__has_local_next"), F.col(f"__local_next_{c}")).otherwise(F.col("__next_first")[c])
        for c in carry
    }
    cols["has_next"] = F.col("__has_local_next") | F.col("__next_first").isNotNull()
    cols[ordinal_name] = (F.col("__ord_before") + F.col("__local_ord")).cast("int")
    drop = ["__chunk", "__flag", "__has_local_next", "__local_ord", "__next_first", "__ord_before"] + [
        f"__local_next_{c}" for c in carry]
    return out.withColumns(cols).drop(*drop)


def forward_fill(
    df: DataFrame,
    key: str,
    order: str,
    value: str,
    chunks: int = DEFAULT_CHUNKS,
    filled_name: str | None = None,
) -> DataFrame:
    """For each row, the last non-NULL ``value`` of the same key at or before it in ``order``.

    This is the core of an as-of join: rows of two kinds are unioned under one key and order,
    one kind carrying the value, and the other kind reads the latest value before it.
    ``order`` is numeric; rows that tie in it must be ordered by the caller's choice of value.
    """
    filled_name = filled_name or f"{value}_filled"
    rows = _chunked(df, order, chunks)
    w = Window.partitionBy(key, "__chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    local = rows.withColumn("__local", F.last(value, ignorenulls=True).over(w))
    # One summary row per (key, chunk), with the chunk's last value (NULL when it has none).
    summary = rows.groupBy(key, "__chunk").agg(
        F.max_by(F.col(value), F.when(F.col(value).isNotNull(), F.col(order))).alias("__last"))
    ws = Window.partitionBy(key).orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select(key, "__chunk", F.last("__last", ignorenulls=True).over(ws).alias("__carried"))
    out = local.join(carried, [key, "__chunk"])
    return out.withColumn(filled_name, F.coalesce(F.col("__local"), F.col("__carried"))).drop(
        "__chunk", "__local", "__carried")
