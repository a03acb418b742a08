"""Time helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_micros(ts) -> Column:
    """Microseconds since 1970-01-01 00:00 of a TIMESTAMP_NTZ, as BIGINT (no zone involved)."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_diff("MICROSECOND", F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00")), ts)


def ntz(text: str) -> Column:
    """A TIMESTAMP_NTZ literal."""
    return F.to_timestamp_ntz(F.lit(text))


def day_of_key(day_key) -> Column:
    """The date of a ``yyyyMMdd`` key."""
    k = F.col(day_key) if isinstance(day_key, str) else day_key
    return F.make_date(F.floor(k / 10000).cast("int"), (F.floor(k / 100) % 100).cast("int"), (k % 100).cast("int"))
