"""Smart keys for calendar rows.

A day is keyed by its digits ``yyyyMMdd`` and a month by ``yyyyMM``.  The keys are built with
integer arithmetic on the date parts, which equals casting the formatted digits for every year
from 1 to 9999, and stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_KEY = -1


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(d) -> Column:
    """``yyyyMMdd`` as BIGINT; NULL stays NULL."""
    d = _col(d)
    return (F.year(d).cast("long") * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("long")


def month_key(day_key) -> Column:
    """Month key of a day key: ``day_key div 100``, with the unknown key -1 kept as -1."""
    k = _col(day_key)
    return F.when(k != UNKNOWN_KEY, F.floor(k / 100).cast("long")).otherwise(k)


def quarter_key(month_key_col) -> Column:
    """Quarter key of a month key: ``year * 10 + quarter`` (199603 gives 19961); -1 stays -1."""
    k = _col(month_key_col)
    year = F.floor(k / 100).cast("long")
    month = k - year * 100
    return F.when(k != UNKNOWN_KEY, year * 10 + F.floor((month - 1) / 3).cast("long") + 1).otherwise(k)


def month_index(month_key_col) -> Column:
    """Months since year 0 of a ``yyyyMM`` key, so that month differences are subtractions."""
    k = _col(month_key_col)
    year = F.floor(k / 100).cast("long")
    return year * 12 + (k - year * 100) - 1
