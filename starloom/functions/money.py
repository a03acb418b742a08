"""Exact money arithmetic for the line fact."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def net_sales(price, discount, tax, is_returned) -> Column:
    """Price less discount, plus tax, times zero for a returned line.

    ``price x (1 - discount) x (1 + tax) x (1 - is_returned)`` on DECIMAL(18,2) arguments.  The
    product is exact (Spark keeps it as DECIMAL(38,6)) and is rounded half up once, to cents.
    Any NULL argument gives NULL, even on a returned line.
    """
    p, d, t = (F.col(c) if isinstance(c, str) else c for c in (price, discount, tax))
    r = F.col(is_returned) if isinstance(is_returned, str) else is_returned
    product = p.cast(MONEY) * (F.lit(1) - d.cast(MONEY)) * (F.lit(1) + t.cast(MONEY)) * (F.lit(1) - r.cast("int"))
    return product.cast(MONEY)
