"""Join helpers: broadcasting only what has a proven size bound, and dimension lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A side is broadcast only when its row count is known to stay at or below this bound.
BROADCAST_ROW_LIMIT = 1_000_000
# A key is hot when it holds more than one in so many rows, so there are fewer hot keys than that.
HOT_ONE_IN = 100
# Tasks that the rows of a hot key are dealt over.
SALTS = 64


def broadcast_if_bounded(df: DataFrame, rows: int | None, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast when ``rows`` (a proven upper bound on the row count) is small.

    With no bound, or a bound above ``limit``, the plain DataFrame is returned and Spark's own
    size statistics and adaptive execution choose the join.
    """
    if rows is not None and rows <= limit:
        return F.broadcast(df)
    return df


def lookup(
    facts: DataFrame,
    dim: DataFrame,
    foreign_key: str,
    attributes: dict[str, str],
    unknown: dict[str, object] | None = None,
    dim_key: str = "key",
) -> DataFrame:
    """Add dimension attributes to fact rows by foreign key, as a left join.

    ``attributes`` maps output column to dimension column.  A fact row whose key has no
    dimension row takes ``unknown[output]`` (NULL when absent); a matched row keeps the
    dimension's value, NULL included.
    """
    unknown = unknown or {}
    marker = f"__match_{foreign_key}"
    right = dim.select(
        F.col(dim_key).alias(f"__key_{foreign_key}"),
        F.lit(True).alias(marker),
        *[F.col(src).alias(f"__attr_{out}") for out, src in attributes.items()],
    )
    joined = facts.join(right, facts[foreign_key] == right[f"__key_{foreign_key}"], "left")
    cols = [F.col(c) for c in facts.columns]
    for out in attributes:
        value = F.col(f"__attr_{out}")
        default = unknown.get(out)
        if default is not None:
            value = F.when(F.col(marker).isNull(), F.lit(default)).otherwise(value)
        cols.append(value.alias(out))
    return joined.select(*cols)


def hot_keys(rows: DataFrame, key: str) -> list:
    """The values of ``key`` (NULL among them) that each hold over 1% of the rows: fewer than 100."""
    counts = rows.groupBy(key).count().where(F.col("count") * HOT_ONE_IN > rows.count())
    return [r[0] for r in counts.select(key).collect()]


def join_unique(rows: DataFrame, keyed: DataFrame, key: str, hot: list, how: str = "left") -> DataFrame:
    """Join ``rows`` to ``keyed``, which has one row per ``key``, without a task that has all of a hot key.

    The rows of a hot key are dealt over ``SALTS`` parts, each with its own copy of the one row they
    look up.  Adaptive execution splits such a key only if both sides come straight from a shuffle,
    which an aggregated side doesn't.
    """

    def parts(side: DataFrame) -> Column:
        named = side[key].isin([k for k in hot if k is not None])
        is_hot = named | side[key].isNull() if None in hot else named
        return F.when(is_hot, F.lit(SALTS)).otherwise(F.lit(1)).cast("long")

    dealt = rows.withColumn("__salt", F.pmod(F.xxhash64(*rows.columns), parts(rows)))
    copies = keyed.withColumn("__salt", F.explode(F.sequence(F.lit(0).cast("long"), parts(keyed) - 1)))
    return dealt.join(copies, [key, "__salt"], how).drop("__salt")
