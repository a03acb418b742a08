"""Star queries: sum fact measures by dimension attributes, following foreign keys.

A fact row takes each attribute from the dimension row its foreign key names; a key with no
dimension row takes the unknown member's label.  The plan is shaped for large facts:

1. Dimensions with a proven small size (calendars) are broadcast and resolved first.
2. Facts are pre-aggregated on the foreign keys of the remaining (large) dimensions plus the
   attributes already resolved, with map-side partial aggregation, so a hot key is combined
   before any shuffle and the joins see one row per key combination instead of one per line.
3. The large dimensions are joined to that aggregate, and a final aggregation gives the result.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .joins import broadcast_if_bounded, lookup


@dataclass
class Lookup:
    foreign_key: str
    dim: DataFrame
    attributes: dict[str, str]  # output column -> dimension column
    unknown: dict[str, object] = field(default_factory=dict)
    rows: int | None = None  # proven upper bound on the dimension's rows, when there is one
    key: str = "key"

    @property
    def bounded(self) -> bool:
        """Joined to the single facts, so measures may use its attributes, whatever its size."""
        return self.rows is not None


def star_query(
    facts: DataFrame,
    lookups: list[Lookup],
    by: list[str],
    sums: dict[str, Column] | None = None,
    counts: dict[str, Column | None] | None = None,
    mins: dict[str, Column] | None = None,
    maxs: dict[str, Column] | None = None,
    grouping: str = "groupBy",
    extra: list[Column] | None = None,
) -> DataFrame:
    """Group facts by ``by`` (fact columns or looked-up attributes) and aggregate.

    ``sums`` are summed with NULLs skipped and 0 for nothing to add.  ``counts`` map output
    name to a condition (rows where it is true are counted) or None (all rows).  ``mins`` and
    ``maxs`` are extremes that are NULL when there is nothing to compare.  ``grouping`` is
    ``groupBy``, ``rollup`` or ``cube`` for the final aggregation, and ``extra`` adds
    aggregate columns to it (such as ``grouping_id()``).
    """
    extra = extra or []
    sums, counts, mins, maxs = sums or {}, counts or {}, mins or {}, maxs or {}
    f = facts
    for lk in lookups:
        if lk.bounded:
            f = lookup(f, broadcast_if_bounded(lk.dim, lk.rows), lk.foreign_key, lk.attributes, lk.unknown, lk.key)
    large = [lk for lk in lookups if not lk.bounded]

    partial = (
        [F.sum(expr).alias(f"__s_{n}") for n, expr in sums.items()]
        + [(F.count(F.lit(1)) if cond is None else F.count_if(cond)).alias(f"__c_{n}") for n, cond in counts.items()]
        + [F.min(expr).alias(f"__mn_{n}") for n, expr in mins.items()]
        + [F.max(expr).alias(f"__mx_{n}") for n, expr in maxs.items()]
    )

    def final():
        out = [F.coalesce(F.sum(f"__s_{n}"), F.lit(0)).alias(n) for n in sums]
        out += [F.coalesce(F.sum(f"__c_{n}"), F.lit(0)).cast("bigint").alias(n) for n in counts]
        out += [F.min(f"__mn_{n}").alias(n) for n in mins]
        out += [F.max(f"__mx_{n}").alias(n) for n in maxs]
        return out + extra

    def group(df: DataFrame):
        return getattr(df, grouping)(*by)

    if not large:
        staged = f.select(*[F.col(c) for c in by], *[e.alias(f"__s_{n}") for n, e in sums.items()],
                          *[(F.lit(1) if c is None else F.when(c, 1).otherwise(0)).alias(f"__c_{n}") for n, c in counts.items()],
                          *[e.alias(f"__mn_{n}") for n, e in mins.items()],
                          *[e.alias(f"__mx_{n}") for n, e in maxs.items()])
        return group(staged).agg(*final())

    large_attrs = {a for lk in large for a in lk.attributes}
    pre_keys = [lk.foreign_key for lk in large] + [c for c in by if c not in large_attrs]
    pre_keys = list(dict.fromkeys(pre_keys))
    pre = f.groupBy(*pre_keys).agg(*partial)
    for lk in large:
        pre = lookup(pre, lk.dim, lk.foreign_key, lk.attributes, lk.unknown, lk.key)
    return group(pre).agg(*final())
