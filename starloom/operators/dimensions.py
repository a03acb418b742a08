"""Dimension building blocks: calendar spines, renaming projections, flattened lookups and
the unknown member row."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def check_bounds(start, end) -> tuple[dt.date, dt.date]:
    s, e = _as_date(start), _as_date(end)
    if e < s:
        raise ValueError(f"calendar end {e} is before its start {s}")
    return s, e


def day_count(start, end) -> int:
    """Number of days from ``start`` to ``end``, both included."""
    s, e = check_bounds(start, end)
    return (e - s).days + 1


def month_count(start, end) -> int:
    s, e = check_bounds(start, end)
    return (e.year - s.year) * 12 + (e.month - s.month) + 1


def day_spine(spark: SparkSession, start, end, name: str = "date") -> DataFrame:
    """Every date from ``start`` to ``end``, both included, one row each.

    Generated from one row; the array has as many entries as the calendar has days, which
    the bounds fix.
    """
    s, e = check_bounds(start, end)
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(s), F.lit(e), F.expr("INTERVAL 1 DAY"))).alias(name)
    )


def month_spine(spark: SparkSession, start, end, name: str = "date") -> DataFrame:
    """The first day of every month from the month of ``start`` to ``end``."""
    s, e = check_bounds(start, end)
    first = s.replace(day=1)
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(e), F.expr("INTERVAL 1 MONTH"))).alias(name)
    )


def project_columns(df: DataFrame, mapping: dict[str, str | Column]) -> DataFrame:
    """Select and rename: ``mapping`` is output name to source column or expression."""
    return df.select(*[(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in mapping.items()])


def flatten_hierarchy(base: DataFrame, lookups: list[tuple[DataFrame, str, str]]) -> DataFrame:
    """Chain inner joins of ``base`` to lookup tables, smallest hierarchy level last.

    Each lookup is ``(table, base_column, lookup_column)``.  Rows without a match leave the
    result, as an inner join does.  No hint is given: Spark broadcasts a lookup whose size
    statistics fall under its broadcast threshold and shuffles otherwise.
    """
    out = base
    for table, left_col, right_col in lookups:
        out = out.join(table, out[left_col] == table[right_col], "inner")
    return out


def unknown_member(schema: StructType, key: str, labels: dict[str, object], key_value: int = -1) -> list[Column]:
    """Typed literal columns for the unknown member of a dimension with ``schema``."""
    cols = []
    for f in schema.fields:
        if f.name == key:
            value = F.lit(key_value)
        elif f.name in labels:
            value = F.lit(labels[f.name])
        else:
            value = F.lit(None)
        cols.append(value.cast(f.dataType).alias(f.name))
    return cols


def add_unknown_member(dim: DataFrame, key: str, labels: dict[str, object], key_value: int = -1) -> DataFrame:
    """Append one row with key ``-1``, the given labels and NULL elsewhere (UNION ALL)."""
    row = dim.sparkSession.range(1).select(*unknown_member(dim.schema, key, labels, key_value))
    return dim.unionByName(row)
