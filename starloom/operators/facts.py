"""Transaction-fact building blocks: grain filter, unknown-key defaults, status flags,
derived measures and the header-to-line join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN_KEY = -1


def require_grain(df: DataFrame, columns: list[str]) -> DataFrame:
    """Drop rows where any grain column is NULL (pushed into the scan as IsNotNull)."""
    cond = None
    for c in columns:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df if cond is None else df.where(cond)


def default_unknown_key(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c, F.lit(UNKNOWN_KEY).cast("long"))


def default_unknown_keys(df: DataFrame, columns: list[str]) -> DataFrame:
    """Replace NULL foreign keys with -1.  Keys are not looked up."""
    return df.withColumns({c: default_unknown_key(c) for c in columns})


def status_flag(c: Column | str, code: str) -> Column:
    """1 when the value is exactly ``code`` (case and spaces count), else 0; NULL gives 0."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c == F.lit(code), F.lit(1)).otherwise(F.lit(0))


def status_flags(df: DataFrame, flags: dict[str, tuple[str, str]]) -> DataFrame:
    """``flags`` maps output name to ``(column, code)``."""
    return df.withColumns({name: status_flag(col, code) for name, (col, code) in flags.items()})


def derive_measures(df: DataFrame, measures: dict[str, Column]) -> DataFrame:
    """Keep all columns and add measures computed from them."""
    return df.withColumns(measures)


def join_header_lines(lines: DataFrame, headers: DataFrame, line_key: str, header_key: str) -> DataFrame:
    """Inner equi-join of lines to their headers.

    Both sides grow with the data, so neither is hinted: Spark shuffles both on the order key
    (or broadcasts a side its statistics show to be small), and adaptive execution splits a
    skewed key's partition.
    """
    return lines.join(headers, lines[line_key] == headers[header_key], "inner")
