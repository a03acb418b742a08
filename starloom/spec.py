"""Table specifications: declared schema, keys and unknown-member labels.

A spec is the single description of a warehouse table.  Builders use it to give a result its
declared names, types and column order (binding by name, never by position), audits use its
keys, and writers use its NOT NULL columns as a guard.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    type: str
    nullable: bool = True


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[ColumnSpec, ...]
    primary_key: tuple[str, ...] = ()
    foreign_keys: tuple[tuple[str, str], ...] = ()  # (column, referenced table); the target column is `key`
    unknown_labels: dict = field(default_factory=dict)
    partition_by: tuple[str, ...] = ()
    #: The column that names the account a row is about, and what its personal columns say once that account is erased.
    account: str | None = None
    erased_labels: dict = field(default_factory=dict)

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def required(self) -> list[str]:
        return [c.name for c in self.columns if not c.nullable]

    def type_of(self, name: str) -> str:
        for c in self.columns:
            if c.name == name:
                return c.type
        raise KeyError(name)

    def ddl(self) -> str:
        return ", ".join(f"`{c.name}` {c.type}" for c in self.columns)


def conform(df: DataFrame, spec: TableSpec, keep: tuple[str, ...] = ()) -> DataFrame:
    """Select the declared columns by name, cast to the declared types, in declared order; ``keep`` follows as it is."""
    missing = [n for n in spec.names if n not in df.columns]
    if missing:
        raise ValueError(f"{spec.name}: result lacks declared columns {missing}")
    return df.select(*[F.col(c.name).cast(c.type).alias(c.name) for c in spec.columns], *keep)


def not_null_guard(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Make a write fail when a NOT NULL column holds a NULL.

    The check runs inside the writing tasks (no extra pass over the data): each required
    column becomes ``coalesce(col, raise_error(..))``, which only evaluates the error branch
    when the value is NULL.
    """
    required = set(spec.required)

    def guarded(name: str) -> Column:
        if name not in required:
            return F.col(name)
        message = F.lit(f"NULL in NOT NULL column {spec.name}.{name}")
        return F.coalesce(F.col(name), F.raise_error(message).cast(spec.type_of(name))).alias(name)

    return df.select(*[guarded(n) for n in df.columns])
