"""Constraint audits: repeated primary keys, orphaned foreign keys and NULLs in required
columns.  Keys are declared but never enforced by the storage, so these queries report what
the declarations promise and the data does not keep."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def key_text(columns: list[str]):
    """Key columns as text joined by '|', with 'NULL' for a NULL."""
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("NULL")) for c in columns])


def repeated_keys(df: DataFrame, columns: list[str]) -> DataFrame:
    """Key values held by more than one row, with their ``row_count``.

    Nearly all keys are distinct, so they are counted only after the shuffle.  It keeps the session's number of
    partitions: keys compress so well that partitions merged by their size would need much memory each.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = df.select(*columns).repartition(tasks, *columns).groupBy(*columns).agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
    return counts.where(F.col("row_count") > 1)


def audit_primary_key(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """The repeated key values of a table as text, with their counts."""
    return repeated_keys(df, columns).select(F.lit(table).alias("table_name"), key_text(columns).alias("key_value"), "row_count")


def not_null_counts(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """NULLs per column in one pass: one row per column."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return counts.unpivot([], columns, "column_name", "null_count").select(
        F.lit(table).alias("table_name"), "column_name", F.col("null_count").cast("bigint"))


def key_values(tables: dict[str, DataFrame], foreign_keys: list[tuple[str, str, str]]) -> DataFrame:
    """Every non-NULL foreign-key value with its row count, per (table, column, referenced table).

    One pass per table: the key columns are unpivoted and counted with partial aggregation, so
    what is shuffled is bounded by the distinct key values, not the rows.
    """
    parts = []
    for table, df in tables.items():
        fks = [(c, r) for t, c, r in foreign_keys if t == table]
        if not fks:
            continue
        pairs = F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.lit(r).alias("referenced_table"),
                     F.col(c).cast("bigint").alias("value")) for c, r in fks]))
        parts.append(df.select(pairs.alias("__p")).select(F.lit(table).alias("table_name"), "__p.*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return (out.where(F.col("value").isNotNull())
            .groupBy("table_name", "column_name", "referenced_table", "value")
            .agg(F.count(F.lit(1)).alias("rows")))


def dimension_keys(dims: dict[str, DataFrame]) -> DataFrame:
    """Distinct keys of each dimension, tagged with the dimension's name."""
    parts = [d.select(F.lit(name).alias("referenced_table"), F.col("key").cast("bigint").alias("value"))
             for name, d in dims.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def audit_foreign_keys(
    spark: SparkSession, tables: dict[str, DataFrame], dims: dict[str, DataFrame],
    foreign_keys: list[tuple[str, str, str]],
) -> DataFrame:
    """Rows per foreign key whose value has no row in the referenced dimension; zeros included."""
    values = key_values(tables, foreign_keys)
    orphans = values.join(dimension_keys(dims), ["referenced_table", "value"], "left_anti")
    counts = orphans.groupBy("table_name", "column_name", "referenced_table").agg(F.sum("rows").alias("orphan_rows"))
    declared = spark.createDataFrame(foreign_keys, "table_name string, column_name string, referenced_table string")
    return declared.join(counts, ["table_name", "column_name", "referenced_table"], "left").select(
        "table_name", "column_name", "referenced_table",
        F.coalesce(F.col("orphan_rows"), F.lit(0)).cast("bigint").alias("orphan_rows"))


def orphan_profile(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Rows and distinct values of ``child.column`` (not NULL) with no match in the parent."""
    values = (child.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("__v"))
              .agg(F.count(F.lit(1)).alias("__rows")))
    parents = parent.select(F.col(parent_column).alias("__v")).distinct()
    missing = values.join(parents, "__v", "left_anti")
    return missing.agg(F.coalesce(F.sum("__rows"), F.lit(0)).cast("bigint").alias("orphan_rows"),
                       F.count(F.lit(1)).cast("bigint").alias("orphan_values"))
