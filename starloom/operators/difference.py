"""What changed between two states of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: When two states are compared period by period, a period has one part for so many shuffle partitions.
PARTITIONS_A_PART = 4


def in_changed_parts(rows: DataFrame, period: str) -> DataFrame:
    """The rows of those parts of a period that differ between the two states.

    ``__before`` is 1 for a row of the earlier state and 0 for one of the later.  A part is told by its rows' hashes, so equal rows meet in one.  It is unchanged if both states have as
    many rows there and the same sums of both halves of these hashes.  Only the sums are shuffled.
    """
    count = max(1, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) // PARTITIONS_A_PART)
    columns = [c for c in rows.columns if c != "__before"]
    digest = F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])
    side = 2 * F.col("__before") - 1
    marked = rows.withColumn("__digest", digest).withColumn("__part", F.pmod("__digest", F.lit(count)))
    parts = marked.groupBy(F.col(period).alias("__period"), F.col("__part").alias("__of")).agg(
        F.sum(side).alias("rows"), F.sum(side * F.col("__digest").bitwiseAND(F.lit(0xFFFFFFFF))).alias("low"),
        F.sum(side * F.shiftrightunsigned("__digest", 32)).alias("high"))
    changed = parts.where((F.col("rows") != 0) | (F.col("low") != 0) | (F.col("high") != 0))
    same_part = F.col(period).eqNullSafe(F.col("__period")) & (F.col("__part") == F.col("__of"))
    return marked.join(F.broadcast(changed), same_part, "left_semi").select(*rows.columns)


def row_changes(before: DataFrame, after: DataFrame, period: str | None = None) -> DataFrame:
    """One row: ``rows_before``, ``rows_added``, ``rows_removed`` and ``rows_after``.

    Repeated rows count, and NULLs equal each other, so a row held twice before and three times
    after is one row added.  Equal rows are combined before they are shuffled, and the shuffle is on the
    whole row, so no key holds more than one distinct row.

    ``period`` names a column with few values, such as a day.  Rows are then compared one by one only in
    the parts of a period where the two states differ.
    """
    counted = before.withColumn("__before", F.lit(1)).unionByName(after.withColumn("__before", F.lit(0)))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
    sizes = counted.agg(total("__before").alias("rows_before"), total(1 - F.col("__before")).alias("rows_after"))
    compared = counted if period is None else in_changed_parts(counted, period)
    rows = compared.groupBy(*before.columns).agg(F.sum("__before").alias("old"), F.sum(1 - F.col("__before")).alias("new"))
    changes = rows.agg(
        total(F.greatest(F.col("new") - F.col("old"), F.lit(0))).alias("rows_added"),
        total(F.greatest(F.col("old") - F.col("new"), F.lit(0))).alias("rows_removed"))
    return sizes.crossJoin(changes).select("rows_before", "rows_added", "rows_removed", "rows_after")
