"""Laying out the line fact so that a report on one customer, one part or a few days reads few files.

Rows are sorted along a curve that takes turns between the bits of the customer, the part and the order day.
Rows near each other in all three then share a file, and readers skip files by the ranges of their columns.
Sorting by one column alone would help only the reports on that one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.store import Warehouse
from .warehouse import SALES_FACTS, Sources

CLUSTERED_BY = ("customer_key", "part_key", "order_date_key")
#: Bits of each column in the curve; each has up to so many ranges of about equally many rows.
CURVE_BITS = 8


def curve_position(facts: DataFrame, columns: tuple[str, ...] = CLUSTERED_BY, bits: int = CURVE_BITS) -> Column:
    """Where a row lies on the curve.

    Each column is cut at its approximate quantiles, so a skewed one is spread evenly; a value that holds many
    rows is a range of its own, and the other columns divide its rows further.
    """
    shares = [k / 2**bits for k in range(1, 2**bits)]
    cuts = facts.agg(*[F.percentile_approx(c, shares, 10_000).alias(c) for c in columns]).first()

    def place(column: str) -> Column:
        """The number of cuts below the value, found by halving."""
        edges = F.lit([int(v) for v in cuts[column] or [0] * len(shares)]).cast("array<long>")
        halves = F.lit([1 << bit for bit in reversed(range(bits))])
        return F.aggregate(halves, F.lit(0), lambda found, half: F.when(
            F.get(edges, found + half - 1) < F.col(column), found + half).otherwise(found))

    placed = F.struct(*[place(c).alias(c) for c in columns])
    bit = lambda row, c, k: F.shiftleft(F.shiftright(row[c], k).bitwiseAND(F.lit(1)), len(columns) * k + columns.index(c))
    # The outer call holds the places, so that each is worked out once and not for every bit.
    return F.transform(F.array(placed), lambda row: reduce(Column.bitwiseOR, [bit(row, c, k) for c in columns for k in range(bits)]))[0]


def write_clustered(wh: Warehouse, facts: DataFrame, files: int | None = None) -> DataFrame:
    """Store the line fact along the curve, in ``files`` ranges of it (by default as many as shuffle partitions)."""
    ranges = [files] if files else []
    placed = facts.withColumn("__place", curve_position(facts))
    return wh.write(placed.repartitionByRange(*ranges, "__place", *SALES_FACTS.primary_key).sortWithinPartitions("__place"), SALES_FACTS)


def cluster_sales_facts(spark: SparkSession, source_dir: str, target: str | None = None, files: int | None = 64) -> DataFrame:
    """Store the clustered line fact; one row for each of its files, with the ranges that readers skip it by."""
    stored = write_clustered(Warehouse(spark, target), Sources(spark, source_dir).stored_facts(), files)
    ranges = [f(c).alias(f"{name}_{c}") for c in CLUSTERED_BY for name, f in (("first", F.min), ("last", F.max))]
    return stored.groupBy(F.element_at(F.split(F.input_file_name(), "/"), -1).alias("file")).agg(F.count("*").alias("rows"), *ranges)
