"""A line fact with one current row per order line, merged batch by batch.

For each (order, line number) the order-line row that arrived last wins; exact copies count
once.  When distinct rows tie for the latest arrival, the line is ambiguous: it goes to
quarantine and is left out of the fact.

The stored merge state holds, per line key, the greatest and the smallest row among those of
the latest arrival (as ``max`` and ``min`` of ``(arrival, row)`` structs).  Both are
associative, commutative and idempotent aggregates, so merging day by day equals merging once,
arrival order does not matter, and re-merging a batch changes nothing.  Each merge is one
shuffle of the batch on the line key.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.times import epoch_micros
from ..session import run_dir
from ..sources.tables import read_typed
from ..sources.store import latest_version
from ..spec import ColumnSpec, TableSpec
from .warehouse import SALES_FACTS, sales_facts, store_table

LINE_KEY = ["l_orderkey", "l_linenumber"]
#: Merges after which the segments of the stored state are folded into one.
SEGMENTS = 30
CURRENT_FACTS = replace(SALES_FACTS, name="sales_facts_current")
LINE_CONFLICTS = TableSpec(
    "sales_facts_conflicts", (ColumnSpec("l_orderkey", "bigint", False), ColumnSpec("l_linenumber", "int", False)), primary_key=tuple(LINE_KEY))


def _candidates(lines: DataFrame) -> DataFrame:
    """Per line key, the max and min of (arrival, row) over the given rows.

    Few lines arrive twice, so rows are shuffled as they are, and paired up only then.
    """
    row = F.struct(*[F.col(c) for c in lines.columns])
    at = epoch_micros("ingested_at")
    keyed = lines.where(F.col("l_linenumber").isNotNull()).repartition(*LINE_KEY).select(
        *LINE_KEY, F.struct(at.alias("at"), row.alias("row")).alias("__hi"),
        F.struct((-at).alias("at"), row.alias("row")).alias("__lo"))
    return combined(keyed)


def combined(states: DataFrame) -> DataFrame:
    """One state from the rows of several."""
    return states.groupBy(*LINE_KEY).agg(F.max("__hi").alias("__hi"), F.min("__lo").alias("__lo"))


def merge_lines(state: DataFrame | None, batch: DataFrame) -> DataFrame:
    """The new merge state after ``batch`` (order-line rows) arrives."""
    fresh = _candidates(batch)
    return fresh if state is None else combined(state.unionByName(fresh))


def winning_lines(state: DataFrame) -> DataFrame:
    """One order-line row per unambiguous line key."""
    return state.where(F.col("__hi.row") == F.col("__lo.row")).select("__hi.row.*")


def without_copies(state: DataFrame) -> DataFrame:
    """The state as it is stored: ``__lo`` is NULL where its row is that of ``__hi``, as for nearly all lines."""
    return state.withColumn("__lo", F.when(F.col("__hi.row") != F.col("__lo.row"), F.col("__lo")))


def with_copies(stored: DataFrame) -> DataFrame:
    """The state that was stored ``without_copies``."""
    same = F.struct((-F.col("__hi.at")).alias("at"), F.col("__hi.row").alias("row"))
    return stored.withColumn("__lo", F.coalesce("__lo", same))


def conflicting_keys(state: DataFrame) -> DataFrame:
    return state.where(F.col("__hi.row") != F.col("__lo.row")).select(*LINE_KEY)


class FactUpsert:
    """Stored merge state under ``root``, in segments: a merge reads and writes its own batch only.

    The segments are combined when the state is read, and folded into one after every
    ``SEGMENTS`` merges.  A batch that was broken off, or is sent again, changes nothing.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.folded = self._latest("folded")
        self.version = max(self.folded, self._latest("segments"))

    def _latest(self, kind: str) -> int:
        stored = latest_version(self.spark, f"{self.root}/{kind}")
        return -1 if stored is None else stored

    def _path(self, kind: str, version: int) -> str:
        return f"{self.root}/{kind}/v={version:06d}"

    def state(self, orders: DataFrame | None = None) -> DataFrame | None:
        """Every line key with its latest rows; None before the first merge.

        ``orders`` has one column of order keys.  Only their lines are then combined and returned.
        """
        if self.version < 0:
            return None
        paths = [self._path("segments", v) for v in range(self.folded + 1, self.version + 1)]
        if self.folded >= 0:
            paths.append(self._path("folded", self.folded))
        stored = self.spark.read.parquet(*paths)
        if orders is not None:
            stored = stored.join(orders, stored["l_orderkey"] == orders[orders.columns[0]], "left_semi")
        parts = with_copies(stored)
        return parts if len(paths) == 1 else combined(parts)

    def merge(self, batch: DataFrame) -> None:
        without_copies(merge_lines(None, batch)).write.mode("overwrite").parquet(self._path("segments", self.version + 1))
        self.version += 1
        if self.version - self.folded >= SEGMENTS:
            self._fold()

    def _fold(self) -> None:
        without_copies(self.state()).write.mode("overwrite").parquet(self._path("folded", self.version))
        self.folded = self.version

    def store(self, order_header: DataFrame, target: str | None = None) -> DataFrame:
        """Write the fact, and beside it the keys whose latest rows conflict; returns the stored fact.

        Both read the state, so its segments are combined once before.
        """
        if self.version - self.folded > 1:
            self._fold()
        state = self.state()
        store_table(self.spark, conflicting_keys(state), LINE_CONFLICTS, target)
        return store_table(self.spark, sales_facts(winning_lines(state), order_header), CURRENT_FACTS, target)


def _headers(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_typed(spark, source_dir, "order_header", ["o_orderkey", "o_custkey", "o_orderdate"])


def current_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The line fact with one current row per order line, from all arrivals at once."""
    lines = merge_lines(None, read_typed(spark, source_dir, "order_line"))
    return sales_facts(winning_lines(lines), _headers(spark, source_dir)).select(*SALES_FACTS.names)


def sales_facts_upsert(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """The line fact with one current row per order line, merged by year of arrival and stored."""
    lines = read_typed(spark, source_dir, "order_line")
    store = FactUpsert(spark, run_dir(spark, "fact-upsert"))
    year = F.year("ingested_at")
    for (arrived,) in sorted(lines.select(year).distinct().collect()) or [(0,)]:
        store.merge(lines.where(year == arrived))
    return store.store(_headers(spark, source_dir), target)
