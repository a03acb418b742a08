"""Audits of the warehouse tables and of the raw extracts.

The warehouse declares primary keys, foreign keys and NOT NULL columns that nothing enforces;
these queries measure where the data breaks them, and profile the breaks in the extracts
(orphans, missing lines, out-of-sequence dates, re-delivered lines, dropped customers) before
any table is built.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.audit import audit_foreign_keys as foreign_key_counts
from ..operators.audit import audit_primary_key, not_null_counts, orphan_profile, repeated_keys
from ..operators.difference import in_changed_parts
from ..operators.joins import broadcast_if_bounded
from ..sources.store import Warehouse
from ..sources.tables import SOURCE_SCHEMAS, WAREHOUSE_COLUMNS, read_typed
from .warehouse import ALL_SPECS, DEFAULT_END, DEFAULT_START, MEASURES, SALES_FACTS, Sources


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _all_tables(spark: SparkSession, source_dir: str, target: str | None) -> dict[str, DataFrame]:
    """The seven tables as stored under ``target``; without one, built from the extracts.

    The extracts give each large table once: the line fact and the daily snapshot are stored first.
    """
    if target is not None:
        stored = Warehouse(spark, target, database=None)
        return {s.name: stored.read(s) for s in ALL_SPECS}
    src = Sources(spark, source_dir)
    daily = src.stored_daily()
    return {
        "customers_dim": src.customers_dim(), "parts_dim": src.parts_dim(), "date_dim": src.date_dim(),
        "month_dim": src.month_dim(), "sales_facts": src.stored_facts(), "daily_sales_snapshot": daily,
        "monthly_sales_snapshot": src.monthly_sales_snapshot(daily),
    }


def audit_fact_line_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order and line numbers held by more than one line-fact row."""
    return repeated_keys(Sources(spark, source_dir).sales_facts(), ["order_num", "line_item_num"])


def audit_primary_keys(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Every repeated primary-key value of the seven warehouse tables."""
    tables = _all_tables(spark, source_dir, target)
    return _union([audit_primary_key(tables[s.name], s.name, list(s.primary_key)) for s in ALL_SPECS])


def declared_foreign_keys() -> list[tuple[str, str, str]]:
    return [(s.name, c, r) for s in ALL_SPECS for c, r in s.foreign_keys]


def audit_foreign_keys(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Rows per declared foreign key whose value has no dimension row (twelve rows)."""
    tables = _all_tables(spark, source_dir, target)
    facts = {n: tables[n] for n in ("sales_facts", "daily_sales_snapshot", "monthly_sales_snapshot")}
    dims = {n: tables[n] for n in ("customers_dim", "parts_dim", "date_dim", "month_dim")}
    return foreign_key_counts(spark, facts, dims, declared_foreign_keys())


def audit_foreign_key_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each line-fact row and foreign-key column whose value has no dimension row.

    Date keys are checked against the broadcast calendar (its size is fixed by its bounds);
    customer and part keys by anti-joins whose sides come straight from a shuffle, so that adaptive
    execution splits a hot key's partition.  The fact is joined once and stored for the six checks.
    """
    src = Sources(spark, source_dir)
    facts = src.stored_facts()
    out = []
    for column, ref in SALES_FACTS.foreign_keys:
        dim = {"customers_dim": src.customers_dim, "parts_dim": src.parts_dim, "date_dim": src.date_dim}[ref]()
        keys = dim.select(F.col("key").alias("__k"))
        if ref == "date_dim":
            keys = broadcast_if_bounded(keys, src.calendar_rows)
        bad = facts.where(F.col(column).isNotNull()).join(keys, F.col(column) == F.col("__k"), "left_anti")
        out.append(bad.select("order_num", "line_item_num", F.lit(column).alias("column_name"),
                              F.col(column).cast("bigint").alias("missing_key")))
    return _union(out)


def audit_not_null(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """NULLs in each of the 22 columns the warehouse declares NOT NULL."""
    tables = _all_tables(spark, source_dir, target)
    return _union([not_null_counts(tables[s.name], s.name, s.required) for s in ALL_SPECS])


SOURCE_LINKS = [
    ("order_line", "l_orderkey", "order_header", "o_orderkey"),
    ("order_line", "l_partkey", "part_catalog", "p_partkey"),
    ("order_header", "o_custkey", "customer_master", "c_custkey"),
    ("customer_master", "c_nationkey", "geo_nation", "n_nationkey"),
    ("geo_nation", "n_regionkey", "geo_region", "r_regionkey"),
]


def source_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Referential breaks in the raw extracts: rows and distinct values with no parent."""
    out = []
    for child, col, parent, pcol in SOURCE_LINKS:
        prof = orphan_profile(read_typed(spark, source_dir, child, [col]), col,
                              read_typed(spark, source_dir, parent, [pcol]), pcol)
        out.append(prof.select(F.lit(f"{child}.{col}").alias("column_name"),
                               F.lit(f"{parent}.{pcol}").alias("referenced_column"), "orphan_rows", "orphan_values"))
    return _union(out)


def orders_without_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders with no line at all, which the line fact silently omits."""
    headers = read_typed(spark, source_dir, "order_header", ["o_orderkey", "o_custkey", "o_orderdate"])
    lines = read_typed(spark, source_dir, "order_line", ["l_orderkey"])
    return headers.join(lines, headers.o_orderkey == lines.l_orderkey, "left_anti")


def date_sequence_anomalies(spark: SparkSession, source_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Lines shipped before their order, received before shipping, or dated outside the calendar."""
    lines = read_typed(spark, source_dir, "order_line", ["l_orderkey", "l_shipdate", "l_commitdate", "l_receiptdate"])
    headers = read_typed(spark, source_dir, "order_header", ["o_orderkey", "o_orderdate"])
    joined = lines.join(headers, lines.l_orderkey == headers.o_orderkey, "left")

    def outside(c: str):
        return F.col(c).isNotNull() & ((F.col(c) < F.lit(start)) | (F.col(c) > F.lit(end)))

    counts = joined.agg(
        F.count_if(F.col("l_shipdate") < F.col("o_orderdate")).alias("ship_before_order"),
        F.count_if(F.col("l_receiptdate") < F.col("l_shipdate")).alias("receipt_before_ship"),
        F.count_if(outside("l_shipdate") | outside("l_commitdate") | outside("l_receiptdate")).alias("outside_calendar"),
    )
    return counts.unpivot([], ["ship_before_order", "receipt_before_ship", "outside_calendar"], "anomaly", "lines").select(
        "anomaly", F.col("lines").cast("bigint"))


def duplicate_line_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated order lines: copies, distinct versions and the latest arrival per line key.

    Two aggregations: identical rows are counted first (NULL equals NULL in grouping), then
    the distinct versions of each line key; both combine partially before shuffling.
    """
    lines = read_typed(spark, source_dir, "order_line").where(F.col("l_linenumber").isNotNull())
    versions = lines.groupBy(*lines.columns).agg(F.count(F.lit(1)).alias("__copies"))
    per_key = versions.groupBy("l_orderkey", "l_linenumber").agg(
        F.sum("__copies").cast("bigint").alias("copies"), F.count(F.lit(1)).cast("bigint").alias("versions"),
        F.max("ingested_at").alias("latest_ingested_at"))
    return per_key.where(F.col("copies") >= 2)


def customer_dimension_drops(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers the customer dimension leaves out, and the first reason that applies."""
    src = Sources(spark, source_dir)
    nations = src.table("geo_nation")
    regions = src.table("geo_region").select(F.col("r_regionkey").alias("__rk")).distinct()
    # Per nation key: whether some row of it names an existing region, or a NULL one.  The
    # geography tables are tiny files; Spark's size-checked threshold broadcasts them.
    status = (nations.join(regions, nations.n_regionkey == F.col("__rk"), "left")
              .groupBy("n_nationkey").agg(F.max(F.col("__rk").isNotNull()).alias("__has_region"),
                                          F.max(F.col("n_regionkey").isNull()).alias("__null_region")))
    customers = src.table("customer_master", ["c_custkey", "c_nationkey"])
    joined = customers.join(status, customers.c_nationkey == status.n_nationkey, "left")
    reason = (F.when(F.col("c_nationkey").isNull(), "null nation")
              .when(F.col("n_nationkey").isNull(), "unknown nation")
              .when(F.col("__has_region"), None)
              .when(F.col("__null_region"), "null region")
              .otherwise("unknown region"))
    return joined.select("c_custkey", reason.alias("reason")).where(F.col("reason").isNotNull())


def load_typed_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the six extracts the warehouse uses with declared types; NULLs per column read."""
    out = []
    for table, columns in WAREHOUSE_COLUMNS.items():
        typed = read_typed(spark, source_dir, table, columns)
        counts = not_null_counts(typed, table, columns)
        types = spark.createDataFrame([(c, SOURCE_SCHEMAS[table][c]) for c in columns],
                                      "column_name string, declared_type string")
        out.append(counts.join(F.broadcast(types), "column_name").select(
            "table_name", "column_name", "declared_type", "null_count"))
    return _union(out)


def audit_snapshot_months(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Per receipt month, whether the stored monthly snapshot equals one rebuilt from the current fact.

    Rows are compared one by one, since differences within a month may cancel out in its total.
    Months that aren't current are those that a partial refresh has missed.  Only parts of a month that
    differ are shuffled; both snapshots are read more than once, so they should be stored.
    """
    keys = ["reciept_month_key", "customer_key", "part_key"]
    columns, before = [*keys, *MEASURES], F.col("__before") == 1
    both = stored.select(*columns, F.lit(1).alias("__before")).unionByName(rebuilt.select(*columns, F.lit(0).alias("__before")))
    sales = lambda side: F.coalesce(F.sum(F.when(side, F.col("net_sales"))), F.lit(0))
    months = both.groupBy(keys[0]).agg(
        F.count_if(before).alias("stored_rows"), F.count_if(~before).alias("rebuilt_rows"), (sales(~before) - sales(before)).alias("gap"))
    row = F.struct(*MEASURES)
    pairs = in_changed_parts(both, keys[0]).groupBy(*keys).agg(F.max(F.when(before, row)).alias("old"), F.max(F.when(~before, row)).alias("new"))
    found = pairs.where(~F.col("old").eqNullSafe(F.col("new"))).groupBy(keys[0]).agg(F.count("*").alias("found"))
    differing = F.coalesce("found", F.lit(0))
    return months.join(found, keys[0], "left").select(
        F.col(keys[0]).alias("receipt_month_key"), "stored_rows", "rebuilt_rows", differing.alias("differing_rows"),
        F.col("gap").cast("decimal(38,2)").alias("net_sales_gap"), (differing == 0).alias("is_current"))
