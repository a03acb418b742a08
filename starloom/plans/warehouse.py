"""The star schema: four dimensions, the line fact and two periodic snapshots.

Each table has a spec (declared columns, keys, unknown-member labels) and a builder that
takes DataFrames and returns the table as a DataFrame.  ``Sources`` reads the extracts once
per session with declared types, and builds the tables from them; nothing here touches
storage (see ``jobs`` for that).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import date_key, month_key, net_sales
from ..functions.times import ntz
from ..operators.dimensions import (
    add_unknown_member,
    day_count,
    day_spine,
    flatten_hierarchy,
    month_count,
    month_spine,
    project_columns,
)
from ..operators.facts import default_unknown_key, derive_measures, join_header_lines, require_grain, status_flags
from ..operators.snapshots import flagged_total, periodic_snapshot, rollup_period, total
from ..session import run_dir
from ..sources.store import Warehouse
from ..sources.tables import SOURCE_SCHEMAS, WAREHOUSE_COLUMNS, read_typed
from ..spec import ColumnSpec as C
from ..spec import TableSpec, conform

# The calendar the warehouse covers unless other bounds are given.
DEFAULT_START = dt.date(1992, 1, 1)
DEFAULT_END = dt.date(1998, 12, 31)

MEASURES = ["num_parts", "num_parts_returned", "gross_sales", "sales_returned", "net_sales"]

CUSTOMERS_DIM = TableSpec(
    "customers_dim",
    (C("key", "bigint", False), C("name", "string"), C("address", "string"), C("nation", "string"),
     C("region", "string"), C("phone", "string")),
    primary_key=("key",),
    # Labels of the unknown member of each dimension.
    unknown_labels={"name": "unknown name", "address": "unknown address", "nation": "unknown nation",
                    "region": "unknown region", "phone": "unknown phone number"},
    account="key",
    erased_labels={"name": "unknown name", "address": "unknown address", "phone": "unknown phone number"},
)
PARTS_DIM = TableSpec(
    "parts_dim",
    (C("key", "bigint", False), C("name", "string"), C("manufacturer", "string"), C("brand", "string"),
     C("type", "string"), C("size", "int"), C("container", "string"), C("price", "decimal(18,2)")),
    primary_key=("key",),
    unknown_labels={"name": "unknown part", "manufacturer": "unknown manufacturer",
                    "brand": "unknown brand", "type": "unknown type", "container": "unknown container"},
)
DATE_DIM = TableSpec(
    "date_dim",
    (C("key", "bigint", False), C("date", "date"), C("day_of_week_name", "string"), C("day_of_week", "int"),
     C("day_of_month", "int"), C("day_of_year", "int"), C("week_of_year", "int"), C("month_name", "string"),
     C("month_number", "int"), C("quarter", "int"), C("year", "int"), C("is_weekend", "boolean")),
    primary_key=("key",),
    unknown_labels={"day_of_week_name": "unknown day of week", "month_name": "unknown month"},
)
MONTH_DIM = TableSpec(
    "month_dim",
    (C("key", "bigint", False), C("date", "date"), C("month_name", "string"), C("month_number", "int"),
     C("quarter", "int"), C("year", "int"), C("num_days", "int")),
    primary_key=("key",),
    unknown_labels={"month_name": "unknown month"},
)
SALES_FACTS = TableSpec(
    "sales_facts",
    (C("order_num", "bigint", False), C("line_item_num", "int", False), C("customer_key", "bigint"),
     C("part_key", "bigint"), C("num_parts", "decimal(18,2)"), C("gross_sales", "decimal(18,2)"),
     C("discount", "decimal(18,2)"), C("tax", "decimal(18,2)"), C("net_sales", "decimal(18,2)"),
     C("is_fulfilled", "int"), C("is_returned", "int"), C("order_date_key", "bigint"),
     C("commit_date_key", "bigint"), C("receipt_date_key", "bigint"), C("ship_date_key", "bigint")),
    primary_key=("order_num", "line_item_num"),
    foreign_keys=(("customer_key", "customers_dim"), ("part_key", "parts_dim"),
                  ("order_date_key", "date_dim"), ("commit_date_key", "date_dim"),
                  ("receipt_date_key", "date_dim"), ("ship_date_key", "date_dim")),
)
DAILY_SALES_SNAPSHOT = TableSpec(
    "daily_sales_snapshot",
    (C("receipt_date_key", "bigint", False), C("customer_key", "bigint", False), C("part_key", "bigint", False),
     C("num_parts", "decimal(28,2)", False), C("num_parts_returned", "decimal(38,2)", False),
     C("gross_sales", "decimal(28,2)", False), C("sales_returned", "decimal(38,2)", False),
     C("net_sales", "decimal(28,2)", False)),
    primary_key=("receipt_date_key", "customer_key", "part_key"),
    foreign_keys=(("customer_key", "customers_dim"), ("part_key", "parts_dim"), ("receipt_date_key", "date_dim")),
)
MONTHLY_SALES_SNAPSHOT = TableSpec(
    "monthly_sales_snapshot",
    (C("reciept_month_key", "bigint", False), C("customer_key", "bigint", False), C("part_key", "bigint", False),
     *[C(m, "decimal(38,2)", False) for m in MEASURES]),
    primary_key=("reciept_month_key", "customer_key", "part_key"),
    foreign_keys=(("customer_key", "customers_dim"), ("part_key", "parts_dim"), ("reciept_month_key", "month_dim")),
)

DIMENSION_SPECS = [CUSTOMERS_DIM, PARTS_DIM, DATE_DIM, MONTH_DIM]
FACT_SPECS = [SALES_FACTS, DAILY_SALES_SNAPSHOT, MONTHLY_SALES_SNAPSHOT]
ALL_SPECS = DIMENSION_SPECS + FACT_SPECS


def customers_dim(customer: DataFrame, nation: DataFrame, region: DataFrame) -> DataFrame:
    """Customers with their nation and region names, plus the unknown member.

    Inner joins: a customer whose nation, or whose nation's region, is NULL or unmatched is
    left out.  Values are copied exactly.  The geography tables are tiny files, which Spark's
    size-checked broadcast threshold broadcasts.
    """
    nation_regions = flatten_hierarchy(nation, [(region, "n_regionkey", "r_regionkey")]).select(
        F.col("n_nationkey"), F.col("n_name"), F.col("r_name")
    )
    joined = flatten_hierarchy(customer, [(nation_regions, "c_nationkey", "n_nationkey")])
    dim = project_columns(joined, {
        "key": F.col("c_custkey").cast("bigint"), "name": "c_name", "address": "c_address",
        "nation": "n_name", "region": "r_name", "phone": "c_phone",
    })
    return add_unknown_member(conform(dim, CUSTOMERS_DIM), "key", CUSTOMERS_DIM.unknown_labels)


def parts_dim(part: DataFrame) -> DataFrame:
    """The part catalogue renamed, plus the unknown member.  No exchange is needed."""
    dim = project_columns(part, {
        "key": F.col("p_partkey").cast("bigint"), "name": "p_name", "manufacturer": "p_mfgr",
        "brand": "p_brand", "type": "p_type", "size": "p_size", "container": "p_container",
        "price": F.col("p_retailprice").cast("decimal(18,2)"),
    })
    return add_unknown_member(conform(dim, PARTS_DIM), "key", PARTS_DIM.unknown_labels)


def date_dim(spark: SparkSession, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """One row per calendar day with its key and ten attributes, plus the unknown member.

    ``week_of_year`` is the ISO week, beside the calendar ``year``.  Day and month names are
    in full (English).
    """
    d = F.col("date")
    days = day_spine(spark, start, end).select(
        date_key(d).alias("key"),
        d,
        F.date_format(d, "EEEE").alias("day_of_week_name"),
        F.dayofweek(d).alias("day_of_week"),
        F.dayofmonth(d).alias("day_of_month"),
        F.dayofyear(d).alias("day_of_year"),
        F.weekofyear(d).alias("week_of_year"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.month(d).alias("month_number"),
        F.quarter(d).alias("quarter"),
        F.year(d).alias("year"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
    )
    return add_unknown_member(conform(days, DATE_DIM), "key", DATE_DIM.unknown_labels)


def month_dim(spark: SparkSession, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """One row per calendar month, dated the 1st, with its length in days; plus the unknown member."""
    d = F.col("date")
    months = month_spine(spark, start, end).select(
        (F.year(d).cast("long") * 100 + F.month(d)).alias("key"),
        d,
        F.date_format(d, "MMMM").alias("month_name"),
        F.month(d).alias("month_number"),
        F.quarter(d).alias("quarter"),
        F.year(d).alias("year"),
        F.datediff(F.add_months(d, 1), d).alias("num_days"),
    )
    return add_unknown_member(conform(months, MONTH_DIM), "key", MONTH_DIM.unknown_labels)


def sales_facts(order_line: DataFrame, order_header: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per order line that has an order and a line number.

    Six dimension keys (each -1 when NULL, never looked up), two 0/1 flags on exact codes,
    and five DECIMAL(18,2) measures; net sales is computed exactly and rounded once per line.
    Repeated and corrected lines all stay.  ``keep`` names further columns of the lines or headers to carry along.
    """
    lines = require_grain(order_line, ["l_linenumber"])
    headers = order_header.select("o_orderkey", "o_custkey", "o_orderdate", *[c for c in keep if c not in order_line.columns])
    joined = status_flags(join_header_lines(lines, headers, "l_orderkey", "o_orderkey"),
                          {"is_fulfilled": ("l_linestatus", "F"), "is_returned": ("l_returnflag", "R")})
    facts = joined.select(
        F.col("o_orderkey").cast("bigint").alias("order_num"),
        F.col("l_linenumber").cast("int").alias("line_item_num"),
        default_unknown_key(F.col("o_custkey").cast("bigint")).alias("customer_key"),
        default_unknown_key(F.col("l_partkey").cast("bigint")).alias("part_key"),
        F.col("l_quantity").cast("decimal(18,2)").alias("num_parts"),
        F.col("l_extendedprice").cast("decimal(18,2)").alias("gross_sales"),
        F.col("l_discount").cast("decimal(18,2)").alias("discount"),
        F.col("l_tax").cast("decimal(18,2)").alias("tax"),
        "is_fulfilled", "is_returned",
        default_unknown_key(date_key("o_orderdate")).alias("order_date_key"),
        default_unknown_key(date_key("l_commitdate")).alias("commit_date_key"),
        default_unknown_key(date_key("l_receiptdate")).alias("receipt_date_key"),
        default_unknown_key(date_key("l_shipdate")).alias("ship_date_key"),
        *keep,
    )
    facts = derive_measures(facts, {"net_sales": net_sales("gross_sales", "discount", "tax", "is_returned")})
    return conform(facts, SALES_FACTS, keep)


def snapshot_measures() -> dict:
    return {
        "num_parts": total("num_parts"),
        "num_parts_returned": flagged_total("num_parts", "is_returned"),
        "gross_sales": total("gross_sales"),
        "sales_returned": flagged_total("gross_sales", "is_returned"),
        "net_sales": total("net_sales"),
    }


def daily_snapshot(
    facts: DataFrame, calendar: DataFrame, date_role: str = "receipt_date_key", calendar_rows: int | None = None,
    fact_rows: int | None = None,
) -> DataFrame:
    """Five sums per day (under ``date_role``), customer and part, complete over the calendar.

    ``fact_rows``, the number of facts or a bound on it, keeps the tasks small when there are many.
    The result has the daily snapshot's columns, with the day key named ``date_role``.
    """
    snap = periodic_snapshot(
        facts, calendar, date_role, ["customer_key", "part_key"], snapshot_measures(), calendar_rows,
        stored_period=month_key(date_role), fact_rows=fact_rows,
    )
    types = {c.name: c.type for c in DAILY_SALES_SNAPSHOT.columns}
    types[date_role] = types.pop("receipt_date_key")
    return snap.select(
        *[F.col(n).cast(types[n]).alias(n) for n in [date_role, "customer_key", "part_key", *MEASURES]]
    )


def daily_sales_snapshot(
    facts: DataFrame, calendar: DataFrame, calendar_rows: int | None = None, fact_rows: int | None = None
) -> DataFrame:
    return conform(daily_snapshot(facts, calendar, "receipt_date_key", calendar_rows, fact_rows), DAILY_SALES_SNAPSHOT)


def monthly_sales_snapshot(daily: DataFrame, rows: int | None = None) -> DataFrame:
    """The daily sums (at most ``rows``, if given) added up per receipt month (``yyyyMM``, -1 kept), customer and part."""
    monthly = rollup_period(
        daily, month_key("receipt_date_key"), "reciept_month_key", ["customer_key", "part_key"], MEASURES, rows
    )
    return conform(monthly, MONTHLY_SALES_SNAPSHOT)


@dataclass
class Sources:
    """The extracts of one source folder, read with declared types, and tables built from them."""

    spark: SparkSession
    root: str
    start: dt.date = DEFAULT_START
    end: dt.date = DEFAULT_END
    #: Leave out rows that arrived at this time or later, from the extracts that tell their arrival.
    arrived_before: dt.datetime | None = None
    _cache: dict = field(default_factory=dict, repr=False)

    def table(self, name: str, columns: list[str] | None = None) -> DataFrame:
        cols = WAREHOUSE_COLUMNS.get(name) if columns is None else columns
        key = ("table", name, tuple(cols) if cols is not None else None)
        return self._memo(key, lambda: self._read(name, cols))

    def _read(self, name: str, columns: list[str] | None) -> DataFrame:
        if self.arrived_before is None or "ingested_at" not in SOURCE_SCHEMAS[name]:
            return read_typed(self.spark, self.root, name, columns)
        wanted = columns or list(SOURCE_SCHEMAS[name])
        rows = read_typed(self.spark, self.root, name, list(dict.fromkeys([*wanted, "ingested_at"])))
        return rows.where(F.col("ingested_at") < ntz(self.arrived_before.isoformat(" "))).select(*wanted)

    @property
    def calendar_rows(self) -> int:
        return day_count(self.start, self.end) + 1

    @property
    def month_rows(self) -> int:
        return month_count(self.start, self.end) + 1

    def _memo(self, name, build) -> DataFrame:
        """Build each table's plan once per ``Sources``; queries that use a table twice share it."""
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    def customers_dim(self) -> DataFrame:
        return self._memo("customers_dim", lambda: customers_dim(
            self.table("customer_master"), self.table("geo_nation"), self.table("geo_region")))

    def parts_dim(self) -> DataFrame:
        return self._memo("parts_dim", lambda: parts_dim(self.table("part_catalog")))

    def date_dim(self) -> DataFrame:
        return self._memo("date_dim", lambda: date_dim(self.spark, self.start, self.end))

    def month_dim(self) -> DataFrame:
        return self._memo("month_dim", lambda: month_dim(self.spark, self.start, self.end))

    def order_line(self) -> DataFrame:
        return self.table("order_line")

    def order_line_with_arrival(self) -> DataFrame:
        """Order lines with the columns the warehouse reads plus their arrival time."""
        return self.table("order_line", [*WAREHOUSE_COLUMNS["order_line"], "ingested_at"])

    def sales_facts(self, order_line: DataFrame | None = None) -> DataFrame:
        if order_line is not None:
            return sales_facts(order_line, self.table("order_header"))
        return self._memo("sales_facts", lambda: sales_facts(self.order_line(), self.table("order_header")))

    def stored_facts(self) -> DataFrame:
        """The line fact, joined once and stored for what reads it more than once."""

        def store() -> DataFrame:
            path = run_dir(self.spark, "sales-facts")
            self.sales_facts().write.parquet(path)
            return self.spark.read.parquet(path)

        return self._memo("stored_facts", store)

    def fact_rows(self) -> int:
        return self._memo("fact_rows", lambda: self.stored_facts().count())

    def stored_daily(self) -> DataFrame:
        """The daily snapshot, aggregated once and stored for what reads it more than once."""

        def store() -> DataFrame:
            path = run_dir(self.spark, "daily-snapshot")
            self.daily_sales_snapshot().write.parquet(path)
            return self.spark.read.parquet(path)

        return self._memo("stored_daily", store)

    def daily_sales_snapshot(self, facts: DataFrame | None = None) -> DataFrame:
        if facts is not None:
            return daily_sales_snapshot(facts, self.date_dim(), self.calendar_rows)
        return self._memo("daily", lambda: daily_sales_snapshot(
            self.stored_facts(), self.date_dim(), self.calendar_rows, self.fact_rows()))

    def monthly_sales_snapshot(self, daily: DataFrame | None = None) -> DataFrame:
        """The monthly snapshot, from a stored daily one if given."""
        if daily is not None:
            return monthly_sales_snapshot(daily, daily.count())
        return self._memo("monthly", lambda: monthly_sales_snapshot(self.daily_sales_snapshot(), self.fact_rows()))


def _with_bounds(spark, source_dir, start, end) -> Sources:
    return Sources(spark, source_dir, start or DEFAULT_START, end or DEFAULT_END)


def store_table(spark: SparkSession, df: DataFrame, spec: TableSpec, target: str | Warehouse | None,
                partitions: dict | None = None, gathered: bool = False) -> DataFrame:
    """Write ``df`` as table ``spec`` under ``target`` (replacing it) and return the stored table.

    Without a target it is the warehouse in the shared folder, whose content it replaces.
    """
    warehouse = target if isinstance(target, Warehouse) else Warehouse(spark, target)
    return warehouse.write(df, spec, partitions, gathered=gathered)


def receipt_month_partitions() -> dict:
    """How the daily snapshot is stored: split by receipt month (-1 for the unknown day)."""
    return {"receipt_month": month_key("receipt_date_key")}


def month_partitions() -> dict:
    """How the monthly snapshot is stored: split by its month key."""
    return {"receipt_month": F.col("reciept_month_key")}


def customers_dim_table(spark: SparkSession, source_dir: str, target: str | Warehouse | None = None) -> DataFrame:
    """Customer dimension from the customer master and geography extracts, stored."""
    return store_table(spark, Sources(spark, source_dir).customers_dim(), CUSTOMERS_DIM, target)


def parts_dim_table(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Part dimension from the part catalogue, stored."""
    return store_table(spark, Sources(spark, source_dir).parts_dim(), PARTS_DIM, target)


def date_dim_table(spark: SparkSession, source_dir: str, start=None, end=None) -> DataFrame:
    """Day calendar (default 1992-01-01 to 1998-12-31) plus the unknown member."""
    return _with_bounds(spark, source_dir, start, end).date_dim()


def month_dim_table(spark: SparkSession, source_dir: str, start=None, end=None) -> DataFrame:
    """Month calendar (default 1992-01 to 1998-12) plus the unknown member."""
    return _with_bounds(spark, source_dir, start, end).month_dim()


def sales_facts_table(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Line fact from the order lines and order headers, stored."""
    return store_table(spark, Sources(spark, source_dir).sales_facts(), SALES_FACTS, target)


def daily_sales_snapshot_table(spark: SparkSession, source_dir: str, target: str | None = None,
                               start=None, end=None) -> DataFrame:
    """Daily snapshot by receipt day, with zero rows for empty calendar days, stored by month."""
    daily = _with_bounds(spark, source_dir, start, end).daily_sales_snapshot()
    return store_table(spark, daily, DAILY_SALES_SNAPSHOT, target, receipt_month_partitions(), gathered=True)


def monthly_sales_snapshot_table(spark: SparkSession, source_dir: str, target: str | None = None,
                                 start=None, end=None) -> DataFrame:
    """Monthly snapshot rolled up from the daily one, stored by month."""
    monthly = _with_bounds(spark, source_dir, start, end).monthly_sales_snapshot()
    return store_table(spark, monthly, MONTHLY_SALES_SNAPSHOT, target, month_partitions(), gathered=True)
