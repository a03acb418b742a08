"""Reports over the star schema: sales by dimension attributes, shares, rankings, time series.

Every report is a function of ``(spark, source_dir)`` that builds the tables it needs from the
extracts and returns a DataFrame; the ``*_of`` variants take the tables as DataFrames, so the
same logic runs over stored warehouse tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import date_key, month_index, month_key, net_sales, quarter_key
from ..operators.dimensions import day_count
from ..operators.facts import join_header_lines, require_grain, status_flag
from ..operators.joins import broadcast_if_bounded, lookup
from ..operators.ranking import global_rank, top_k
from ..operators.snapshots import rollup_period, total
from ..operators.star import Lookup, star_query
from ..sources.tables import WAREHOUSE_COLUMNS, read_typed
from .warehouse import (
    DEFAULT_END,
    DEFAULT_START,
    MEASURES,
    PARTS_DIM,
    SALES_FACTS,
    Sources,
    daily_snapshot,
    snapshot_measures,
)

UNKNOWN_REGION = "unknown region"


def region_lookup(customers: DataFrame, attrs: dict | None = None) -> Lookup:
    attrs = attrs or {"region": "region"}
    labels = {"region": "unknown region", "nation": "unknown nation", "name": "unknown name"}
    return Lookup("customer_key", customers, attrs, {k: labels[v] for k, v in attrs.items() if v in labels})


def year_lookup(dates: DataFrame, role: str, rows: int, out: str = "year", extra: dict | None = None) -> Lookup:
    attrs = {out: "year", **(extra or {})}
    return Lookup(role, dates, attrs, {}, rows=rows)


def net_sales_by_region_year_of(facts: DataFrame, customers: DataFrame, dates: DataFrame, date_rows: int) -> DataFrame:
    out = star_query(
        facts,
        [region_lookup(customers), year_lookup(dates, "order_date_key", date_rows, "order_year")],
        by=["region", "order_year"],
        sums={"net_sales": F.col("net_sales")},
        counts={"lines": None},
    )
    return out.select("region", F.col("order_year").cast("int"), F.col("net_sales").cast("decimal(38,2)"), "lines")


def net_sales_by_region_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net sales and line count by customer region and order year."""
    src = Sources(spark, source_dir)
    return net_sales_by_region_year_of(src.sales_facts(), src.customers_dim(), src.date_dim(), src.calendar_rows)


# --- helpers -------------------------------------------------------------------------------

def _in_calendar(facts: DataFrame, dates: DataFrame, role: str, known_only: bool = True,
                 rows: int | None = None) -> DataFrame:
    """Fact rows whose ``role`` key is a calendar key (other than -1 when ``known_only``).

    The calendar keys are broadcast when ``rows`` (the calendar's size, fixed by its bounds)
    is within the broadcast limit; the default calendar has 2,558 rows.
    """
    keys = dates.select(F.col("key").alias("__k"))
    if known_only:
        keys = keys.where(F.col("__k") != -1)
    rows = day_count(DEFAULT_START, DEFAULT_END) + 1 if rows is None else rows
    return facts.join(broadcast_if_bounded(keys, rows), facts[role] == F.col("__k"), "left_semi")


def _month_of(day_key: str):
    return F.floor(F.col(day_key) / 100).cast("bigint")


def _regions(customers: DataFrame) -> DataFrame:
    return customers.select("region").distinct()


def _region_totals(facts: DataFrame, customers: DataFrame, period: str) -> DataFrame:
    """Net sales per (region, period) where ``period`` is a fact column."""
    return star_query(facts, [region_lookup(customers)], by=["region", period], sums={"net_sales": F.col("net_sales")})


def _region_grid(customers: DataFrame, src: Sources, period: str, unit: str) -> DataFrame:
    """Every region with every calendar day or month (``unit``), without a join.

    Each region row explodes the calendar's own sequence, whose length the bounds fix.
    """
    d = F.col("__d")
    if unit == "day":
        seq = F.sequence(F.lit(src.start), F.lit(src.end), F.expr("INTERVAL 1 DAY"))
        key = date_key(d)
    else:
        seq = F.sequence(F.lit(src.start.replace(day=1)), F.lit(src.end), F.expr("INTERVAL 1 MONTH"))
        key = F.year(d).cast("bigint") * 100 + F.month(d)
    return _regions(customers).select("region", F.explode(seq).alias("__d")).select(
        "region", key.cast("bigint").alias(period))


# --- rankings and running totals ---------------------------------------------------------

def top_customers_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten customers with the highest net sales in each region."""
    src = Sources(spark, source_dir)
    totals = src.sales_facts().groupBy("customer_key").agg(F.coalesce(F.sum("net_sales"), F.lit(0)).alias("net_sales"))
    dims = src.customers_dim().where(F.col("key") != -1).select(
        F.col("key").alias("customer_key"), "name", "region")
    ranked = top_k(totals.join(dims, "customer_key"), ["region"],
                   [F.col("net_sales").desc(), F.col("customer_key").asc()], 10)
    return ranked.select("region", F.col("rank").cast("int"), "customer_key", "name",
                         F.col("net_sales").cast("decimal(38,2)"))


def top_parts_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five parts with the most units received in each calendar month."""
    src = Sources(spark, source_dir)
    facts = _in_calendar(src.sales_facts(), src.date_dim(), "receipt_date_key", rows=src.calendar_rows).where(F.col("part_key") != -1)
    totals = facts.groupBy(_month_of("receipt_date_key").alias("receipt_month_key"), "part_key").agg(
        F.coalesce(F.sum("num_parts"), F.lit(0)).alias("num_parts"))
    ranked = top_k(totals, ["receipt_month_key"], [F.col("num_parts").desc(), F.col("part_key").asc()], 5)
    return ranked.select("receipt_month_key", F.col("rank").cast("int"), "part_key",
                         F.col("num_parts").cast("decimal(38,2)"))


def customer_running_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's monthly net sales with a running total across months.

    Months are calendar months, so each customer has at most one row per calendar month and
    the running window over a customer is bounded by the calendar length.
    """
    src = Sources(spark, source_dir)
    facts = _in_calendar(src.sales_facts(), src.date_dim(), "receipt_date_key", rows=src.calendar_rows)
    monthly = facts.groupBy("customer_key", _month_of("receipt_date_key").alias("receipt_month_key")).agg(
        F.coalesce(F.sum("net_sales"), F.lit(0)).alias("net_sales"))
    w = Window.partitionBy("customer_key").orderBy("receipt_month_key").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select("customer_key", "receipt_month_key", F.col("net_sales").cast("decimal(38,2)"),
                          F.sum("net_sales").over(w).cast("decimal(38,2)").alias("running_net_sales"))


def _region_months(src: Sources) -> DataFrame:
    facts = _in_calendar(src.sales_facts(), src.date_dim(), "receipt_date_key", rows=src.calendar_rows).withColumn(
        "receipt_month_key", _month_of("receipt_date_key"))
    customers = src.customers_dim()
    sales = _region_totals(facts, customers, "receipt_month_key")
    grid = _region_grid(customers, src, "receipt_month_key", "month")
    return grid.join(sales, ["region", "receipt_month_key"], "left").select(
        "region", "receipt_month_key", F.coalesce("net_sales", F.lit(0)).cast("decimal(38,2)").alias("net_sales"))


def region_month_over_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net sales per region and calendar month, with the previous month and the % change."""
    monthly = _region_months(Sources(spark, source_dir))
    w = Window.partitionBy("region").orderBy("receipt_month_key")
    prev = F.lag("net_sales").over(w)
    out = monthly.withColumn("prev_net_sales", prev)
    change = F.when(F.col("prev_net_sales").isNull() | (F.col("prev_net_sales") == 0), F.lit(None)).otherwise(
        (F.col("net_sales") - F.col("prev_net_sales")).cast("double") * 100 / F.col("prev_net_sales").cast("double"))
    return out.select("region", "receipt_month_key", "net_sales", "prev_net_sales", change.alias("change_pct"))


def year_to_date_sales_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cumulative net sales from January to each month, per region and year."""
    monthly = _region_months(Sources(spark, source_dir))
    w = (Window.partitionBy("region", F.floor(F.col("receipt_month_key") / 100))
         .orderBy("receipt_month_key").rowsBetween(Window.unboundedPreceding, 0))
    return monthly.select("region", "receipt_month_key", "net_sales",
                          F.sum("net_sales").over(w).cast("decimal(38,2)").alias("ytd_net_sales"))


def region_moving_average_7d(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seven-day moving average of daily net sales per region; empty days count as zero."""
    src = Sources(spark, source_dir)
    facts = _in_calendar(src.sales_facts(), src.date_dim(), "receipt_date_key", rows=src.calendar_rows)
    customers = src.customers_dim()
    sales = _region_totals(facts, customers, "receipt_date_key")
    grid = _region_grid(customers, src, "receipt_date_key", "day")
    daily = grid.join(sales, ["region", "receipt_date_key"], "left").select(
        "region", "receipt_date_key", F.coalesce("net_sales", F.lit(0)).cast("decimal(38,2)").alias("net_sales"))
    w = Window.partitionBy("region").orderBy("receipt_date_key").rowsBetween(-6, 0)
    return daily.withColumn("avg_7d", F.avg(F.col("net_sales").cast("double")).over(w))


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers grouped by the month of their first order, and how many order again later."""
    src = Sources(spark, source_dir)
    facts = _in_calendar(src.sales_facts(), src.date_dim(), "order_date_key", rows=src.calendar_rows).where(F.col("customer_key") != -1)
    active = facts.select("customer_key", _month_of("order_date_key").alias("order_month")).distinct()
    cohorts = active.groupBy("customer_key").agg(F.min("order_month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    since = month_index("order_month") - month_index("cohort_month")
    counts = active.join(cohorts, "customer_key").groupBy("cohort_month", since.cast("int").alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"))
    # One row per cohort month: bounded by the calendar's months.
    return counts.join(broadcast_if_bounded(sizes, src.month_rows), "cohort_month").select(
        "cohort_month", "months_since", F.col("cohort_size").cast("bigint"),
        F.col("active_customers").cast("bigint"))


def part_pareto_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parts ranked by gross sales with each part's cumulative share of the total."""
    src = Sources(spark, source_dir)
    totals = (src.sales_facts().where(F.col("part_key") != -1).groupBy("part_key")
              .agg(F.sum("gross_sales").alias("gross_sales")).where(F.col("gross_sales").isNotNull()))
    ranked = global_rank(totals, [F.col("gross_sales").desc(), F.col("part_key").asc()], "gross_sales",
                         running_name="__running", total_name="__grand")
    return ranked.select(
        "part_key", "rank", F.col("gross_sales").cast("decimal(38,2)"),
        (F.col("__running").cast("double") / F.col("__grand").cast("double")).alias("cumulative_share"))


# --- subtotals -----------------------------------------------------------------------------

def sales_rollup_region_nation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net sales by nation within region, with region subtotals and a grand total."""
    src = Sources(spark, source_dir)
    out = star_query(
        src.sales_facts(), [region_lookup(src.customers_dim(), {"region": "region", "nation": "nation"})],
        by=["region", "nation"], sums={"net_sales": F.col("net_sales")}, counts={"lines": None},
        grouping="rollup", extra=[F.grouping_id().alias("__gid")],
    )
    level = F.when(F.col("__gid") == 0, "nation").when(F.col("__gid") == 1, "region").otherwise("total")
    return out.select(level.alias("level"), "region", "nation", F.col("net_sales").cast("decimal(38,2)"), "lines")


def sales_cube_region_brand_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net sales over every combination of region, part brand and order year, with subtotals."""
    src = Sources(spark, source_dir)
    out = star_query(
        src.sales_facts(),
        [region_lookup(src.customers_dim()), brand_lookup(src.parts_dim()),
         year_lookup(src.date_dim(), "order_date_key", src.calendar_rows)],
        by=["region", "brand", "year"], sums={"net_sales": F.col("net_sales")}, counts={"lines": None},
        grouping="cube", extra=[F.grouping_id().alias("grouping_id")],
    )
    return out.select(F.col("grouping_id").cast("int"), "region", "brand", F.col("year").cast("int"),
                      F.col("net_sales").cast("decimal(38,2)"), "lines")


# --- shares and rates ----------------------------------------------------------------------

def brand_lookup(parts: DataFrame, attrs: dict | None = None) -> Lookup:
    attrs = attrs or {"brand": "brand"}
    labels = PARTS_DIM.unknown_labels
    return Lookup("part_key", parts, attrs, {k: labels[v] for k, v in attrs.items() if v in labels})


def basket_size_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, lines and mean lines per order, by order month."""
    src = Sources(spark, source_dir)
    dates = src.date_dim().where(F.col("key") != -1)
    facts = lookup(src.sales_facts(), broadcast_if_bounded(dates, src.calendar_rows), "order_date_key",
                   {"year": "year", "month_number": "month_number"}).where(F.col("year").isNotNull())
    per_order = facts.groupBy("order_num", "year", "month_number").agg(F.count(F.lit(1)).alias("__lines"))
    out = per_order.groupBy("year", "month_number").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("__lines").alias("lines"))
    return out.select("year", "month_number", "orders", F.col("lines").cast("bigint"),
                      (F.col("lines") / F.col("orders")).cast("double").alias("avg_lines_per_order"))


def return_rate_by_part_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of lines and parts returned, by part type."""
    src = Sources(spark, source_dir)
    out = star_query(
        src.sales_facts(), [brand_lookup(src.parts_dim(), {"type": "type"})], by=["type"],
        sums={"num_parts_returned": F.when(F.col("is_returned") == 1, F.col("num_parts"))},
        counts={"lines": None, "returned_lines": F.col("is_returned") == 1},
    )
    return out.select("type", "lines", "returned_lines",
                      (F.col("returned_lines") / F.col("lines")).cast("double").alias("return_rate"),
                      F.col("num_parts_returned").cast("decimal(38,2)"))


def fulfilment_rate_by_ship_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of lines fulfilled, by ship month."""
    src = Sources(spark, source_dir)
    out = star_query(
        src.sales_facts(),
        [year_lookup(src.date_dim(), "ship_date_key", src.calendar_rows, extra={"month_number": "month_number"})],
        by=["year", "month_number"], counts={"lines": None, "fulfilled_lines": F.col("is_fulfilled") == 1},
    )
    return out.select(F.col("year").cast("int"), F.col("month_number").cast("int"), "lines", "fulfilled_lines",
                      (F.col("fulfilled_lines") / F.col("lines")).cast("double").alias("fulfilment_rate"))


def weekend_sales_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of net sales from orders placed on a Saturday or Sunday, by order year."""
    src = Sources(spark, source_dir)
    out = star_query(
        src.sales_facts(),
        [year_lookup(src.date_dim(), "order_date_key", src.calendar_rows, extra={"is_weekend": "is_weekend"})],
        by=["year"],
        sums={"weekend_net_sales": F.when(F.col("is_weekend"), F.col("net_sales")),
              "total_net_sales": F.col("net_sales")},
    )
    share = F.when(F.col("total_net_sales") == 0, F.lit(None)).otherwise(
        F.col("weekend_net_sales").cast("double") / F.col("total_net_sales").cast("double"))
    return out.select(F.col("year").cast("int"), F.col("weekend_net_sales").cast("decimal(38,2)"),
                      F.col("total_net_sales").cast("decimal(38,2)"), share.alias("weekend_share"))


DATE_ROLES = [("order", "order_date_key"), ("commit", "commit_date_key"),
              ("receipt", "receipt_date_key"), ("ship", "ship_date_key")]


def sales_by_date_role(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly sales under each of the four date roles, side by side (one pass over the facts)."""
    src = Sources(spark, source_dir)
    roles = F.explode(F.array(*[F.struct(F.lit(r).alias("role"), F.col(c).alias("role_key")) for r, c in DATE_ROLES]))
    exploded = src.sales_facts().select("gross_sales", "net_sales", roles.alias("__r")).select(
        "gross_sales", "net_sales", "__r.role", "__r.role_key")
    out = star_query(
        exploded, [year_lookup(src.date_dim(), "role_key", src.calendar_rows)], by=["role", "year"],
        sums={"gross_sales": F.col("gross_sales"), "net_sales": F.col("net_sales")}, counts={"lines": None},
    )
    return out.select("role", F.col("year").cast("int"), "lines", F.col("gross_sales").cast("decimal(38,2)"),
                      F.col("net_sales").cast("decimal(38,2)"))


def late_receipt_rate_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of lines received after their committed date, by commit month."""
    src = Sources(spark, source_dir)
    dates = src.date_dim()
    commits = _in_calendar(src.sales_facts(), dates, "commit_date_key", rows=src.calendar_rows)
    facts = _in_calendar(commits, dates, "receipt_date_key", rows=src.calendar_rows)
    out = star_query(
        facts, [year_lookup(dates, "commit_date_key", src.calendar_rows, extra={"month_number": "month_number"})],
        by=["year", "month_number"],
        counts={"lines": None, "late_lines": F.col("receipt_date_key") > F.col("commit_date_key")},
    )
    return out.select(F.col("year").cast("int"), F.col("month_number").cast("int"), "lines", "late_lines",
                      (F.col("late_lines") / F.col("lines")).cast("double").alias("late_rate"))


def delivery_days_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days from order to receipt per order year: count, shortest, longest and mean."""
    src = Sources(spark, source_dir)
    dates = src.date_dim().where(F.col("key") != -1)
    facts = lookup(src.sales_facts(), broadcast_if_bounded(dates, src.calendar_rows), "order_date_key", {"order_year": "year", "__od": "date"})
    facts = lookup(facts, broadcast_if_bounded(dates, src.calendar_rows), "receipt_date_key", {"__rd": "date"})
    facts = facts.where(F.col("__od").isNotNull() & F.col("__rd").isNotNull()).withColumn(
        "__days", F.datediff("__rd", "__od"))
    out = facts.groupBy("order_year").agg(
        F.count(F.lit(1)).alias("lines"), F.min("__days").alias("min_days"), F.max("__days").alias("max_days"),
        F.avg(F.col("__days").cast("double")).alias("avg_days"))
    return out.select(F.col("order_year").cast("int"), "lines", F.col("min_days").cast("int"),
                      F.col("max_days").cast("int"), F.col("avg_days").cast("double"))


def sales_by_discount_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines, gross and net sales for each discount rate given (NULL is its own rate)."""
    facts = Sources(spark, source_dir).sales_facts()
    out = star_query(facts, [], by=["discount"],
                     sums={"gross_sales": F.col("gross_sales"), "net_sales": F.col("net_sales")},
                     counts={"lines": None})
    return out.select("discount", "lines", F.col("gross_sales").cast("decimal(38,2)"),
                      F.col("net_sales").cast("decimal(38,2)"))


def sales_by_brand_quarter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quantity and sales by part brand and receipt quarter."""
    src = Sources(spark, source_dir)
    out = star_query(
        src.sales_facts(),
        [brand_lookup(src.parts_dim()),
         year_lookup(src.date_dim(), "receipt_date_key", src.calendar_rows, extra={"quarter": "quarter"})],
        by=["brand", "year", "quarter"],
        sums={"num_parts": F.col("num_parts"), "gross_sales": F.col("gross_sales"), "net_sales": F.col("net_sales")},
    )
    return out.select("brand", F.col("year").cast("int"), F.col("quarter").cast("int"),
                      *[F.col(m).cast("decimal(38,2)") for m in ["num_parts", "gross_sales", "net_sales"]])


def sales_by_nation_receipt_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales by customer nation, read from the monthly snapshot."""
    src = Sources(spark, source_dir)
    out = star_query(
        src.monthly_sales_snapshot(), [region_lookup(src.customers_dim(), {"nation": "nation"})],
        by=["nation", "reciept_month_key"],
        sums={m: F.col(m) for m in ["gross_sales", "sales_returned", "net_sales"]},
    )
    return out.select("nation", "reciept_month_key",
                      *[F.col(m).cast("decimal(38,2)") for m in ["gross_sales", "sales_returned", "net_sales"]])


def unknown_member_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of the line fact falls on the unknown member, for each dimension key (one pass)."""
    facts = Sources(spark, source_dir).sales_facts()
    keys = [c for c, _ in SALES_FACTS.foreign_keys]
    counts = facts.agg(F.count(F.lit(1)).alias("total_rows"),
                       *[F.count_if(F.col(c) == -1).alias(c) for c in keys])
    long = counts.unpivot(["total_rows"], keys, "column_name", "unknown_rows")
    share = F.when(F.col("total_rows") == 0, F.lit(None)).otherwise(F.col("unknown_rows") / F.col("total_rows"))
    return long.select("column_name", F.col("unknown_rows").cast("bigint"), F.col("total_rows").cast("bigint"),
                       share.cast("double").alias("share"))


# --- calendar coverage and snapshots -------------------------------------------------------

def daily_sales_snapshot_by_ship_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily snapshot under the ship-date role."""
    src = Sources(spark, source_dir)
    return daily_snapshot(src.stored_facts(), src.date_dim(), "ship_date_key", src.calendar_rows, src.fact_rows())


def quarterly_sales_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """The monthly snapshot rolled up to receipt quarter (year x 10 + quarter), customer and part."""
    src = Sources(spark, source_dir)
    out = rollup_period(src.monthly_sales_snapshot(), quarter_key("reciept_month_key"), "quarter_key",
                        ["customer_key", "part_key"], MEASURES, src.fact_rows())
    return out.select("quarter_key", "customer_key", "part_key", *[F.col(m).cast("decimal(38,2)") for m in MEASURES])


def empty_receipt_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar days (and the unknown day) on which no sale was received."""
    src = Sources(spark, source_dir)
    # Distinct receipt days are at most the calendar plus the out-of-calendar dates seen.
    seen = src.sales_facts().select(F.col("receipt_date_key").alias("key")).distinct()
    return src.date_dim().join(seen, "key", "left_anti").select(
        F.col("key").alias("receipt_date_key"), "date", "day_of_week_name")


def out_of_calendar_receipts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales whose receipt day lies outside the calendar, which the snapshots drop."""
    src = Sources(spark, source_dir)
    keys = src.date_dim().select(F.col("key").alias("__k"))
    facts = src.sales_facts().where(F.col("receipt_date_key") != -1).join(
        broadcast_if_bounded(keys, src.calendar_rows), F.col("receipt_date_key") == F.col("__k"), "left_anti")
    out = star_query(facts, [], by=["receipt_date_key"],
                     sums={"gross_sales": F.col("gross_sales"), "net_sales": F.col("net_sales")},
                     counts={"lines": None})
    return out.select("receipt_date_key", "lines", F.col("gross_sales").cast("decimal(38,2)"),
                      F.col("net_sales").cast("decimal(38,2)"))


def snapshot_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact, daily and monthly totals of every measure over the sales the calendar keeps."""
    src = Sources(spark, source_dir)
    facts, daily = src.stored_facts(), src.stored_daily()
    monthly = src.monthly_sales_snapshot(daily)
    kept = facts.join(broadcast_if_bounded(src.date_dim().select(F.col("key").alias("__k")), src.calendar_rows),
                      F.col("receipt_date_key") == F.col("__k"), "left_semi")
    fact_totals = kept.agg(*[expr.alias(name) for name, expr in snapshot_measures().items()])

    def long(df: DataFrame, exprs: list, label: str) -> DataFrame:
        return df.agg(*exprs).unpivot([], MEASURES, "measure", label).select(
            "measure", F.col(label).cast("decimal(38,2)"))

    f = fact_totals.unpivot([], MEASURES, "measure", "fact_total").select(
        "measure", F.col("fact_total").cast("decimal(38,2)"))
    d = long(daily, [total(m).alias(m) for m in MEASURES], "daily_total")
    m = long(monthly, [total(m).alias(m) for m in MEASURES], "monthly_total")
    out = f.join(d, "measure").join(m, "measure")
    agrees = (F.col("fact_total") == F.col("daily_total")) & (F.col("daily_total") == F.col("monthly_total"))
    return out.select("measure", "fact_total", "daily_total", "monthly_total", agrees.alias("agrees"))


def customers_without_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers in the dimension that never appear on a sale."""
    src = Sources(spark, source_dir)
    buyers = src.sales_facts().select(F.col("customer_key").alias("key")).distinct()
    return (src.customers_dim().where(F.col("key") != -1).join(buyers, "key", "left_anti")
            .select("key", "name", "nation", "region"))


def parts_never_sold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parts in the dimension that no order line has sold."""
    src = Sources(spark, source_dir)
    sold = src.sales_facts().select(F.col("part_key").alias("key")).distinct()
    return (src.parts_dim().where(F.col("key") != -1).join(sold, "key", "left_anti")
            .select("key", "name", "brand", "price"))


def sales_by_market_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net sales by the buyer's market segment, with segment codes upper-cased and trimmed.

    The customer dimension carries no segment, so the extract supplies it; facts are first
    summed per customer, then joined to the extract.  Unknown or unmatched customers and blank
    segments fall under 'UNKNOWN'.
    """
    src = Sources(spark, source_dir)
    per_customer = src.sales_facts().groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("net_sales").alias("net_sales"))
    segments = src.table("customer_master", ["c_custkey", "c_mktsegment"]).select(
        F.col("c_custkey").alias("customer_key"), F.upper(F.trim("c_mktsegment")).alias("segment"))
    joined = per_customer.join(segments, "customer_key", "left").withColumn(
        "segment", F.when(F.col("segment").isNull() | (F.col("segment") == ""), "UNKNOWN").otherwise(F.col("segment")))
    return joined.groupBy("segment").agg(
        F.count(F.when(F.col("customer_key") != -1, 1)).cast("bigint").alias("customers"),
        F.sum("lines").cast("bigint").alias("lines"),
        F.coalesce(F.sum("net_sales"), F.lit(0)).cast("decimal(38,2)").alias("net_sales"))


def sales_restatement_by_arrival(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each receipt month's net sales was known after how many months.

    A line is known once both it and its order have arrived.  Lines received outside the calendar
    are left out, as in the snapshots.  The running sums go over one row per month and delay.
    """
    lines = read_typed(spark, source_dir, "order_line", [*WAREHOUSE_COLUMNS["order_line"], "ingested_at"])
    headers = read_typed(spark, source_dir, "order_header", ["o_orderkey", "ingested_at"]).withColumnRenamed("ingested_at", "order_arrived")
    received = require_grain(lines, ["l_linenumber"]).where(F.col("l_receiptdate").between(DEFAULT_START, DEFAULT_END))
    joined = join_header_lines(received, headers, "l_orderkey", "o_orderkey").withColumns({
        "known": F.greatest("ingested_at", "order_arrived"), "is_returned": status_flag("l_returnflag", "R"),
        "receipt_month_key": month_key(date_key("l_receiptdate"))})
    after = (F.year("known") - F.year("l_receiptdate")) * 12 + F.month("known") - F.month("l_receiptdate")
    sums = joined.where("known is not null").groupBy("receipt_month_key", after.alias("months_after")).agg(
        F.count("*").alias("lines"), F.coalesce(F.sum(net_sales("l_extendedprice", "l_discount", "l_tax", "is_returned")), F.lit(0)).cast("decimal(38,2)").alias("net_sales"))
    month = Window.partitionBy("receipt_month_key")
    known = F.sum("net_sales").over(month.orderBy("months_after")).cast("decimal(38,2)")
    whole = F.sum("net_sales").over(month).cast("double")
    return sums.select("receipt_month_key", "months_after", "lines", "net_sales", known.alias("known_net_sales"),
                       F.when(whole != 0, known.cast("double") / whole).alias("known_share"))
