"""Reports on orders and the customers behind them: baskets, backlog, buying habits and reach."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import date_key, month_key
from ..functions.dates import quarter_key
from ..functions.times import day_of_key
from ..operators.baskets import item_pairs
from ..operators.joins import lookup
from ..operators.levels import interval_changes, running_levels
from ..operators.ranking import count_below
from ..session import run_dir
from ..sources.tables import read_typed
from .fact_merge import current_facts
from .warehouse import PARTS_DIM, Sources

#: Longest pause between two order dates of a phase of regular buying.
PAUSE_DAYS = 30
#: Registers of a distinct-count sketch, as a power of two: a standard error of 0.6%.
SKETCH_SIZE = 15


def _stored(df: DataFrame, label: str) -> DataFrame:
    path = run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _in_calendar(src: Sources, key: str) -> Column:
    """Whether a day key is one of the calendar's days."""
    return F.col(key).between(date_key(F.lit(src.start)), date_key(F.lit(src.end)))


def parts_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every two parts on one order: the orders that hold both, and how far that is beyond chance.

    ``lift`` is 1 for parts that meet as often as their own numbers of orders would have it.
    """
    facts = Sources(spark, source_dir).sales_facts()
    items = _stored(facts.where("part_key <> -1").select("order_num", "part_key").distinct(), "baskets")
    baskets = float(items.select("order_num").distinct().count())
    orders = items.groupBy("part_key").agg(F.count("*").alias("part_orders"))
    others = orders.select(F.col("part_key").alias("other_part_key"), F.col("part_orders").alias("other_part_orders"))
    pairs = item_pairs(items, "order_num", "part_key").withColumnsRenamed(
        {"first": "part_key", "second": "other_part_key", "together": "orders_together"})
    chance = F.col("part_orders").cast("double") * F.col("other_part_orders")
    return pairs.join(orders, "part_key").join(others, "other_part_key").select(
        "part_key", "other_part_key", "orders_together", "part_orders", "other_part_orders",
        (F.col("orders_together") * F.lit(baskets) / chance).alias("lift"))


def customer_rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recency, frequency and monetary scores from 1 to 5 for every customer who bought.

    A score tells in which fifth of the customers one is by the number that do strictly worse, so
    customers with equal values have equal scores.
    """
    src = Sources(spark, source_dir)
    bought = src.sales_facts().where((F.col("customer_key") != -1) & _in_calendar(src, "order_date_key"))
    # An order has one customer, so it is combined first and counted once.
    per_order = bought.groupBy("customer_key", "order_num").agg(F.max("order_date_key").alias("day"), F.sum("net_sales").alias("net_sales"))
    customers = _stored(per_order.groupBy("customer_key").agg(
        day_of_key(F.max("day")).alias("last"), F.count("*").alias("orders"),
        F.coalesce(F.sum("net_sales"), F.lit(0)).cast("decimal(38,2)").alias("net_sales")), "customer-values")
    everyone, latest = customers.agg(F.count("*"), F.max("last")).first()
    scored = customers.withColumn("recency_days", F.datediff(F.lit(latest).cast("date"), "last"))
    for value, name, descending in (("recency_days", "recency", True), ("orders", "frequency", False), ("net_sales", "monetary", False)):
        scored = count_below(scored, value, f"{name}_worse", descending)
    score = lambda name: (1 + F.expr(f"5 * {name}_worse div {max(everyone, 1)}")).cast("int").alias(f"{name}_score")
    return scored.select("customer_key", "recency_days", "orders", "net_sales", *[score(n) for n in ("recency", "frequency", "monetary")])


def open_orders_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order backlog on every calendar day: orders and lines not yet received, and their worth.

    A line is open from its order day on and no longer on its receipt day, and in transit from its ship
    day on.  Lines without both dates in the calendar are left out.
    """
    src = Sources(spark, source_dir)
    lines = _stored(current_facts(spark, source_dir).where(
        _in_calendar(src, "order_date_key") & _in_calendar(src, "receipt_date_key")).select(
        "order_num", "order_date_key", "ship_date_key", "receipt_date_key", "gross_sales"), "open-lines")
    ordered, shipped, received = (F.col(f"{c}_date_key") for c in ("order", "ship", "receipt"))
    one = F.lit(1).cast("long")
    # All lines of an order are ordered on one day, so it is open until the last is received.
    orders = lines.groupBy("order_num", "order_date_key").agg(F.max("receipt_date_key").alias("receipt_date_key"))
    sent = F.when(shipped != -1, F.greatest(ordered, shipped))
    changes = [interval_changes(orders, ordered, received, {"open_orders": one}),
               interval_changes(lines, ordered, received, {"open_lines": one, "open_gross_sales": F.col("gross_sales")}),
               interval_changes(lines, sent, received, {"lines_in_transit": one})]
    days = src.date_dim().where("key <> -1").select(F.col("key").alias("date_key"))
    return running_levels(days, "date_key", changes).select(
        "date_key", "open_orders", "open_lines", "lines_in_transit", F.col("open_gross_sales").cast("decimal(38,2)"))


def customer_buying_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Phases of regular buying: a customer's order dates with pauses of at most 30 days between them."""
    src = Sources(spark, source_dir)
    bought = src.sales_facts().where((F.col("customer_key") != -1) & _in_calendar(src, "order_date_key"))
    days = bought.groupBy("customer_key", "order_date_key", "order_num").agg(F.sum("net_sales").alias("net_sales")).groupBy(
        "customer_key", "order_date_key").agg(F.count("*").alias("orders"), F.sum("net_sales").alias("net_sales"))
    # Dates are whole days, so half a day more than the pause leaves no doubt about its last day.
    phase = F.session_window(day_of_key("order_date_key").cast("timestamp_ntz"), f"{PAUSE_DAYS} days 12 hours")
    phases = days.groupBy("customer_key", phase).agg(
        F.min("order_date_key").alias("first_order_date_key"), F.max("order_date_key").alias("last_order_date_key"),
        F.sum("orders").alias("orders"), F.coalesce(F.sum("net_sales"), F.lit(0)).cast("decimal(38,2)").alias("net_sales"))
    # A customer has no more phases than the calendar has months.
    order = Window.partitionBy("customer_key").orderBy("first_order_date_key")
    before = F.lag("last_order_date_key").over(order)
    return phases.select("customer_key", F.row_number().over(order).alias("session"), "first_order_date_key", "last_order_date_key", "orders",
                         "net_sales", F.datediff(day_of_key("first_order_date_key"), day_of_key(before)).alias("days_since_previous"))


def allocate_order_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order's stated total spread over its lines by their gross sales, exact to the cent.

    Shares are rounded down, and the cents left go one each to the lines that lost most by it, of
    equals to the one with the smaller line number.  If no line has gross sales, all weigh the same.
    """
    totals = read_typed(spark, source_dir, "order_header", ["o_orderkey", "o_totalprice"]).select(
        F.col("o_orderkey").alias("order_num"), (F.col("o_totalprice") * 100).cast("decimal(17,0)").alias("total"))
    lines = current_facts(spark, source_dir).select(
        "order_num", "line_item_num", "part_key", F.greatest(F.coalesce(F.col("gross_sales") * 100, F.lit(0)), F.lit(0)).cast("decimal(20,0)").alias("weight"))
    order = Window.partitionBy("order_num")
    joined = lines.join(totals, "order_num").withColumn("all", F.sum("weight").over(order).cast("decimal(20,0)"))
    joined = joined.withColumn("weight", F.when(F.col("all") == 0, 1).otherwise(F.col("weight")).cast("decimal(20,0)")).withColumn(
        "all", F.sum("weight").over(order).cast("decimal(20,0)"))
    product = (F.col("total") * F.col("weight")).cast("decimal(38,0)")
    lost = joined.withColumn("lost", F.pmod(product, F.col("all"))).withColumn("cents", ((product - F.col("lost")) / F.col("all")).cast("decimal(20,0)"))
    left = F.col("total") - F.sum("cents").over(order)
    place = F.row_number().over(order.orderBy(F.col("lost").desc(), "line_item_num"))
    cents = F.col("cents") + F.when(place <= left, 1).otherwise(0)
    return lost.select("order_num", "line_item_num", "part_key", (cents / 100).cast("decimal(18,2)").alias("allocated_total"))


def monthly_brand_reach(src: Sources) -> DataFrame:
    """A sketch of the customers that each brand reached in each receipt month."""
    sold = src.sales_facts().where((F.col("customer_key") != -1) & _in_calendar(src, "receipt_date_key")).select(
        "customer_key", "part_key", month_key("receipt_date_key").alias("month")).distinct()
    branded = lookup(sold, src.parts_dim(), "part_key", {"brand": "brand"}, {"brand": PARTS_DIM.unknown_labels["brand"]})
    return branded.groupBy("brand", "month").agg(F.hll_sketch_agg("customer_key", SKETCH_SIZE).alias("customers"))


def brand_reach_by_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """About how many different customers each brand reached per month, quarter and year.

    Only the monthly sketches are made from the sales.  They are stored, and merged for longer periods.
    """
    months = _stored(monthly_brand_reach(Sources(spark, source_dir)), "brand-reach")
    periods = F.array(*[F.struct(F.lit(name).alias("period_type"), key.cast("bigint").alias("period_key")) for name, key in (
        ("month", F.col("month")), ("quarter", quarter_key("month")), ("year", F.floor(F.col("month") / 100)))])
    return months.select("brand", "customers", F.explode(periods).alias("period")).groupBy("brand", "period.period_type", "period.period_key").agg(
        F.hll_sketch_estimate(F.hll_union_agg("customers")).cast("double").alias("approx_customers"))
