"""Estimates over the line fact: sketches, a sample, a return model and a forecast.

These trade exactness for speed or answer questions with no exact answer: distinct counts by
HyperLogLog++, quantiles by Greenwald-Khanna summaries, frequent parts by Misra-Gries
counters, totals from a Bernoulli sample, return propensity by logistic regression, and
monthly net sales by a trend-and-season fit.  All of them run as Spark aggregations or Spark ML
over the whole fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import month_index
from ..functions.times import day_of_key
from ..operators.joins import lookup
from ..operators.star import star_query
from ..session import run_dir
from .reports import _in_calendar, _month_of, _region_grid, region_lookup
from .warehouse import Sources


def approx_distinct_customers_by_month(spark: SparkSession, source_dir: str, rsd: float = 0.01) -> DataFrame:
    """Distinct buying customers per receipt month, within about ``rsd`` relative error."""
    src = Sources(spark, source_dir)
    facts = _in_calendar(src.sales_facts(), src.date_dim(), "receipt_date_key", rows=src.calendar_rows).where(F.col("customer_key") != -1)
    return facts.groupBy(_month_of("receipt_date_key").alias("receipt_month_key")).agg(
        F.approx_count_distinct("customer_key", rsd).cast("double").alias("approx_customers"))


def approx_net_sales_quantiles_by_region(spark: SparkSession, source_dir: str, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of line net sales per customer region.

    ``percentile_approx`` with ``accuracy`` a gives a value whose rank is within n/a of the
    exact one; a = 10000 keeps it well inside a hundredth of n.
    """
    src = Sources(spark, source_dir)
    valued = src.sales_facts().where(F.col("net_sales").isNotNull())
    facts = lookup(valued, src.customers_dim(), "customer_key", {"region": "region"}, {"region": "unknown region"})
    q = F.percentile_approx("net_sales", [0.5, 0.9, 0.99], accuracy)
    out = facts.groupBy("region").agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
    return out.select("region", F.col("n").cast("bigint"),
                      *[F.col("__q")[i].cast("decimal(18,2)").alias(name) for i, name in enumerate(["p50", "p90", "p99"])])


def heavy_hitter_parts(spark: SparkSession, source_dir: str, share: float = 0.01, tracked: int = 10_000) -> DataFrame:
    """Parts on at least ``share`` of the order lines, with approximate counts, in one pass.

    With 10,000 items tracked a count is off by about 0.02 % of the lines at most, so a listing from
    95 % of ``share`` on has every part at ``share`` or above and none below nine tenths of it.
    """
    facts = Sources(spark, source_dir).sales_facts().where(F.col("part_key") != -1)
    most = int(2 / share)  # more parts than can have half the share
    found = facts.agg(F.count("*").alias("n"), F.expr(f"approx_top_k(part_key, {most}, {tracked})").alias("top"))
    return (found.select("n", F.explode("top").alias("part")).where(F.col("part.count") >= F.col("n") * (0.95 * share))
            .select(F.col("part.item").alias("part_key"), F.col("part.count").alias("approx_lines")))


def sampled_net_sales_by_region(spark: SparkSession, source_dir: str, fraction: float = 0.1, seed: int = 17) -> DataFrame:
    """Net sales per region estimated from a Bernoulli sample of fact rows, scaled up.

    The estimate is the Horvitz-Thompson total (sample sum / fraction) with its standard
    error sqrt((1 - f) / f^2 x sum of squares in the sample).
    """
    src = Sources(spark, source_dir)
    # Each line has one header at most, so lines can be drawn before they are joined.
    sample = src.sales_facts(src.order_line().sample(withReplacement=False, fraction=fraction, seed=seed))
    sample = sample.withColumn("__x", F.coalesce(F.col("net_sales"), F.lit(0)).cast("double"))
    out = star_query(sample, [region_lookup(src.customers_dim())], by=["region"],
                     sums={"__sum": F.col("__x"), "__sq": F.col("__x") * F.col("__x")},
                     counts={"sampled_lines": None})
    f = F.lit(fraction)
    return out.select(
        "region", "sampled_lines",
        (F.col("__sum") / f).alias("estimated_net_sales"),
        F.sqrt((1 - f) / (f * f) * F.col("__sq")).alias("standard_error"),
        (F.col("sampled_lines") / f).alias("estimated_lines"))


def return_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per fact line with the model's label and raw features."""
    src = Sources(spark, source_dir)
    facts = src.sales_facts()
    facts = lookup(facts, src.customers_dim(), "customer_key", {"region": "region"}, {"region": "unknown region"})
    facts = lookup(facts, src.parts_dim(), "part_key", {"part_type": "type", "brand": "brand"},
                   {"part_type": "unknown type", "brand": "unknown brand"})

    def day(c):
        return F.when(F.col(c) != -1, day_of_key(c))

    od, cd, rd, sd = day("order_date_key"), day("commit_date_key"), day("receipt_date_key"), day("ship_date_key")

    def days(a, b):
        # Placeholder and mistyped dates give huge gaps; the logarithm keeps them from ruling.
        gap = F.coalesce(F.datediff(a, b), F.lit(0))
        return F.signum(gap) * F.log1p(F.abs(gap))

    period = F.when(rd.isNotNull(), F.concat(F.year(rd).cast("string"), F.lit("Q"), F.quarter(rd).cast("string"))).otherwise("none")
    return facts.select(
        "order_num", "line_item_num", F.col("is_returned").cast("double").alias("label"),
        F.coalesce("region", F.lit("none")).alias("region"),
        F.coalesce("part_type", F.lit("none")).alias("part_type"),
        days(sd, od).alias("ship_days"),
        days(rd, sd).alias("transit_days"),
        days(rd, cd).alias("days_past_commit"),
        period.alias("receipt_period"),
        F.coalesce(F.col("gross_sales"), F.lit(0)).cast("double").alias("gross_sales"),
        F.coalesce(F.col("discount"), F.lit(0)).cast("double").alias("discount"),
        (od.isNull() | rd.isNull()).cast("double").alias("missing_dates"),
        # Lines are split into training and held-out sets by a hash of their order.
        F.when(F.abs(F.xxhash64("order_num")) % 5 == 0, "test").otherwise("train").alias("split"),
    )


def return_model_pipeline():
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler

    numeric = ["ship_days", "transit_days", "days_past_commit", "gross_sales", "discount", "missing_dates"]
    categorical = ["region", "part_type", "receipt_period"]
    index = StringIndexer(inputCols=categorical, outputCols=[f"{c}_i" for c in categorical], handleInvalid="keep")
    encode = OneHotEncoder(inputCols=[f"{c}_i" for c in categorical], outputCols=[f"{c}_v" for c in categorical],
                           handleInvalid="keep")
    assemble = VectorAssembler(inputCols=numeric, outputCol="numeric")
    scale = StandardScaler(inputCol="numeric", outputCol="numeric_s", withMean=True, withStd=True)
    features = VectorAssembler(inputCols=["numeric_s", *[f"{c}_v" for c in categorical]], outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001)
    return Pipeline(stages=[index, encode, assemble, scale, features, model])


def return_propensity_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit a logistic model of returns on the training lines and score every line.

    Each step of the fit reads the features, so they are joined once and stored.
    """
    from pyspark.ml.functions import vector_to_array
    path = run_dir(spark, "return-features")
    return_features(spark, source_dir).write.parquet(path)
    data = spark.read.parquet(path)
    fitted = return_model_pipeline().fit(data.where(F.col("split") == "train"))
    scored = fitted.transform(data)
    return scored.select("order_num", "line_item_num", F.col("label").cast("int").alias("is_returned"),
                         vector_to_array("probability")[1].alias("return_probability"), "split")


#: Months within which the lines of an order are received.
DELIVERY_MONTHS = 5


def monthly_net_sales_forecast(spark: SparkSession, source_dir: str, horizon: int = 3) -> DataFrame:
    """Next months' net sales per region from the monthly snapshot.

    Per region, a least-squares trend over the month index plus a seasonal term (the mean
    residual of the calendar month), fitted with Spark's regression aggregates.  The history ends
    before the month of the last order, as receipts only trail off from then on, and starts
    ``DELIVERY_MONTHS`` after the first one, when they have reached their full number.
    """
    src = Sources(spark, source_dir)
    monthly = src.monthly_sales_snapshot().where(F.col("reciept_month_key") != -1)
    customers = src.customers_dim()
    sales = star_query(monthly, [region_lookup(customers)], by=["region", "reciept_month_key"],
                       sums={"net_sales": F.col("net_sales")})
    # Every region over every calendar month, an empty month counting as zero.
    grid = _region_grid(customers, src, "reciept_month_key", "month")
    history = grid.join(sales, ["region", "reciept_month_key"], "left").fillna(0, ["net_sales"])
    ordered = src.table("order_header").where(F.col("o_orderdate").between(F.lit(src.start), F.lit(src.end)))
    first, last = ordered.agg(F.min("o_orderdate"), F.max("o_orderdate")).first()
    if last is not None:
        month = month_index("reciept_month_key")
        history = history.where(month.between(first.year * 12 + first.month - 1 + DELIVERY_MONTHS, last.year * 12 + last.month - 2))
    history = history.withColumns({"t": month_index("reciept_month_key").cast("double"),
                                   "y": F.col("net_sales").cast("double"),
                                   "moy": (F.col("reciept_month_key") % 100).cast("int")})
    fit = history.groupBy("region").agg(
        F.regr_slope("y", "t").alias("slope"), F.regr_intercept("y", "t").alias("intercept"),
        F.max("t").alias("last_t"), F.count(F.lit(1)).alias("months"))
    resid = history.join(fit, "region").withColumn(
        "r", F.col("y") - (F.col("intercept") + F.col("slope") * F.col("t")))
    season = resid.groupBy("region", "moy").agg(F.avg("r").alias("seasonal"))
    steps = fit.select("region", "slope", "intercept", "last_t", "months",
                       F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    ahead = steps.withColumn("t", F.col("last_t") + F.col("step")).withColumns({
        "year": F.floor(F.col("t") / 12).cast("bigint"),
        "moy": (F.col("t") % 12 + 1).cast("int")})
    out = ahead.join(season, ["region", "moy"], "left").select(
        "region", (F.col("year") * 100 + F.col("moy")).alias("forecast_month_key"), "step",
        (F.coalesce(F.col("intercept"), F.lit(0.0)) + F.coalesce(F.col("slope"), F.lit(0.0)) * F.col("t")
         + F.coalesce(F.col("seasonal"), F.lit(0.0))).alias("forecast_net_sales"),
        F.col("months").alias("history_months"))
    return out
