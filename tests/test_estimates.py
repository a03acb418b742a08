"""Estimates checked against exact answers, error bounds and held-out accuracy."""

import math

from pyspark.sql import functions as F

from starloom.plans import estimates
from starloom.plans.warehouse import Sources
from starloom.operators.joins import lookup


def test_distinct_customers_within_five_percent(spark, sf001):
    src = Sources(spark, sf001)
    facts = src.sales_facts()
    keys = src.date_dim().where("key <> -1").select(F.col("key").alias("receipt_date_key"))
    exact = {r[0]: r[1] for r in facts.join(keys, "receipt_date_key", "left_semi").where("customer_key <> -1")
             .groupBy(F.floor(F.col("receipt_date_key") / 100)).agg(F.countDistinct("customer_key")).collect()}
    got = {r.receipt_month_key: r.approx_customers
           for r in estimates.approx_distinct_customers_by_month(spark, sf001).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_quantiles_within_rank_error(spark, sf001):
    src = Sources(spark, sf001)
    facts = lookup(src.sales_facts().where("net_sales IS NOT NULL"), src.customers_dim(), "customer_key",
                   {"region": "region"}, {"region": "unknown region"})
    values = {}
    for r in facts.select("region", "net_sales").collect():
        values.setdefault(r.region, []).append(r.net_sales)
    got = estimates.approx_net_sales_quantiles_by_region(spark, sf001).collect()
    assert {r.region for r in got} == set(values)
    for r in got:
        v = sorted(values[r.region])
        n = len(v)
        assert r.n == n
        for q, est in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == est]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_heavy_hitters_bounds(spark, sf001):
    facts = Sources(spark, sf001).sales_facts().where("part_key <> -1")
    n = facts.count()
    exact = {r.part_key: r["count"] for r in facts.groupBy("part_key").count().collect()}
    got = {r.part_key: r.approx_lines for r in estimates.heavy_hitter_parts(spark, sf001).collect()}
    assert all(p in got for p, c in exact.items() if c >= 0.01 * n)
    assert all(exact[p] >= 0.005 * n for p in got)
    assert all(abs(got[p] - exact[p]) <= 0.001 * n for p in got)


def test_sample_estimate_near_exact(spark, sf001):
    src = Sources(spark, sf001)
    exact = {r.region: float(r.s) for r in lookup(src.sales_facts(), src.customers_dim(), "customer_key",
                                                   {"region": "region"}, {"region": "unknown region"})
             .groupBy("region").agg(F.coalesce(F.sum("net_sales"), F.lit(0)).alias("s")).collect()}
    got = estimates.sampled_net_sales_by_region(spark, sf001, fraction=0.3).collect()
    for r in got:
        assert abs(r.estimated_net_sales - exact[r.region]) <= 5 * r.standard_error + 1e-6


def test_return_model_beats_chance_on_held_out_lines(spark, sf001):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    scored = estimates.return_propensity_model(spark, sf001)
    test = scored.where("split = 'test'").select(F.col("is_returned").cast("double").alias("label"),
                                                  F.col("return_probability").alias("raw"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="raw", labelCol="label").evaluate(test)
    assert auc > 0.7
    assert scored.count() == Sources(spark, sf001).sales_facts().count()


def test_return_model_scores_stored_features(spark, sf0001):
    # Reading the extracts again would mean joining them again for each step of the fit.
    assert not [f for f in estimates.return_propensity_model(spark, sf0001).inputFiles() if f.endswith(("order_line.parquet", "order_header.parquet"))]


def test_forecast_has_horizon_rows_per_region(spark, sf001):
    out = estimates.monthly_net_sales_forecast(spark, sf001, horizon=3).collect()
    regions = {r.region for r in out}
    assert len(out) == 3 * len(regions)
    # The last order is of August 1998, so July is the last whole month.
    assert {r.forecast_month_key for r in out} == {199808, 199809, 199810}


def test_forecast_is_near_the_last_whole_year(spark, sf001):
    year = Sources(spark, sf001).monthly_sales_snapshot().where("reciept_month_key between 199708 and 199807")
    mean = float(year.agg(F.sum("net_sales")).first()[0]) / 12
    forecast = sum(r.forecast_net_sales for r in estimates.monthly_net_sales_forecast(spark, sf001, horizon=12).collect()) / 12
    assert abs(forecast / mean - 1) < 0.2
