"""The clustered line fact: the same rows, and few files for a report on one key."""

from starloom.plans import clustering
from starloom.plans.warehouse import SALES_FACTS, Sources
from starloom.sources.store import Warehouse


def test_reports_on_one_key_need_few_files(spark, sf001, tmp_path):
    files = clustering.cluster_sales_facts(spark, sf001, str(tmp_path), files=64).collect()
    stored, facts = Warehouse(spark, str(tmp_path), None).read(SALES_FACTS), Sources(spark, sf001).sales_facts()
    assert sorted(map(str, stored.collect())) == sorted(map(str, facts.collect()))
    assert sum(r.rows for r in files) == stored.count() and len(files) > 50
    for column in clustering.CLUSTERED_BY:
        values = [r[0] for r in facts.select(column).distinct().collect() if r[0] != -1]
        read = sum(r[f"first_{column}"] <= v <= r[f"last_{column}"] for r in files for v in values)
        assert read < 0.5 * len(files) * len(values)


def test_no_rows(spark, tmp_path):
    none = spark.createDataFrame([], SALES_FACTS.ddl())
    assert clustering.write_clustered(Warehouse(spark, str(tmp_path), None), none, 4).count() == 0
