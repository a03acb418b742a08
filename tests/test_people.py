"""Merging the accounts of one person, and erasing closed accounts."""

from collections import Counter

from pyspark.sql import functions as F

from starloom.plans import erasure, people
from starloom.plans.customer_versions import customers_dim_versions
from starloom.plans.customers import customers_history_scd2
from starloom.plans.warehouse import customers_dim_table
from starloom.sources.store import Warehouse


def test_a_person_has_the_first_known_value_of_any_account(spark):
    # Made-up accounts: 1, 2 and 3 are linked by phone, then by name and address.
    accounts = spark.createDataFrame([
        (1, None, "1 Elm St", "555-000-1111"), (2, "Ann Example", "2 Oak St", "5550001111"), (3, "ANN  example ", "2 oak st", None),
        (4, None, None, None), (5, "", "", "12")], "c_custkey bigint, c_name string, c_address string, c_phone string")
    dim = spark.createDataFrame([(3, "N3", "R3"), (2, "N2", "R2"), (5, "N5", None)], "key bigint, nation string, region string")
    map_ = people.account_people(accounts)
    assert {tuple(r) for r in map_.collect()} == {(1, 1), (2, 1), (3, 1), (4, 4), (5, 5)}
    merged = {tuple(r) for r in people.merged_members(accounts, map_, dim).collect()}
    assert merged == {(1, "Ann Example", "1 Elm St", "N2", "R2", "555-000-1111", 3), (5, "", "", "N5", None, "12", 1)}


def test_erased_accounts_stay_erased(spark, sf001, tmp_path):
    before = customers_dim_versions(spark, sf001, f"{tmp_path}/plain")
    rows = erasure.erase_closed_accounts(spark, sf001, f"{tmp_path}/wh")
    erased = {r.customer_key for r in rows.where("is_erased").collect()}
    assert erased and rows.count() == before.count()
    wh = Warehouse(spark, f"{tmp_path}/wh", None)

    def stored():
        return {spec.name: Counter(map(str, wh.read(spec.name).collect())) for spec in erasure.personal_tables(wh)}

    first = stored()
    assert len(first) == 4 and all(len(wh.versions(name)) == 1 for name in first)
    for spec in erasure.personal_tables(wh):
        closed = wh.read(spec.name).where(F.col(spec.account).isin(erased))
        assert all(closed.where(~F.col(c).eqNullSafe(label)).isEmpty() for c, label in spec.erased_labels.items())
    # Erasing again changes nothing; neither does a rebuild from the sources, which still have the values.
    other = erasure.erase(wh)
    assert stored() == first
    assert len(other) == 4  # what another object wrote is listed, not removed
    for build in (customers_dim_table, customers_history_scd2, customers_dim_versions):
        build(spark, sf001, wh)
    assert stored() == first


def test_people_lose_the_values_of_erased_accounts(spark, sf001, tmp_path):
    erasure.erase_closed_accounts(spark, sf001, str(tmp_path))
    wh = Warehouse(spark, str(tmp_path), None)
    closed = {r[0] for r in wh.read("erased_accounts").collect()}
    merged = people.merge_duplicate_customers(spark, sf001, str(tmp_path))
    alone = merged.where(F.col("key").isin(closed) & (F.col("accounts") == 1))
    assert alone.count() > 0 and alone.where("name is not null or address is not null or phone is not null").isEmpty()
    erasure.erase(wh)
    assert wh.read("people_dim").where(F.col("key").isin(closed) & (F.col("name") != "unknown name")).isEmpty()
