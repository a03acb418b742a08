"""One customer per person: the accounts of a person merged in the dimension and on the sales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.store import ERASED_ACCOUNTS, Warehouse, relabelled
from ..sources.tables import read_typed
from ..spec import ColumnSpec as C
from ..spec import TableSpec
from .customers import KEY, duplicate_clusters
from .warehouse import CUSTOMERS_DIM, SALES_FACTS, Sources

ACCOUNT_PEOPLE = TableSpec(
    "account_people", (C("account_key", "bigint", False), C("person_key", "bigint", False)), primary_key=("account_key",))
PEOPLE_DIM = TableSpec(
    "people_dim", (*CUSTOMERS_DIM.columns, C("accounts", "bigint", False), C("fact_rows", "bigint", False)), primary_key=("key",))
PEOPLE_FACTS = TableSpec(
    "sales_facts_by_person", SALES_FACTS.columns, primary_key=SALES_FACTS.primary_key, foreign_keys=(("customer_key", "people_dim"),))


def account_people(accounts: DataFrame) -> DataFrame:
    """The person of every account: the smallest account key among those linked to it."""
    return accounts.select(KEY).join(duplicate_clusters(accounts), KEY, "left").select(
        F.col(KEY).alias("account_key"), F.coalesce("cluster_id", KEY).alias("person_key"))


def merged_members(accounts: DataFrame, people: DataFrame, dim: DataFrame) -> DataFrame:
    """One dimension row per person that has an account in ``dim``, with the number of accounts.

    Name, address and phone each come from the person's first account that has one; nation and region
    come together from the first account in ``dim``.
    """

    def first(value: str, known: str) -> Column:
        return F.min_by(value, F.when(F.col(known).isNotNull(), F.col(KEY)))

    places = dim.select(F.col("key").alias("dim_key"), F.struct("nation", "region").alias("place"))
    joined = accounts.join(people, accounts[KEY] == people["account_key"]).join(places, accounts[KEY] == places["dim_key"], "left")
    merged = joined.groupBy(F.col("person_key").alias("key")).agg(
        *[first(f"c_{c}", f"c_{c}").alias(c) for c in ("name", "address", "phone")],
        first("place", "dim_key").alias("place"), F.count("dim_key").alias("placed"), F.count("*").alias("accounts"))
    return merged.where("placed > 0").select("key", "name", "address", "place.nation", "place.region", "phone", "accounts")


def merge_duplicate_customers(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """The customer dimension with one row per person, stored with the account map and the line fact.

    Sales of an account that the customer master lacks keep its key.  Accounts erased in the target link
    people as before, but give them no name, address or phone.
    """
    src = Sources(spark, source_dir)
    wh = Warehouse(spark, target)
    accounts = read_typed(spark, source_dir, "customer_master", [KEY, "c_name", "c_address", "c_phone"])
    people = wh.write(account_people(accounts), ACCOUNT_PEOPLE)
    if wh.exists(ERASED_ACCOUNTS.name):
        accounts = relabelled(accounts, KEY, wh.read(ERASED_ACCOUNTS), dict.fromkeys(["c_name", "c_address", "c_phone"]))
    facts = src.sales_facts().join(people, F.col("customer_key") == F.col("account_key"), "left")
    facts = wh.write(facts.withColumn("customer_key", F.coalesce("person_key", "customer_key")), PEOPLE_FACTS)
    sold = facts.groupBy(F.col("customer_key").alias("key")).agg(F.count("*").alias("fact_rows"))
    dim = src.customers_dim()
    unknown = dim.where("key = -1").withColumn("accounts", F.lit(0).cast("bigint"))
    members = merged_members(accounts, people, dim.where("key <> -1")).unionByName(unknown)
    return wh.write(members.join(sold, "key", "left").fillna(0, ["fact_rows"]), PEOPLE_DIM)
