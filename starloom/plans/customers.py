"""Customer accounts over time: the change feed, the current state, the version history, and
the links between accounts that belong to one person.

The opening extract (``customer_master``) is followed by a change feed (``customer_updates``)
whose rows may be replayed, late, or carry an invalid operation.  Invalid rows are diverted
to a quarantine table and never merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.times import day_of_key, epoch_micros, ntz
from ..operators.changes import (
    current_records,
    initial_state,
    latest_change,
    merge_current_state,
    quarantine_changes,
    valid_changes,
    version_history,
)
from ..operators.graph import connected_components
from ..operators.joins import hot_keys, join_unique
from ..operators.sequence import forward_fill
from ..session import run_dir
from ..sources.tables import read_typed
from ..sources.store import Warehouse, latest_version
from ..spec import ColumnSpec, TableSpec
from .warehouse import CUSTOMERS_DIM, Sources, customers_dim, store_table

KEY = "c_custkey"
ATTRIBUTES = ["c_name", "c_address", "c_nationkey", "c_phone", "c_mktsegment", "c_acctbal"]
# When the opening extract's accounts first became valid.
HISTORY_START = "1992-01-01 00:00:00"
# The stored history, and the changes it leaves out.
HISTORY, HISTORY_QUARANTINE = "customers_history", "customers_history_quarantine"


def account_table(name: str, df: DataFrame) -> TableSpec:
    """The spec of a stored table with the columns of ``df``, which has accounts as the sources give them."""
    columns = tuple(ColumnSpec(f.name, f.dataType.simpleString()) for f in df.schema)
    labels = {f"c_{column}": label for column, label in CUSTOMERS_DIM.erased_labels.items()}
    return TableSpec(name, columns, account=KEY, erased_labels=labels)


def change_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_typed(spark, source_dir, "customer_updates")


def opening_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_typed(spark, source_dir, "customer_master", [KEY, *ATTRIBUTES])


def customer_change_quarantine(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Change-feed rows whose operation code is missing or unknown, written to a side table.

    The merges never see these rows: they read only ``valid_changes``.
    """
    path = f"{target or run_dir(spark, 'customer-quarantine')}/quarantine"
    quarantine_changes(change_feed(spark, source_dir), keep=["change_seq", KEY, "op"]).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def latest_customer_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The last valid change per customer, ignoring replays and arrival order."""
    changes = valid_changes(change_feed(spark, source_dir))
    return latest_change(changes, KEY, "change_seq", ["change_seq", "op", "changed_at", "ingested_at"])


class CustomerStore:
    """The stored current state of customer accounts, merged from change batches.

    Each merge writes a new version of the state under ``root`` (a plan never overwrites
    what it reads), and the batch's quarantined rows to ``root/quarantine`` under the same
    version, so a merge that is rerun replaces its own quarantine rows.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.version = latest_version(spark, f"{self.root}/state") or 0

    def _path(self, version: int) -> str:
        return f"{self.root}/state/v={version:06d}"

    def initialize(self, accounts: DataFrame) -> None:
        initial_state(accounts, KEY, ATTRIBUTES).write.mode("overwrite").parquet(self._path(0))
        self.version = 0

    def state(self) -> DataFrame:
        return self.spark.read.parquet(self._path(self.version))

    def merge(self, batch: DataFrame) -> DataFrame:
        quarantine_changes(batch).write.mode("overwrite").parquet(f"{self.root}/quarantine/v={self.version + 1:06d}")
        merged = merge_current_state(self.state(), valid_changes(batch), KEY, ATTRIBUTES)
        merged.write.mode("overwrite").parquet(self._path(self.version + 1))
        self.version += 1
        return self.current()

    def current(self) -> DataFrame:
        return current_records(self.state()).select(KEY, *ATTRIBUTES, "last_change_seq")

    def quarantine(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/quarantine")


def customers_dim_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type 1 merge of the change feed into the opening extract: current state per account."""
    store = CustomerStore(spark, run_dir(spark, "customer-state"))
    store.initialize(opening_accounts(spark, source_dir))
    return store.merge(change_feed(spark, source_dir))


def customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    changes = valid_changes(change_feed(spark, source_dir))
    return version_history(opening_accounts(spark, source_dir), changes, KEY, ATTRIBUTES, ntz(HISTORY_START))


def customers_history_scd2(spark: SparkSession, source_dir: str, target: str | Warehouse | None = None) -> DataFrame:
    """Type 2 history: one row per version of each account, with its validity interval, stored.

    Changes with an invalid op are stored beside it, as ``customers_history_quarantine``.
    """

    def store(df: DataFrame, name: str) -> DataFrame:
        return store_table(spark, df, account_table(name, df), target)

    store(quarantine_changes(change_feed(spark, source_dir)), HISTORY_QUARANTINE)
    hist = customer_history(spark, source_dir)
    return store(hist.select(KEY, F.col("version").cast("int"), "valid_from", "valid_to", "is_current", *ATTRIBUTES), HISTORY)


def customers_dim_current(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """The customer dimension rebuilt from the merged current state of the accounts, stored."""
    src = Sources(spark, source_dir)
    current = customers_dim_upsert(spark, source_dir)
    dim = customers_dim(current, src.table("geo_nation"), src.table("geo_region"))
    return store_table(spark, dim, CUSTOMERS_DIM, target)


def sales_by_customer_nation_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net sales by the customer's nation as it stood on the order date.

    An as-of join of the facts to the account history: facts are first summed per (customer,
    order day), then each such row reads the latest version opened before the start of the
    following day, through a chunked forward fill over (customer, time) that keeps a customer
    with many orders or versions spread over many tasks.
    """
    src = Sources(spark, source_dir)
    facts = src.sales_facts()
    known = facts.where((F.col("customer_key") != -1) & (F.col("order_date_key") != -1))
    per_day = known.groupBy("customer_key", "order_date_key").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("net_sales").alias("net_sales"))
    day = day_of_key("order_date_key")
    probes = per_day.select(
        F.col("customer_key").alias(KEY), "order_date_key", "lines", "net_sales",
        epoch_micros(F.date_add(day, 1).cast("timestamp_ntz")).alias("__t"),
        F.lit(None).cast("struct<valid_to:bigint,c_nationkey:int>").alias("__version"))
    hist = customer_history(spark, source_dir)
    # Versions opened at the same instant: only the last can be the one in force later.
    opened = hist.groupBy(KEY, "valid_from").agg(
        F.max_by(F.struct(epoch_micros("valid_to").alias("valid_to"), F.col("c_nationkey")), F.col("version"))
        .alias("__version"))
    versions = opened.select(KEY, F.lit(None).cast("bigint").alias("order_date_key"),
                             F.lit(None).cast("bigint").alias("lines"), F.lit(None).cast("decimal(28,2)").alias("net_sales"),
                             epoch_micros("valid_from").alias("__t"), "__version")
    # A probe sorts before a version opened at its own instant, which is not yet in force.
    events = probes.unionByName(versions).withColumn(
        "__order", F.col("__t") * 2 + F.when(F.col("__version").isNull(), 0).otherwise(1))
    filled = forward_fill(events, KEY, "__order", "__version", filled_name="__in_force").where(
        F.col("__version").isNull())
    v = F.col("__in_force")
    nationkey = F.when(v.isNotNull() & (v["valid_to"].isNull() | (v["valid_to"] >= F.col("__t"))), v["c_nationkey"])
    nations = src.table("geo_nation").select("n_nationkey", "n_name")
    named = filled.withColumn("__nk", nationkey).join(nations, F.col("__nk") == F.col("n_nationkey"), "left")
    resolved = named.select(F.coalesce("n_name", F.lit("unknown nation")).alias("nation"),
                            F.year(day_of_key("order_date_key")).alias("order_year"), "lines", "net_sales")
    unknown = facts.where((F.col("customer_key") == -1) | (F.col("order_date_key") == -1)).select(
        F.lit("unknown nation").alias("nation"),
        F.when(F.col("order_date_key") != -1, F.year(day_of_key("order_date_key"))).alias("order_year"),
        F.lit(1).cast("bigint").alias("lines"), F.col("net_sales").cast("decimal(28,2)").alias("net_sales"))
    out = resolved.unionByName(unknown).groupBy("nation", "order_year").agg(
        F.sum("lines").alias("lines"), F.coalesce(F.sum("net_sales"), F.lit(0)).alias("net_sales"))
    return out.select("nation", F.col("order_year").cast("int"), F.col("lines").cast("bigint"),
                      F.col("net_sales").cast("decimal(38,2)"))


def normalized_text(c: str):
    """Lower-cased (Unicode rules), trimmed, runs of white space made one space; NULL if empty."""
    text = F.trim(F.regexp_replace(F.lower(F.col(c)), r"(?U)\s+", " "))
    return F.when(text != "", text)


def normalized_phone(c: str):
    """The digits of a phone number, when there are at least seven."""
    digits = F.regexp_replace(F.col(c), "[^0-9]", "")
    return F.when(F.length(digits) >= 7, digits)


def account_links(accounts: DataFrame) -> DataFrame:
    """(account, token) links: a shared phone, or a shared name together with address."""
    name, address = normalized_text("c_name"), normalized_text("c_address")
    tokens = F.array(
        F.when(normalized_phone("c_phone").isNotNull(), F.concat(F.lit("phone:"), normalized_phone("c_phone"))),
        F.when(name.isNotNull() & address.isNotNull(),
               F.concat(F.lit("name:"), name, F.lit("\u0000address:"), address)),
    )
    return accounts.select(KEY, F.explode(tokens).alias("token")).where(F.col("token").isNotNull())


def duplicate_clusters(accounts: DataFrame) -> DataFrame:
    components = connected_components(account_links(accounts), KEY, "token")
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    sized = join_unique(components, sizes, "component", hot_keys(components, "component"))
    return sized.where(F.col("cluster_size") >= 2).select(
        KEY, F.col("component").alias("cluster_id"), F.col("cluster_size").cast("bigint"))


def customer_duplicate_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts of one person, linked transitively through shared phones or name and address."""
    accounts = read_typed(spark, source_dir, "customer_master", [KEY, "c_name", "c_address", "c_phone"])
    return duplicate_clusters(accounts)


def sales_by_customer_cluster(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net sales per duplicate-customer cluster, counting one person's accounts together."""
    clusters = customer_duplicate_clusters(spark, source_dir)
    facts = Sources(spark, source_dir).sales_facts()
    per_customer = facts.groupBy(F.col("customer_key").alias(KEY)).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("net_sales").alias("net_sales"))
    joined = clusters.join(per_customer, KEY, "left")
    out = joined.groupBy("cluster_id", "cluster_size").agg(
        F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.sum("net_sales"), F.lit(0)).cast("decimal(38,2)").alias("net_sales"))
    return out
