"""Tables that follow customer accounts over time: versions, facts that point at them, balances.

Also the members for customers whose sales arrive before their account does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.times import day_of_key, epoch_micros
from ..operators.dimensions import flatten_hierarchy
from ..operators.sequence import forward_fill
from ..session import run_dir
from ..sources.store import Warehouse
from ..sources.tables import read_typed
from ..spec import ColumnSpec as C
from ..spec import TableSpec, conform
from .customers import KEY, customer_history
from .warehouse import CUSTOMERS_DIM, DEFAULT_END, DEFAULT_START, SALES_FACTS, Sources, customers_dim, store_table

CUSTOMERS_DIM_VERSIONS = TableSpec(
    "customers_dim_versions",
    (C("key", "bigint", False), C("customer_key", "bigint", False), C("version", "int", False), C("name", "string"),
     C("address", "string"), C("nation", "string"), C("region", "string"), C("phone", "string"),
     C("valid_from", "timestamp_ntz"), C("valid_to", "timestamp_ntz"), C("is_current", "boolean", False)),
    primary_key=("key",),
    unknown_labels=CUSTOMERS_DIM.unknown_labels,
    account="customer_key",
    erased_labels=CUSTOMERS_DIM.erased_labels,
)
VERSIONED_FACTS = TableSpec(
    "sales_facts_with_customer_version",
    (*SALES_FACTS.columns, C("customer_version_key", "bigint", False), C("customer_version", "int", False)),
    primary_key=SALES_FACTS.primary_key,
    foreign_keys=(("customer_version_key", "customers_dim_versions"),),
)
CUSTOMER_BALANCES = TableSpec(
    "customer_balance_snapshot",
    (C("month_key", "bigint", False), C("customer_key", "bigint", False), C("balance", "decimal(12,2)"),
     C("changes", "bigint", False)),
    primary_key=("month_key", "customer_key"),
)


def customers_dim_versions(spark: SparkSession, source_dir: str, target: str | Warehouse | None = None) -> DataFrame:
    """One row and one surrogate key per account version, plus the unknown member, stored.

    The surrogate is twice the account key for the version of the opening extract, and twice the
    change's sequence number plus one for a version that a change opened.  So it needs no counter,
    is the same in every build, and stays as it is when later changes arrive.
    """
    src = Sources(spark, source_dir)
    nations = flatten_hierarchy(src.table("geo_nation"), [(src.table("geo_region"), "n_regionkey", "r_regionkey")])
    known = flatten_hierarchy(customer_history(spark, source_dir), [
        (nations.select("n_nationkey", "n_name", "r_name"), "c_nationkey", "n_nationkey")])
    versions = known.select(
        F.coalesce(F.col("opened_by") * 2 + 1, F.col(KEY) * 2).alias("key"), F.col(KEY).alias("customer_key"), "version",
        F.col("c_name").alias("name"), F.col("c_address").alias("address"), F.col("n_name").alias("nation"),
        F.col("r_name").alias("region"), F.col("c_phone").alias("phone"), "valid_from", "valid_to", "is_current")
    unknown = {"key": -1, "customer_key": -1, "version": 0, "is_current": True, **CUSTOMERS_DIM_VERSIONS.unknown_labels}
    member = spark.range(1).select(*[F.lit(unknown.get(c.name)).cast(c.type).alias(c.name) for c in CUSTOMERS_DIM_VERSIONS.columns])
    return store_table(spark, conform(versions.unionByName(member), CUSTOMERS_DIM_VERSIONS), CUSTOMERS_DIM_VERSIONS, target)


def versions_in_force(days: DataFrame, versions: DataFrame) -> DataFrame:
    """The version in force at the end of each (customer_key, order_date_key) of ``days``, if any.

    An as-of join by a forward fill over (customer, time), which splits a customer with many days
    or versions.  A version opened at the very end of a day isn't in force on it.
    """
    end = epoch_micros(F.date_add(day_of_key("order_date_key"), 1).cast("timestamp_ntz"))
    probes = days.select("customer_key", "order_date_key", (end * 2).alias("__order"),
                         F.lit(None).cast("struct<valid_to:bigint,key:bigint,version:int>").alias("__version"))
    # Of versions opened at the same instant only the last can be in force later.
    opened = versions.groupBy("customer_key", "valid_from").agg(F.max_by(
        F.struct(epoch_micros("valid_to").alias("valid_to"), F.col("key"), F.col("version")), "version").alias("__version"))
    events = probes.unionByName(opened.select(
        "customer_key", F.lit(None).cast("bigint").alias("order_date_key"), (epoch_micros("valid_from") * 2 + 1).alias("__order"), "__version"))
    filled = forward_fill(events, "customer_key", "__order", "__version", filled_name="__last").where("order_date_key is not null")
    last = F.col("__last")
    return filled.where(last.isNotNull() & (last["valid_to"].isNull() | (last["valid_to"] * 2 >= F.col("__order")))).select(
        "customer_key", "order_date_key", last["key"].alias("customer_version_key"), last["version"].alias("customer_version"))


def sales_facts_with_customer_version(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """The line fact with the customer version in force at order time, stored after the versions.

    Lines without one point at the unknown member.  The version is looked up once for each customer
    and order day; the join back is on both, so a large customer's lines are spread by day.
    """
    versions = customers_dim_versions(spark, source_dir, target).where("key <> -1")
    facts = Sources(spark, source_dir).stored_facts()
    days = facts.where("customer_key <> -1 and order_date_key <> -1").select("customer_key", "order_date_key").distinct()
    joined = facts.join(versions_in_force(days, versions), ["customer_key", "order_date_key"], "left")
    out = joined.withColumns({"customer_version_key": F.coalesce("customer_version_key", F.lit(-1)),
                              "customer_version": F.coalesce("customer_version", F.lit(0))})
    return store_table(spark, conform(out, VERSIONED_FACTS), VERSIONED_FACTS, target)


def customer_balance_snapshot(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Each open account's balance at the end of every calendar month, with its changes in the month, stored.

    Every version is listed for the month it was opened in and those at whose end it was in force,
    at most the calendar's months; one partially combined aggregation does the rest.
    """

    def month(at: str) -> F.Column:
        return F.year(at) * 12 + F.month(at) - 1

    first, last = (d.year * 12 + d.month - 1 for d in (DEFAULT_START, DEFAULT_END))
    spans = customer_history(spark, source_dir).select(
        F.col(KEY).alias("customer_key"), "version", "c_acctbal", month("valid_from").alias("opened"),
        F.least(F.coalesce(month("valid_to") - 1, F.lit(last)), F.lit(last)).alias("until")).where(F.col("opened").between(first, last))
    listed = spans.withColumn("month", F.explode(F.sequence("opened", F.greatest("opened", "until"))))
    in_force = F.when(F.col("month") <= F.col("until"), F.col("version"))
    out = listed.groupBy("month", "customer_key").agg(
        F.max_by(F.struct("c_acctbal"), in_force).alias("held"), F.count_if(F.col("month") == F.col("opened")).alias("changes"))
    out = out.where("held is not null").select(
        (F.floor(F.col("month") / 12) * 100 + F.col("month") % 12 + 1).cast("bigint").alias("month_key"), "customer_key",
        F.col("held.c_acctbal").alias("balance"), "changes")
    return store_table(spark, conform(out, CUSTOMER_BALANCES), CUSTOMER_BALANCES, target)


def late_members(facts: DataFrame, dim: DataFrame, arrivals: DataFrame, nation: DataFrame, region: DataFrame) -> DataFrame:
    """A dimension member for every customer that ``facts`` name and ``dim`` lacks, with its fact rows.

    The last account that arrived with a known nation fills the member; until then it is a
    placeholder with the unknown member's labels.
    """
    sold = facts.where("customer_key <> -1").groupBy(F.col("customer_key").alias("key")).agg(F.count("*").alias("fact_rows"))
    late = sold.join(dim.select("key"), "key", "left_anti")
    nations = flatten_hierarchy(nation, [(region, "n_regionkey", "r_regionkey")]).select("n_nationkey")
    latest = arrivals.join(nations, arrivals["c_nationkey"] == nations["n_nationkey"], "left_semi").groupBy(KEY).agg(
        F.max_by(F.struct("c_name", "c_address", "c_nationkey", "c_phone"), "arrival_seq").alias("account")).select(KEY, "account.*")
    filled = customers_dim(latest, nation, region).where("key <> -1").withColumn("is_inferred", F.lit(False))
    joined = late.join(filled, "key", "left").withColumn("is_inferred", F.coalesce("is_inferred", F.lit(True)))
    labels = {c: F.when(F.col("is_inferred"), F.lit(label)).otherwise(F.col(c)) for c, label in CUSTOMERS_DIM.unknown_labels.items()}
    return joined.withColumns(labels).select("key", "name", "address", "nation", "region", "phone", "is_inferred", "fact_rows")


def late_arriving_customers(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Members for customers whose sales came before their account; they join the stored dimension."""
    src = Sources(spark, source_dir)
    members = late_members(src.sales_facts(), src.customers_dim(), read_typed(spark, source_dir, "account_arrivals"),
                           src.table("geo_nation"), src.table("geo_region"))
    path = run_dir(spark, "late-customers")
    members.write.parquet(path)
    stored = spark.read.parquet(path)
    store_table(spark, src.customers_dim().unionByName(stored.select(*CUSTOMERS_DIM.names)), CUSTOMERS_DIM, target)
    return stored
