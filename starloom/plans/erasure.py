"""Erasing the personal data of closed accounts from a stored warehouse.

The keys of the closed accounts are stored as a register beside the tables, and every stored table
with personal columns is written anew.  A write puts the unknown member's labels in place of the values of
registered accounts, so a later rebuild from the sources doesn't bring them back.  Keys, versions,
intervals and places stay, and sales still find their customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_dir
from ..sources.store import ERASED_ACCOUNTS, Warehouse, relabelled
from ..spec import TableSpec
from .customer_versions import CUSTOMERS_DIM_VERSIONS, customers_dim_versions
from .customers import HISTORY, HISTORY_QUARANTINE, KEY, account_table, customers_history_scd2
from .people import ACCOUNT_PEOPLE, PEOPLE_DIM
from .warehouse import CUSTOMERS_DIM, customers_dim_table


def closed_accounts(history: DataFrame) -> DataFrame:
    """The accounts that have versions but none in force."""
    return history.groupBy(F.col(KEY).alias("customer_key")).agg(F.bool_or("is_current").alias("open")).where("not open").select("customer_key")


def personal_tables(wh: Warehouse) -> list[TableSpec]:
    """The stored tables that have personal columns."""
    raw = [account_table(name, wh.read(name)) for name in (HISTORY, HISTORY_QUARANTINE) if wh.exists(name)]
    return raw + [spec for spec in (CUSTOMERS_DIM, CUSTOMERS_DIM_VERSIONS) if wh.exists(spec.name)]


def erase(wh: Warehouse) -> list[str]:
    """Erase the accounts that the stored history shows as closed, in every stored table.

    Returns the folders that still hold erased values: replaced versions that an earlier run wrote.
    They are left to whoever owns the storage; those written through ``wh`` are removed.  An account that
    was opened again leaves the register, and the next build from the sources has its values.
    """
    wh.write(closed_accounts(wh.read(HISTORY)), ERASED_ACCOUNTS)
    left = []
    for spec in personal_tables(wh):
        wh.write(wh.read(spec), spec)
        left += wh.remove_replaced(spec.name)
    if wh.exists(PEOPLE_DIM.name):
        # A person's values may come from any account; the next merge of accounts takes them from those left.
        people = wh.read(ACCOUNT_PEOPLE).join(wh.read(ERASED_ACCOUNTS), F.col("account_key") == F.col("customer_key"), "left_semi")
        wh.write(relabelled(wh.read(PEOPLE_DIM), "key", people.select("person_key").distinct(), CUSTOMERS_DIM.erased_labels), PEOPLE_DIM)
        left += wh.remove_replaced(PEOPLE_DIM.name)
    return left


def erase_closed_accounts(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Store the customer tables, erase closed accounts in them, and return the account versions after it.

    Without a target it is a warehouse of its own, so that the shared one keeps its accounts.
    """
    wh = Warehouse(spark, target or run_dir(spark, "erasure"), database=None)
    for build in (customers_dim_table, customers_history_scd2, customers_dim_versions):
        build(spark, source_dir, wh)
    erase(wh)
    erased = wh.read(ERASED_ACCOUNTS).withColumn("is_erased", F.lit(True))
    return wh.read(CUSTOMERS_DIM_VERSIONS).join(erased, "customer_key", "left").select(
        "customer_key", "version", "name", "address", "nation", "region", "phone", "valid_from", "valid_to",
        F.coalesce("is_erased", F.lit(False)).alias("is_erased"))
