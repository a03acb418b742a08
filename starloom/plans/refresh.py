"""Bringing the stored warehouse up to date in place.

All seven tables are built again from the sources and replace the stored ones under the same names,
each in one step once it is whole.  The report says what that changed, so that a run that changes
nothing, or far too much, is seen.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.changes import current_records, initial_state, merge_current_state, valid_changes
from ..operators.difference import row_changes
from ..operators.dimensions import check_bounds
from ..sources.store import Warehouse
from .customers import ATTRIBUTES, KEY
from .jobs import dimension_stage, fact_stage, setup
from .warehouse import (
    ALL_SPECS,
    DAILY_SALES_SNAPSHOT,
    DEFAULT_END,
    DEFAULT_START,
    MONTHLY_SALES_SNAPSHOT,
    SALES_FACTS,
    Sources,
    customers_dim,
)

#: The column by whose values the states of a large table are compared; most periods don't change.
PERIODS = {
    SALES_FACTS.name: "order_date_key", DAILY_SALES_SNAPSHOT.name: "receipt_date_key", MONTHLY_SALES_SNAPSHOT.name: "reciept_month_key",
}


class CurrentSources(Sources):
    """Sources whose customer dimension has the accounts as the change feed left them."""

    def customers_dim(self) -> DataFrame:
        opening = initial_state(self.table("customer_master", [KEY, *ATTRIBUTES]), KEY, ATTRIBUTES)
        merged = merge_current_state(opening, valid_changes(self.table("customer_updates")), KEY, ATTRIBUTES)
        return customers_dim(current_records(merged), self.table("geo_nation"), self.table("geo_region"))


def refresh_warehouse(
    spark: SparkSession, source_dir: str, target: str | None = None, arrived_before: dt.datetime | None = None,
    start=None, end=None, database: str | None = "warehouse",
) -> DataFrame:
    """Rebuild the warehouse from the sources and report the rows added and removed per table.

    With ``arrived_before``, order lines, order headers and account changes that arrived later are left
    out.  A table that wasn't stored before counts as empty.
    """
    src = CurrentSources(spark, source_dir, *check_bounds(start or DEFAULT_START, end or DEFAULT_END), arrived_before)
    wh = Warehouse(spark, target, database)
    # What is stored now stays readable in its own folders.
    before = {s.name: wh.read(s) if wh.exists(s.name) else spark.createDataFrame([], s.ddl()) for s in ALL_SPECS}
    setup(spark, wh)
    dimension_stage(spark, src, wh)
    fact_stage(spark, src, wh)
    changes = [row_changes(before[s.name], wh.read(s), PERIODS.get(s.name)).select(F.lit(s.name).alias("table_name"), "*") for s in ALL_SPECS]
    return reduce(DataFrame.unionByName, changes)
