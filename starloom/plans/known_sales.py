"""Sales as the warehouse knew them at any instant, as a stored SQL table function.

The line fact is stored with every version of a line and the time for which the version was the current
one.  ``sales_as_known_at(instant)`` picks those of the instant, so an earlier report can be run again as it
was, although lines have been corrected since.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.store import Warehouse
from ..sources.tables import read_typed
from ..spec import ColumnSpec, TableSpec
from .warehouse import SALES_FACTS, sales_facts

SALES_VERSIONS = TableSpec("sales_versions", (
    *SALES_FACTS.columns, ColumnSpec("known_from", "timestamp_ntz", False), ColumnSpec("known_until", "timestamp_ntz")))


def line_versions(order_line: DataFrame) -> DataFrame:
    """Each arrival of a line with ``known_until``, when the next one replaced it; exact copies count once.

    An arrival whose rows differ is left out, but still replaces the one before.  All steps, and a join on the
    order, work on one shuffle by order.
    """
    key = ["l_orderkey", "l_linenumber"]
    row = F.struct(*[c for c in order_line.columns if c not in (*key, "ingested_at")])
    known = order_line.where(F.col("l_linenumber").isNotNull() & F.col("ingested_at").isNotNull()).repartition("l_orderkey")
    arrivals = known.groupBy(*key, "ingested_at").agg(F.min(row).alias("row"), F.max(row).alias("other"))
    following = F.lead("ingested_at").over(Window.partitionBy(*key).orderBy("ingested_at"))
    return arrivals.withColumn("known_until", following).where(F.col("row") == F.col("other")).select(
        *key, "row.*", "ingested_at", "known_until")


def sales_versions(order_line: DataFrame, order_header: DataFrame) -> DataFrame:
    """The line fact of all line versions; one is known once both its line and its order have arrived."""
    lines = line_versions(order_line).withColumnRenamed("ingested_at", "line_at")
    headers = order_header.where(F.col("ingested_at").isNotNull()).withColumnRenamed("ingested_at", "header_at")
    facts = sales_facts(lines, headers, ("line_at", "header_at", "known_until"))
    known = facts.withColumn("known_from", F.greatest("line_at", "header_at")).select(*SALES_VERSIONS.names)
    return known.where(F.col("known_until").isNull() | (F.col("known_from") < F.col("known_until")))


def publish_known_sales(spark: SparkSession, source_dir: str, target: str | None = None, database: str = "warehouse") -> str:
    """Store the line versions and the function with the warehouse; returns the function's name.

    A session calls it in ``FROM`` after ``USE`` of the database, since Spark takes no database name there.
    """
    wh = Warehouse(spark, target, database)
    headers = read_typed(spark, source_dir, "order_header", ["o_orderkey", "o_custkey", "o_orderdate", "ingested_at"])
    wh.write(sales_versions(read_typed(spark, source_dir, "order_line"), headers), SALES_VERSIONS)
    name = f"`{database}`.sales_as_known_at"
    spark.sql(f"""
        CREATE OR REPLACE FUNCTION {name}(instant TIMESTAMP_NTZ) RETURNS TABLE ({SALES_FACTS.ddl()})
        COMMENT 'Current order lines from what had arrived before the instant'
        RETURN SELECT {", ".join(SALES_FACTS.names)} FROM `{database}`.{SALES_VERSIONS.name}
               WHERE known_from < instant AND (known_until IS NULL OR known_until >= instant)""")
    return "sales_as_known_at"


def sales_as_known_at(spark: SparkSession, source_dir: str, target: str | None = None, database: str = "warehouse") -> DataFrame:
    """Lines and net sales by order year, as known at the beginning of each year from 1993 to 2000."""
    name = publish_known_sales(spark, source_dir, target, database)
    session = spark.newSession()
    session.sql(f"USE `{database}`")
    known = [session.sql(f"""
        SELECT TIMESTAMP_NTZ '{year}-01-01 00:00:00' AS as_of, CAST(CASE WHEN order_date_key <> -1 THEN order_date_key DIV 10000 END AS INT) AS order_year,
               COUNT(*) AS lines, CAST(COALESCE(SUM(net_sales), 0) AS DECIMAL(38, 2)) AS net_sales
        FROM {name}(TIMESTAMP_NTZ '{year}-01-01 00:00:00') GROUP BY ALL""") for year in range(1993, 2001)]
    return reduce(DataFrame.unionByName, known)
