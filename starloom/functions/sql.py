"""Publish the warehouse's column functions as SQL functions.

SQL users of the warehouse tables call ``date_key(d)`` and ``net_sales(price, discount, tax,
is_returned)`` exactly as the table builders compute them.  Both are SQL-bodied functions, so
Catalyst inlines them; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DATE_KEY_BODY = (
    "CAST(YEAR(input_date) AS BIGINT) * 10000 + MONTH(input_date) * 100 + DAY(input_date)"
)
NET_SALES_BODY = (
    "CAST(price * (1 - discount) * (1 + tax) * (1 - is_returned) AS DECIMAL(18, 2))"
)


def register_sql_functions(spark: SparkSession, schema: str | None = None) -> list[str]:
    """Create or replace ``date_key`` and ``net_sales``; temporary unless a schema is given."""
    kind, prefix = ("TEMPORARY FUNCTION", "") if schema is None else ("FUNCTION", f"`{schema}`.")
    spark.sql(
        f"CREATE OR REPLACE {kind} {prefix}date_key(input_date DATE) RETURNS BIGINT "
        f"COMMENT 'Key of a day in date_dim: its yyyyMMdd digits' RETURN {DATE_KEY_BODY}"
    )
    spark.sql(
        f"CREATE OR REPLACE {kind} {prefix}net_sales(price DECIMAL(18, 2), discount DECIMAL(18, 2), "
        f"tax DECIMAL(18, 2), is_returned INT) RETURNS DECIMAL(18, 2) "
        f"COMMENT 'Price after discount and tax; zero for a returned line' RETURN {NET_SALES_BODY}"
    )
    return [f"{prefix}date_key", f"{prefix}net_sales"]
