"""Source extracts of the order-entry system, read with declared types.

Every source table is read from ``{root}/{name}.parquet`` (a file or a folder of Parquet
files).  Reads name their columns, so the Parquet scan only decodes those columns, and filters
written after a read are pushed into the scan by Catalyst.

Casting is strict: a value that does not fit its declared type fails the job instead of
quietly turning NULL, whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"

# Declared type of every source column any job reads, per table, in extract order.
SOURCE_SCHEMAS: dict[str, dict[str, str]] = {
    "geo_region": {"r_regionkey": "int", "r_name": "string", "r_comment": "string"},
    "geo_nation": {"n_nationkey": "int", "n_name": "string", "n_regionkey": "int", "n_comment": "string"},
    "customer_master": {
        "c_custkey": "bigint", "c_name": "string", "c_address": "string", "c_nationkey": "int",
        "c_phone": "string", "c_acctbal": "decimal(12,2)", "c_mktsegment": "string", "c_comment": "string",
    },
    "part_catalog": {
        "p_partkey": "bigint", "p_name": "string", "p_mfgr": "string", "p_brand": "string",
        "p_type": "string", "p_size": "int", "p_container": "string", "p_retailprice": MONEY,
        "p_comment": "string",
    },
    "order_header": {
        "o_orderkey": "bigint", "o_custkey": "bigint", "o_orderstatus": "string",
        "o_totalprice": MONEY, "o_orderdate": "date", "o_orderpriority": "string",
        "o_clerk": "string", "o_shippriority": "int", "o_comment": "string",
        "ingested_at": "timestamp_ntz",
    },
    "order_line": {
        "l_orderkey": "bigint", "l_linenumber": "int", "l_partkey": "bigint", "l_quantity": MONEY,
        "l_extendedprice": MONEY, "l_discount": MONEY, "l_tax": MONEY, "l_returnflag": "string",
        "l_linestatus": "string", "l_shipdate": "date", "l_commitdate": "date",
        "l_receiptdate": "date", "l_comment": "string", "ingested_at": "timestamp_ntz",
    },
    "customer_updates": {
        "change_seq": "bigint", "c_custkey": "bigint", "op": "string", "changed_at": "timestamp_ntz",
        "c_name": "string", "c_address": "string", "c_nationkey": "int", "c_phone": "string",
        "c_mktsegment": "string", "c_acctbal": "decimal(12,2)", "ingested_at": "timestamp_ntz",
    },
    "account_arrivals": {
        "arrival_seq": "bigint", "c_custkey": "bigint", "c_name": "string", "c_address": "string",
        "c_nationkey": "int", "c_phone": "string", "ingested_at": "timestamp_ntz",
    },
}

# The columns the warehouse tables read from each of the six extracts they are built from.
WAREHOUSE_COLUMNS: dict[str, list[str]] = {
    "geo_region": ["r_regionkey", "r_name"],
    "geo_nation": ["n_nationkey", "n_name", "n_regionkey"],
    "customer_master": ["c_custkey", "c_name", "c_address", "c_nationkey", "c_phone"],
    "part_catalog": [
        "p_partkey", "p_name", "p_mfgr", "p_brand", "p_type", "p_size", "p_container", "p_retailprice",
    ],
    "order_header": ["o_orderkey", "o_custkey", "o_orderdate"],
    "order_line": [
        "l_orderkey", "l_partkey", "l_linenumber", "l_quantity", "l_extendedprice", "l_discount",
        "l_tax", "l_linestatus", "l_returnflag", "l_commitdate", "l_receiptdate", "l_shipdate",
    ],
}


def source_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The raw extract, with the types it was stored with."""
    return spark.read.parquet(source_path(root, name))


def strict_cast(column: str, type_name: str, table: str = "") -> Column:
    """Cast that raises on a value the type cannot hold, instead of giving NULL."""
    c = F.col(column)
    converted = c.try_cast(type_name)
    message = F.concat(
        F.lit(f"value does not fit {type_name} in {table}.{column}: "), c.cast("string")
    )
    return (
        F.when(c.isNotNull() & converted.isNull(), F.raise_error(message).cast(type_name))
        .otherwise(converted)
        .alias(column)
    )


_INTEGERS = ["tinyint", "smallint", "int", "bigint"]


def _decimal(t: str):
    if t.startswith("decimal(") and t.endswith(")"):
        p, sc = t[8:-1].split(",")
        return int(p), int(sc)
    return None


def widens(source: str, target: str) -> bool:
    """Whether every value of type ``source`` fits ``target`` exactly (so a cast cannot fail)."""
    if source == target:
        return True
    if source in _INTEGERS and target in _INTEGERS:
        return _INTEGERS.index(source) <= _INTEGERS.index(target)
    a, b = _decimal(source), _decimal(target)
    if a and b:
        return b[1] >= a[1] and (b[0] - b[1]) >= (a[0] - a[1])
    if source in _INTEGERS and b:
        digits = {"tinyint": 3, "smallint": 5, "int": 10, "bigint": 19}[source]
        return b[0] - b[1] >= digits
    return target == "string" and source in (*_INTEGERS, "date")


def read_typed(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read the named columns of a source extract, cast to their declared types.

    Fails when a column is missing from the extract.  Values are not trimmed or changed.
    """
    declared = SOURCE_SCHEMAS[name]
    wanted = list(declared) if columns is None else list(columns)
    raw = read_source(spark, root, name)
    missing = [c for c in wanted if c not in raw.columns]
    if missing:
        raise ValueError(f"source table {name} lacks columns {missing}")
    unknown = [c for c in wanted if c not in declared]
    if unknown:
        raise ValueError(f"no declared type for {name} columns {unknown}")
    fields = {f.name: f.dataType.simpleString() for f in raw.schema.fields}
    cols = []
    for c in wanted:
        target = declared[c]
        if fields[c] == target:
            cols.append(F.col(c))
        elif widens(fields[c], target):
            cols.append(F.col(c).cast(target).alias(c))
        else:
            cols.append(strict_cast(c, target, name))
    return raw.select(*cols)
