"""The warehouse target: a namespace of stored Parquet tables.

A target is a folder; each table is a sub-folder, and each full write of a table is a new version
folder in it.  A version counts once its write has committed, so readers have the earlier content
until the new one is whole, and a write that is broken off at any point changes nothing.  The namespace is
a database of the session catalog located at the target.  Each table is a view there on its current
version, replaced in one step, so SQL users can query ``db.table`` and call the published SQL functions.

For a table stored split by a partition column, a write may also replace only the partitions
that receive rows, within the current version (dynamic partition overwrite).

Earlier versions stay on disk, for readers that are still at work on them; ``versions`` lists
them for whoever cleans up.

A target may hold a register of erased accounts.  Every later write of a table that declares
personal columns then has labels in place of these accounts' values, whatever it was built from.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.snapshots import order_by_grain
from ..session import shared_dir
from ..spec import ColumnSpec, TableSpec, conform, not_null_guard

ERASED_ACCOUNTS = TableSpec("erased_accounts", (ColumnSpec("customer_key", "bigint", False),), primary_key=("customer_key",))


def latest_version(spark: SparkSession, path: str) -> int | None:
    """The highest ``v=`` folder with complete files under ``path``; None if there is none.

    A write's files appear when it commits, so a broken one isn't seen.
    """
    try:
        return spark.read.parquet(path).agg(F.max("v")).first()[0]
    except AnalysisException:
        return None


def default_target(spark: SparkSession) -> str:
    """The warehouse folder used where none is named: one for all jobs that share the work folder."""
    return f"{shared_dir(spark)}/warehouse"


def relabelled(df: DataFrame, key: str, erased: DataFrame, labels: dict) -> DataFrame:
    """``df`` with ``labels`` in place of the values of rows whose ``key`` is among the ``erased`` keys (one column)."""
    marks = erased.select(F.col(erased.columns[0]).alias(key), F.lit(True).alias("__erased"))
    values = {c: F.when(F.col("__erased"), F.lit(label)).otherwise(F.col(c)) for c, label in labels.items()}
    return df.join(marks, key, "left").withColumns(values).select(*df.columns)


class Warehouse:
    def __init__(self, spark: SparkSession, root: str | None = None, database: str | None = "warehouse"):
        """``database`` None keeps the tables out of the session catalog (internal stores)."""
        self.spark = spark
        self.root = (root or default_target(spark)).rstrip("/")
        self.database = database
        self._written: list[str] = []

    def versions(self, name: str) -> list[str]:
        """The folders of all complete versions of a table, the current one last."""
        hadoop = self.spark.sparkContext._jvm.org.apache.hadoop.fs
        pattern = hadoop.Path(f"{self.root}/{name}/*/_SUCCESS")
        found = pattern.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
        return sorted(f.getPath().getParent().toString() for f in found or [])

    def path(self, name: str) -> str:
        """The folder of a table's current version."""
        found = self.versions(name)
        if not found:
            raise FileNotFoundError(f"table {name} is not stored under {self.root}")
        return found[-1]

    def create_namespace(self) -> None:
        """Create the target namespace if absent."""
        if self.database is None:
            return
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.root}'")

    def exists(self, name: str) -> bool:
        return bool(self.versions(name))

    def write(
        self, df: DataFrame, spec: TableSpec, partitions: dict | None = None, partitions_only: bool = False,
        gathered: bool = False,
    ) -> DataFrame:
        """Store ``df`` as table ``spec.name`` and return the stored table.

        Columns are conformed to the spec; NOT NULL columns fail the write on a NULL.
        ``partitions`` maps partition column names to expressions of the table's columns; the
        table is then stored split by them (one folder per value).  With ``partitions_only``
        only the partitions present in ``df`` are replaced and the others stay as stored.
        ``gathered`` says that the rows of a partition lie in few tasks already, so they aren't moved again.
        """
        out = not_null_guard(self._without_erased(conform(df, spec), spec), spec)
        if partitions:
            out = out.withColumns(partitions)
            # Group rows by partition value so each value is written as few files; adaptive
            # execution splits a value that holds a large share of the rows across tasks.
            together = out if gathered else out.hint("rebalance", *partitions)
            out = order_by_grain(together, [*partitions, *spec.primary_key], per_file=True)
        elif partitions_only:
            raise ValueError(f"{spec.name}: a partial replace needs partition columns")
        writer = out.write.partitionBy(*partitions) if partitions else out.write
        stored = self.versions(spec.name)
        if partitions_only and stored:
            writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(stored[-1])
        else:
            number = int(stored[-1].rsplit("/", 1)[1].split("-")[0]) + 1 if stored else 0
            folder = f"{self.root}/{spec.name}/{number:06d}-{uuid.uuid4().hex[:8]}"
            writer.parquet(folder)
            self._written.append(folder)
        self._register(spec.name)
        return self.read(spec)

    def _without_erased(self, df: DataFrame, spec: TableSpec) -> DataFrame:
        if spec.account is None or not self.exists(ERASED_ACCOUNTS.name):
            return df
        return relabelled(df, spec.account, self.read(ERASED_ACCOUNTS), spec.erased_labels)

    def remove_replaced(self, name: str) -> list[str]:
        """Remove the replaced versions of a table that this object wrote; returns those left, which others wrote."""
        *replaced, _ = self.versions(name)
        own = {f.rsplit("/", 1)[1]: f for f in self._written if f.rsplit("/", 2)[1] == name}
        left = []
        for version in replaced:
            folder = own.get(version.rsplit("/", 1)[1])
            if folder is None:
                left.append(version)
                continue
            path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
        return left

    def _register(self, name: str) -> None:
        """Point the table's name at its current version."""
        if self.database is None:
            return
        self.create_namespace()
        self.spark.sql(f"CREATE OR REPLACE VIEW `{self.database}`.`{name}` AS SELECT * FROM parquet.`{self.path(name)}`")

    def row_counts(self, specs: list[TableSpec]) -> list[tuple[str, int]]:
        """Rows of each stored table, counted in one job."""
        frames = [self.spark.read.parquet(self.path(s.name)).groupBy().count()
                  .select(F.lit(s.name).alias("table_name"), F.col("count").alias("row_count")) for s in specs]
        union = frames[0]
        for f in frames[1:]:
            union = union.unionByName(f)
        counted = {r.table_name: r.row_count for r in union.collect()}
        return [(s.name, counted[s.name]) for s in specs]

    def read_partitions(self, spec: TableSpec, column: str, values: list) -> DataFrame:
        """Read only the given partitions of a stored table (pruned at the file listing)."""
        raw = self.spark.read.parquet(self.path(spec.name))
        return conform(raw.where(F.col(column).isin(values)), spec)

    def read(self, spec_or_name) -> DataFrame:
        """Read a stored table; a spec gives it its declared column order and types."""
        if isinstance(spec_or_name, TableSpec):
            return conform(self.spark.read.parquet(self.path(spec_or_name.name)), spec_or_name)
        return self.spark.read.parquet(self.path(spec_or_name))
