"""Applying the customer change feed as a stream to the stored current-state table.

Each micro-batch merges its valid changes into the state version written by the batch before
(version = batch id + 1), keeping tombstones and the last applied sequence number per key, so
replays and late changes change nothing.  Invalid rows are stored in a quarantine table under
the batch id.  A replayed batch recomputes the same version from the same input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.changes import current_records, initial_state, merge_current_state, quarantine_changes, valid_changes
from ..plans.customers import ATTRIBUTES, KEY
from ..sources.store import Warehouse
from .sources import run_to_end, stream_extract


def stream_customer_upserts(
    spark: SparkSession, landing_dir: str, accounts: DataFrame, root: str, checkpoint: str, max_files: int = 1
) -> DataFrame:
    root = root.rstrip("/")

    def version(v: int) -> str:
        return f"{root}/state/v={v:09d}"

    if not Warehouse(spark, root).exists("state"):
        initial_state(accounts, KEY, ATTRIBUTES).write.mode("overwrite").parquet(version(0))

    def each(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        quarantine_changes(batch).write.mode("overwrite").parquet(f"{root}/quarantine/batch={batch_id:09d}")
        state = spark.read.parquet(version(batch_id))
        merge_current_state(state, valid_changes(batch), KEY, ATTRIBUTES).write.mode("overwrite").parquet(
            version(batch_id + 1))
        batch.unpersist()

    run_to_end(stream_extract(spark, landing_dir, "customer_updates", max_files).writeStream.foreachBatch(each), checkpoint)
    latest = spark.read.parquet(f"{root}/state").agg({"v": "max"}).first()[0]
    return current_records(spark.read.parquet(version(latest)).drop("v")).select(KEY, *ATTRIBUTES, "last_change_seq")
