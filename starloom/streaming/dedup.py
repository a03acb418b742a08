"""Dropping exact re-delivered copies from the order-line stream, rows kept as delivered.

``dropDuplicates`` over every column keeps, in the state store, one entry per distinct row
ever emitted (NULL equals NULL), so a copy is dropped however late it comes, and the file sink
writes each distinct row once.  Corrected versions differ in value and are kept.  For large
state, run with the RocksDB state store provider.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .sources import run_to_end, stream_extract


def stream_order_line_dedup(spark: SparkSession, landing_dir: str, output: str, checkpoint: str, max_files: int = 1) -> DataFrame:
    lines = stream_extract(spark, landing_dir, "order_line", max_files, as_delivered=True)
    distinct = lines.dropDuplicates(lines.columns)
    run_to_end(distinct.writeStream.format("parquet").option("path", output).outputMode("append"), checkpoint)
    return spark.read.schema(lines.schema).parquet(output)
