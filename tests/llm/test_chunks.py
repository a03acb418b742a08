"""Chunks of a corpus are bounded by bytes, whatever the lengths of its texts."""

import numpy as np
from pyspark.sql import functions as F

from starloom.llm import chunks


def test_a_full_chunk_takes_no_further_row():
    assert chunks.dealt(np.array([3, 3, 3, 20, 1, 9, 1]), 5, 10).tolist() == [0, 1, 1, 2, 3, 3, 4]
    assert chunks.dealt(np.array([20]), 0, 10).tolist() == [0]
    assert chunks.dealt(np.zeros(0, int), 0, 10).tolist() == []


def test_stored_chunks_hold_every_row_once_within_the_bound(spark):
    docs = spark.range(3000).select("id", F.when(F.col("id") % 7 > 0, F.repeat(F.lit("é "), (F.col("id") % 400).cast("int"))).alias("text"))
    stored = chunks.store_chunks(docs, most=20_000)
    assert sorted(r.id for r in stored.select("row.id").collect()) == list(range(3000))
    size = F.coalesce(F.octet_length("row.text"), F.lit(0)) + chunks.ROW_BYTES
    sizes = [r[1] for r in stored.groupBy("chunk").agg(F.sum(size)).collect()]
    assert max(sizes) <= 20_000 and len(sizes) < 2.5 * sum(sizes) / 20_000
    assert 1 <= chunks.part_count(stored, F.lit(8)) <= len(sizes)
    assert chunks.part_count(stored.where("false"), F.lit(8)) == 1
