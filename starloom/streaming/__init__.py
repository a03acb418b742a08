"""Structured Streaming jobs that keep the warehouse current as extracts arrive.

Every job reads a landing folder of Parquet files as a stream, saves its progress in a
checkpoint folder (so a stopped job resumes where it stopped), and writes exactly once:
either through Spark's file sink, or from ``foreachBatch`` with writes keyed by the batch id,
so a batch replayed after a failure overwrites its own output instead of adding to it.
"""
