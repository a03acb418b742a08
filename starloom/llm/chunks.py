"""Finding hashes that occur more than once in a corpus, and telling each part of it which.

The documents are stored once in the shared folder, dealt into chunks of a bounded number of
bytes, in a table bucketed by chunk.  A chunk sends every distinct hash it has to the part of
the hash range that owns it, and gets back those that matter to it.  However often a hash
occurs, each chunk sends it once, so no key is hot; and since the table is bucketed, answers
are joined to the chunks without shuffling the texts again.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ..session import run_dir
from . import arrays

#: Bytes of text in a chunk, unless a single text has more.  A task holds one chunk in Python at a time.
CHUNK_BYTES = 12 << 20
#: What a row counts besides its text, so that short texts don't make a chunk of too many rows.
ROW_BYTES = 256
#: Bytes of hashes that a part of the hash range is sent.
PART_BYTES = 16 << 20

MESSAGE = "part int, chunk long, keys binary, notes binary"


def dealt(sizes: np.ndarray, filled: int, most: int) -> np.ndarray:
    """The chunk of each row, counted from the one that is open with ``filled`` bytes; a full chunk takes no further row."""
    out, chunk = np.zeros(len(sizes), np.int64), 0
    for i, size in enumerate(sizes.tolist()):
        if filled and filled + size > most:
            chunk, filled = chunk + 1, 0
        out[i], filled = chunk, filled + size
    return out


def store_chunks(docs: DataFrame, text: str = "text", most: int = CHUNK_BYTES) -> DataFrame:
    """``docs`` as stored rows ``(chunk, row)``, with all columns of ``docs`` in ``row``."""
    spark = docs.sparkSession
    arrays.bound_batches(spark)
    name = f"chunks_{uuid.uuid4().hex}"
    buckets = max(docs.rdd.getNumPartitions(), int(spark.conf.get("spark.sql.shuffle.partitions")))
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Ids have the partition in their upper bits.
        chunk, filled = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            length = pc.fill_null(pc.binary_length(batch.column(0).field(text)), 0)
            sizes = length.to_numpy(zero_copy_only=False).astype(np.int64) + ROW_BYTES
            own = dealt(sizes, filled, most)
            if len(own):
                last = own == own[-1]
                filled = int(sizes[last].sum()) + (filled if own[-1] == 0 else 0)
                yield pa.RecordBatch.from_arrays([pa.array(own + chunk), batch.column(0)], ["chunk", "row"])
                chunk += int(own[-1])

    (rows.mapInArrow(deal, StructType([StructField("chunk", LongType(), False), *rows.schema.fields]))
     .write.format("parquet").option("path", run_dir(spark, "chunks")).option("compression", "zstd")
     .bucketBy(buckets, "chunk").sortBy("chunk").saveAsTable(name))
    stored = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # only the catalog's entry; the files are read through ``stored``
    return stored


def part_count(stored: DataFrame, hashed_bytes: Column) -> int:
    """Parts of the hash range, by the bytes of hashes that the rows may send, but no more than there are chunks.

    There are at least as many as shuffle partitions, if there are as many chunks.
    """
    chunks, volume = stored.agg(F.count_distinct("chunk"), F.coalesce(F.sum(hashed_bytes), F.lit(0))).first()
    least = int(stored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(1, min(chunks, max(least, -(-int(volume) // PART_BYTES))))


def part_of(keys: np.ndarray, parts: int) -> np.ndarray:
    return ((keys >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)


def messages(chunk: int, keys: np.ndarray, parts: int, send: Callable[[np.ndarray], bytes],
             notes: np.ndarray | None = None) -> pa.Table:
    """Sorted distinct ``keys`` of a chunk, one message for each part of the hash range."""
    edges = np.searchsorted(part_of(keys, parts), np.arange(parts + 1, dtype=np.uint64))
    full = np.flatnonzero(edges[1:] > edges[:-1])
    cut = [slice(edges[p], edges[p + 1]) for p in full]
    return pa.table({
        "part": pa.array(full, pa.int32()), "chunk": pa.array(np.full(len(full), chunk), pa.int64()),
        "keys": pa.array([send(keys[c]) for c in cut], pa.binary()),
        "notes": pa.array([None if notes is None else notes[c].tobytes() for c in cut], pa.binary())})


def received(table: pa.Table, column: str, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The values of all messages in a row, and where each message ends."""
    blobs = table.column(column).to_pylist()
    values = np.frombuffer(b"".join(blobs), kind)
    return values, np.cumsum([0, *[len(b) // np.dtype(kind).itemsize for b in blobs]])


def replies(table: pa.Table, values: np.ndarray, edges: np.ndarray, chosen: np.ndarray,
            notes: np.ndarray | None = None) -> pa.Table:
    """To each sender, those of its values that are chosen."""
    keys, more = [], []
    for lo, hi in zip(edges[:-1], edges[1:], strict=True):
        keys.append(values[lo:hi][chosen[lo:hi]].tobytes())
        more.append(None if notes is None else notes[lo:hi][chosen[lo:hi]].tobytes())
    out = pa.table({"part": table.column("part").cast(pa.int32()), "chunk": table.column("chunk"),
                    "keys": pa.array(keys, pa.binary()), "notes": pa.array(more, pa.binary())})
    return out.filter(pa.array([len(k) > 0 for k in keys], pa.bool_()))


def groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A sorting order of ``keys`` and where each group of equal keys begins in it."""
    order = np.argsort(keys, kind="stable")
    in_order = keys[order]
    return order, np.flatnonzero(np.concatenate([[True], in_order[1:] != in_order[:-1]]))[: len(keys)]


def ask(sent: DataFrame, answer: Callable[[pa.Table], pa.Table]) -> DataFrame:
    """Give each part of the hash range all messages sent to it; returns its replies."""
    return sent.groupBy("part").applyInArrow(lambda messages: arrays.freed(answer(messages)), MESSAGE)


def rows_of(table: pa.Table, column: str) -> pa.Array:
    """A field of the stored rows, without nulls for a text."""
    row = table.column("row").combine_chunks()
    if isinstance(row, pa.ChunkedArray):
        row = pa.concat_arrays(row.chunks)
    return row.field(column)
