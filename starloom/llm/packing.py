"""Packing tokenised documents into training sequences of one length.

Best-fit decreasing: the longest piece goes first, each into the open sequence with the least
room that still holds it, which a segment tree over the room left finds in logarithmic time.
Every task packs the documents it reads, a bounded pool of tokens at a time, so nothing is
shuffled; what a pool leaves unfilled is the tail of a few sequences.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField, StructType

from . import arrays, bpe

SEQUENCE_TOKENS = 2048
#: Tokens packed together.
POOL_TOKENS = 4_000_000


class RoomTree:
    """How many open sequences have each amount of room; finds the least room that is enough."""

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.count = [0] * (2 * self.leaves)

    def add(self, room: int, change: int) -> None:
        at = self.leaves + room
        while at:
            self.count[at] += change
            at >>= 1

    def least(self, needed: int) -> int | None:
        at, count = self.leaves + needed, self.count
        while not count[at]:
            while at & 1:  # a right child: nothing further right under its parent
                at >>= 1
            if not at:
                return None
            at += 1
        while at < self.leaves:
            at = 2 * at if count[2 * at] else 2 * at + 1
        return at - self.leaves


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Sequence and offset of each piece, and how many sequences there are; sizes are 1 to ``capacity``."""
    tree, open_by_room = RoomTree(capacity), [[] for _ in range(capacity + 1)]
    bins, offsets, count = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64), 0
    order = np.argsort(-sizes, kind="stable")
    for piece, size in zip(order.tolist(), sizes[order].tolist(), strict=True):
        room = tree.least(size) if size < capacity else None
        if room is None:
            room, chosen, count = capacity, count, count + 1
        else:
            chosen = open_by_room[room].pop()
            tree.add(room, -1)
        bins[piece], offsets[piece] = chosen, capacity - room
        if room > size:
            open_by_room[room - size].append(chosen)
            tree.add(room - size, 1)
    return bins, offsets, count


def pack_pool(ids: np.ndarray, edges: np.ndarray, capacity: int, padding: int, kind: np.dtype) -> tuple[np.ndarray, ...]:
    """Pack the documents ``ids[edges[i]:edges[i + 1]]``.

    Returns the id matrix and the positions, both with a row for each sequence, and the pieces in
    the order they lie there: sequence, document, first token in the document, and size.
    """
    sizes = np.diff(edges)
    pieces = -(-sizes // capacity)
    document = np.repeat(np.arange(len(sizes)), pieces)
    part = np.arange(len(document)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    first = part * capacity
    size = np.minimum(sizes[document] - first, capacity)
    bins, offset, count = best_fit(size, capacity)
    order = np.lexsort((offset, bins))
    bins, offset, document, first, size = (x[order] for x in (bins, offset, document, first, size))
    matrix, positions = np.full(count * capacity, padding, kind), np.zeros(count * capacity, np.int32)
    ends = np.cumsum(size)
    inside = np.arange(int(ends[-1]) if len(ends) else 0) - np.repeat(ends - size, size)
    to = inside + np.repeat(bins * capacity + offset, size)
    matrix[to] = ids[inside + np.repeat(edges[document] + first, size)]
    positions[to] = inside
    return matrix.reshape(count, capacity), positions.reshape(count, capacity), bins, document, first, size


def pack(docs: DataFrame, rank_path: str, text: str = "text", key: str = "doc_id", capacity: int = SEQUENCE_TOKENS,
         pool: int = POOL_TOKENS) -> DataFrame:
    """Token sequences of ``capacity`` ids each, holding every token of every document once.

    Each row is one sequence.  ``ids`` has its token ids as little-endian integers, 2 bytes each
    (4 if the vocabulary needs them), filled up with the first id beyond the vocabulary.
    ``cumulative_lengths`` has the bounds of its segments, from 0; ``positions`` the position of
    each token in its segment, as integers of 4 bytes, starting again at 0 with each segment (and 0 in the
    filling).  ``documents`` and ``first_tokens`` say which document a segment belongs to and where
    in it the segment begins: a document longer than a sequence is split, and its segments put
    together give it back.  Null and empty texts have no segment; repeated rows are packed each.
    """
    tokens = bpe.read_ranks(rank_path)
    ranks, padding = docs.sparkSession.sparkContext.broadcast(tokens), len(tokens)
    kind = np.dtype("<u2" if padding < 1 << 16 else "<u4")
    source = docs.select(docs[f"`{key}`"].alias("key"), docs[f"`{text}`"].alias("text"))
    schema = StructType([
        StructField("ids", BinaryType(), False), StructField("cumulative_lengths", ArrayType(IntegerType(), False), False),
        StructField("positions", BinaryType(), False), StructField("documents", ArrayType(source.schema["key"].dataType), False),
        StructField("first_tokens", ArrayType(LongType(), False), False)])

    def packed(keys: pa.Array, parts: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        ids = np.concatenate([p[0] for p in parts])
        edges = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(p[1]) for p in parts]))])
        matrix, positions, bins, document, first, size = pack_pool(ids, edges, capacity, padding, kind)
        bounds = np.searchsorted(bins, np.arange(len(matrix) + 1))
        for lo in range(0, len(matrix), 512):
            rows = range(lo, min(lo + 512, len(matrix)))
            a, b = bounds[rows.start], bounds[rows.stop]
            at = pa.array(bounds[rows.start : rows.stop + 1] - a, pa.int32())
            lengths = [np.concatenate([[0], np.cumsum(size[bounds[r] : bounds[r + 1]])]) for r in rows]
            yield pa.RecordBatch.from_arrays([
                pa.array([matrix[r].tobytes() for r in rows], pa.binary()), pa.array(lengths, pa.list_(pa.int32())),
                pa.array([positions[r].astype("<i4").tobytes() for r in rows], pa.binary()),
                pa.ListArray.from_arrays(at, keys.take(pa.array(document[a:b]))),
                pa.ListArray.from_arrays(at, pa.array(first[a:b], pa.int64()))], schema.fieldNames())

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = bpe.encoder_of(ranks.value)
        keys: list[pa.Array] = []
        parts: list[tuple[np.ndarray, np.ndarray]] = []
        held = 0
        for batch in batches:
            for texts in arrays.slices(arrays.text_column(batch.column(1)), bpe.BATCH_BYTES):
                ids, edge = encoder.encode(texts)
                keys.append(batch.column(0).slice(texts.first, len(texts)))
                parts.append((ids, edge))
                held += len(ids)
                if held >= pool:
                    yield from packed(pa.concat_arrays(keys), parts)
                    keys, parts, held = [], [], 0
        if parts:
            yield from packed(pa.concat_arrays(keys), parts)

    return source.mapInArrow(make, schema)


def write_packed(packed: DataFrame, path: str) -> None:
    """Write packed sequences as Parquet files, one matrix row each, for a training job to stream."""
    packed.write.mode("errorifexists").option("compression", "zstd").parquet(path)


def packed_documents(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents as packed sequences; the folder of rank files defaults to TOKENIZER_DIR."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], bpe.RANK_FILE)
    return pack(spark.read.parquet(f"{sf_dir}/documents.parquet"), path)
