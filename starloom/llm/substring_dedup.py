"""Removing long word sequences that occur more than once in a corpus.

Fixed-block anchors: every document is cut into non-overlapping reference blocks, and the
corpus is probed for them with every rolling window of a block's length.  A sequence of
``length`` words holds a whole block of any document that has it, so a block met by a second
window anchors every repeat there can be.  Each hit is then extended over all windows of
``length`` words that contain it: those that occur elsewhere too make up the maximal exact
repeats, without comparing pairs of documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from . import arrays, chunks

#: Words in the shortest sequence that counts as a repeat.
REPEAT_WORDS = 35


def _words(texts: arrays.Texts) -> tuple[arrays.Words, np.ndarray]:
    found = arrays.words(texts)
    return found, arrays.segment_hashes(texts.data, found.starts, found.ends)


def _rolling(hashes: np.ndarray, first: np.ndarray, length: int) -> np.ndarray:
    return arrays.run_hashes(hashes, first, first + length)


def _twice(hashes: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes, sorted, and whether each occurs at least twice."""
    values = np.sort(np.concatenate(hashes)) if hashes else np.zeros(0, np.uint64)
    first = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])[: len(values)])
    return values[first], np.diff(np.append(first, len(values))) > 1


def _short_key(keys: np.ndarray) -> np.ndarray:
    """Within a part of the hash range 30 bits tell anchors apart well enough: they only propose."""
    return (keys & np.uint64(0x3FFFFFFF)).astype(np.uint32)


def _packed(keys: np.ndarray, parts: int) -> np.ndarray:
    """Part and short key in one number, spread over the whole range for ``Lookup``."""
    return arrays.mix((chunks.part_of(keys, parts) << np.uint64(30)) | _short_key(keys))


def remove_repeats(docs: DataFrame, text: str = "text", length: int = REPEAT_WORDS) -> DataFrame:
    """``docs`` with ``kept_text``, ``n_words`` and ``n_removed``.

    A word goes if any window of ``length`` words that covers it occurs at another place too, in
    the same document or another; all occurrences go, and windows are judged on the input.  The
    kept words are joined by one space.  Words are runs of characters other than ASCII white
    space, compared byte by byte.  A null or empty text has no words and gives an empty text;
    repeated rows are repeats of each other; a text shorter than ``length`` words stays whole.
    Input columns with the name of an added one are replaced.
    """
    if length < 2:
        raise ValueError("length must be at least 2 words")
    block = (length + 1) // 2
    stored, whole_text = chunks.store_chunks(docs, text), F.col(f"row.`{text}`")
    # A hash is about as long as a word.
    parts = chunks.part_count(stored, F.octet_length(whole_text))

    def anchors(table: pa.Table) -> pa.Table:
        blocks, probes = [], []
        for texts in arrays.slices(arrays.text_column(chunks.rows_of(table, text))):
            found, hashes = _words(texts)
            first = arrays.windows(found, block)
            rolling = _rolling(hashes, first, block)
            position = first - np.repeat(found.offsets[:-1], np.diff(found.offsets))[first]
            probes.append(rolling)
            blocks.append(rolling[position % block == 0])
        keys, twice = _twice(probes)
        flags = twice.astype(np.uint32) * 2
        if len(keys):
            flags[np.searchsorted(keys, np.unique(np.concatenate(blocks)))] += 1
        short = (_short_key(keys) << np.uint32(2)) | flags
        chunk = table.column("chunk")[0].as_py()
        edges = np.searchsorted(chunks.part_of(keys, parts), np.arange(parts + 1, dtype=np.uint64))
        full = np.flatnonzero(edges[1:] > edges[:-1])
        return pa.table({
            "part": pa.array(full, pa.int32()), "chunk": pa.array(np.full(len(full), chunk), pa.int64()),
            "keys": pa.array([short[edges[p] : edges[p + 1]].tobytes() for p in full], pa.binary()),
            "notes": pa.nulls(len(full), pa.binary())})

    def met_twice(table: pa.Table) -> pa.Table:
        """Blocks that at least two windows match."""
        values, edges = chunks.received(table, "keys", np.uint32)
        order, begins = chunks.groups(values >> np.uint32(2))
        flags = np.bitwise_or.reduceat(values[order] & np.uint32(3), begins)
        size = np.diff(np.append(begins, len(values)))
        hit = ((flags & 1) > 0) & ((size > 1) | (flags > 1))
        chosen = np.zeros(len(values), bool)
        chosen[order] = np.repeat(hit, size)
        return chunks.replies(table, values >> np.uint32(2), edges, chosen)

    def hits_of(replied: pa.Table) -> arrays.Lookup:
        found = [(np.uint64(p) << np.uint64(30)) | np.frombuffer(k, np.uint32)
                 for p, k in zip(replied.column("part").to_pylist(), replied.column("keys").to_pylist(), strict=True)]
        return arrays.Lookup(arrays.mix(np.concatenate(found)) if found else np.zeros(0, np.uint64))

    def extensions(table: pa.Table, replied: pa.Table) -> pa.Table:
        """All windows of ``length`` words around the anchors that were hit."""
        wide: list[np.ndarray] = []
        if not len(table) or not len(replied):
            return chunks.messages(0, np.zeros(0, np.uint64), parts, np.ndarray.tobytes)
        hits = hits_of(replied)
        for texts in arrays.slices(arrays.text_column(chunks.rows_of(table, text))):
            found, hashes = _words(texts)
            first = arrays.windows(found, block)
            at = first[hits.has(_packed(_rolling(hashes, first, block), parts))]
            near = np.concatenate([[0], np.cumsum(np.bincount(at, minlength=len(found)))])
            first = arrays.windows(found, length)
            first = first[near[first + length - block + 1] > near[first]]
            wide.append(_rolling(hashes, first, length))
        keys, twice = _twice(wide)
        return chunks.messages(table.column("chunk")[0].as_py(), keys, parts, np.ndarray.tobytes, twice)

    def repeated(table: pa.Table) -> pa.Table:
        values, edges = chunks.received(table, "keys", np.uint64)
        twice, _ = chunks.received(table, "notes", np.bool_)
        order, begins = chunks.groups(values)
        size = np.diff(np.append(begins, len(values)))
        chosen = np.zeros(len(values), bool)
        chosen[order] = np.repeat((size > 1) | np.logical_or.reduceat(twice[order], begins), size)
        return chunks.replies(table, values, edges, chosen)

    sent = stored.groupBy("chunk").applyInArrow(lambda own: arrays.freed(anchors(own)), chunks.MESSAGE)
    hit = chunks.ask(sent, met_twice)
    around = stored.groupBy("chunk").cogroup(hit.groupBy("chunk")).applyInArrow(lambda own, got: arrays.freed(extensions(own, got)), chunks.MESSAGE)
    found = chunks.ask(around, repeated)

    added = [StructField("kept_text", StringType(), False), StructField("n_words", LongType(), False),
             StructField("n_removed", LongType(), False)]
    names = {f.name for f in added}
    fields = [f for f in docs.schema.fields if f.name.lower() not in names]

    def cut(table: pa.Table, replied: pa.Table) -> pa.Table:
        known = arrays.Lookup(np.frombuffer(b"".join(replied.column("keys").to_pylist()), np.uint64))
        kept, n_words, n_removed = [], [], []
        for texts in arrays.slices(arrays.text_column(chunks.rows_of(table, text))):
            found, hashes = _words(texts)
            first = arrays.windows(found, length)
            first = first[known.has(_rolling(hashes, first, length))]
            gone = arrays.covered(first, first + length, len(found))
            kept += joined_words(texts, found, ~gone)
            n_words.append(np.diff(found.offsets))
            n_removed.append(arrays.sums(gone, found.offsets))
        whole = lambda x: np.concatenate(x) if x else np.zeros(0, np.int64)
        row = pa.table({f.name: chunks.rows_of(table, f.name) for f in fields}) if fields else None
        made = [pa.array(kept, pa.string()), pa.array(whole(n_words), pa.int64()), pa.array(whole(n_removed), pa.int64())]
        return pa.Table.from_arrays([*(row.columns if row else []), *made], [*[f.name for f in fields], *[f.name for f in added]])

    return stored.groupBy("chunk").cogroup(found.groupBy("chunk")).applyInArrow(lambda own, got: arrays.freed(cut(own, got)), StructType([*fields, *added]))


def joined_words(texts: arrays.Texts, found: arrays.Words, keep: np.ndarray) -> list[str]:
    """The kept words of each document, joined by one space."""
    at = np.flatnonzero(keep)
    edges = np.searchsorted(at, found.offsets)
    # A kept word takes the byte after it along, as a space; the last one of a document doesn't.
    ends = found.ends[at] + 1
    ends[edges[1:][edges[1:] > edges[:-1]] - 1] -= 1
    data = np.append(texts.data, np.uint8(32))
    data[ends[ends > found.ends[at]] - 1] = 32
    body = data[arrays.covered(found.starts[at], ends, len(data))].tobytes()
    size = np.concatenate([[0], np.cumsum(ends - found.starts[at])])[edges]
    return [body[lo:hi].decode() for lo, hi in zip(size[:-1], size[1:], strict=True)]


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, how many words repeats of 35 words or more take away, and a digest of the rest."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
