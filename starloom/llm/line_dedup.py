"""Deleting runs of lines that an earlier place of the corpus already has.

Winnowing over line hashes: a window is the shortest run of lines, from a given line on or up to
a given line, with a minimum number of words, and its fingerprint is the smallest line hash in it.
Two places that share a run of that many words share all windows in it, and so their fingerprints:
those met once can't be in a repeat.  Around the fingerprints met again the windows are joined by
their content with the place that has them first, and the later ones are deleted.  The windows
from each line on and the one up to the last line cover the whole of a shared run.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from . import arrays, chunks

#: Words in the shortest run of lines that counts as a repeat.
RUN_WORDS = 50


@dataclass
class Lines:
    """Lines that have words: their number in the text, hash, and words before the line's end."""

    number: np.ndarray
    document: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray
    first_word: np.ndarray
    last_word: np.ndarray


def lines_of(texts: arrays.Texts) -> Lines:
    found = arrays.words(texts)
    hashes = arrays.segment_hashes(texts.data, found.starts, found.ends)
    breaks = np.concatenate([[0], np.cumsum(texts.data == 10)])
    document = np.repeat(np.arange(len(texts)), np.diff(found.offsets))
    number = breaks[found.starts] - breaks[texts.offsets[:-1]][document]
    new = np.ones(len(found), bool)
    new[1:] = (number[1:] != number[:-1]) | (document[1:] != document[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(found))[: len(first)]
    return Lines(number[first], document[first], arrays.run_hashes(hashes, first, last),
                 np.searchsorted(document[first], np.arange(len(texts) + 1)), first, last)


def least_in(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Smallest of ``values[start:end]`` for many non-empty ranges, from minima over powers of two."""
    out = np.zeros(len(starts), values.dtype)
    level = np.frexp(ends - starts)[1] - 1 if len(starts) else np.zeros(0, int)
    table = values
    for k in range(int(level.max(initial=-1)) + 1):
        if k:
            half = 1 << (k - 1)
            table = np.minimum(table[:-half], table[half:])
        at = np.flatnonzero(level == k)
        out[at] = np.minimum(table[starts[at]], table[ends[at] - (1 << k)])
    return out


def windows_of(lines: Lines, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First line, end and fingerprint of the windows from each line on and up to each line, if it has enough words."""
    here, count = np.arange(len(lines.number)), np.diff(lines.offsets)
    ends = np.searchsorted(lines.last_word, lines.first_word + words) + 1
    starts = np.searchsorted(lines.first_word, lines.last_word - words, "right") - 1
    onward = ends <= np.repeat(lines.offsets[1:], count)
    # Many windows are the shortest both ways; they count once, or they would repeat themselves.
    back = (starts >= np.repeat(lines.offsets[:-1], count)) & (ends[starts] != here + 1)
    first, ends = np.concatenate([here[onward], starts[back]]), np.concatenate([ends[onward], here[back] + 1])
    return first, ends, least_in(lines.hashes, first, ends)


def delete_repeated_runs(docs: DataFrame, text: str = "text", order: str = "doc_id", words: int = RUN_WORDS) -> DataFrame:
    """``docs`` with the later copies of repeated line runs taken out of ``text``, and ``n_deleted_lines``.

    A run is one or more consecutive lines with at least ``words`` words in total; lines without
    words are passed over.  Lines are equal if they have the same words, whatever white space
    lies between them.  The place in the document with the smallest ``order`` (an integer column;
    null comes last, ties fall to one of the rows) and there the first one keeps the run, so some
    copy of each line always stays.  Every row stays, also one that loses all its lines; the other
    lines are unchanged.  A null text stays null.
    """
    stored, whole_text = chunks.store_chunks(docs, text), F.col(f"row.`{text}`")
    # At most one fingerprint of 8 bytes for each line.
    parts = chunks.part_count(stored, 8 * (1 + F.length(whole_text) - F.length(F.replace(whole_text, F.lit("\n")))))
    last = np.iinfo(np.int64).max

    def fingerprints(table: pa.Table) -> pa.Table:
        marks: list[np.ndarray] = []
        for texts in arrays.slices(arrays.text_column(chunks.rows_of(table, text))):
            lines = lines_of(texts)
            first, ends, least = windows_of(lines, words)
            # Windows that follow each other often choose the same line; it counts once.
            where = np.flatnonzero(np.isin(lines.hashes, least))
            marks.append(lines.hashes[where])
        values = np.sort(np.concatenate(marks)) if marks else np.zeros(0, np.uint64)
        keys, count = np.unique(values, return_counts=True)
        return chunks.messages(table.column("chunk")[0].as_py(), keys, parts, np.ndarray.tobytes, count > 1)

    def met_again(table: pa.Table) -> pa.Table:
        values, edges = chunks.received(table, "keys", np.uint64)
        twice, _ = chunks.received(table, "notes", np.bool_)
        by_value, begins = chunks.groups(values)
        size = np.diff(np.append(begins, len(values)))
        chosen = np.zeros(len(values), bool)
        chosen[by_value] = np.repeat((size > 1) | np.logical_or.reduceat(twice[by_value], begins), size)
        return chunks.replies(table, values, edges, chosen)

    def positions(table: pa.Table, known: np.ndarray, by_fingerprint: bool) -> tuple[np.ndarray, ...]:
        """Windows in the chunk that are known: hash, the document's order, row, and first and last line number."""
        lookup, found = arrays.Lookup(known), []
        ids = chunks.rows_of(table, order).cast(pa.int64()).fill_null(last).to_numpy()
        for texts in arrays.slices(arrays.text_column(chunks.rows_of(table, text))):
            lines = lines_of(texts)
            first, ends, least = windows_of(lines, words)
            hashes = arrays.run_hashes(lines.hashes, first, ends)
            here = np.flatnonzero(lookup.has(least if by_fingerprint else hashes))
            row = lines.document[first[here]] + texts.first
            found.append((hashes[here], ids[row], row, lines.number[first[here]], lines.number[ends[here] - 1]))
        if not found:
            return tuple(np.zeros(0, t) for t in (np.uint64, np.int64, np.int64, np.int64, np.int64))
        hashes, when, row, start, end = (np.concatenate(x) for x in zip(*found, strict=True))
        by = np.lexsort((start, row, when, hashes))
        return hashes[by], when[by], row[by], start[by], end[by]

    def matches(table: pa.Table, replied: pa.Table) -> pa.Table:
        known = np.frombuffer(b"".join(replied.column("keys").to_pylist()), np.uint64)
        if not len(table) or not len(known):
            return chunks.messages(0, np.zeros(0, np.uint64), parts, np.ndarray.tobytes)
        hashes, when, *_ = positions(table, known, True)
        keys, at, count = np.unique(hashes, return_index=True, return_counts=True)
        notes = np.zeros(len(keys), [("when", np.int64), ("twice", np.bool_)])
        notes["when"], notes["twice"] = when[at], count > 1
        return chunks.messages(table.column("chunk")[0].as_py(), keys, parts, np.ndarray.tobytes, notes)

    def first_places(table: pa.Table) -> pa.Table:
        """Runs met more than once; the note says whether the chunk has the first of them."""
        values, edges = chunks.received(table, "keys", np.uint64)
        notes, _ = chunks.received(table, "notes", np.dtype([("when", np.int64), ("twice", np.bool_)]))
        sender = np.repeat(np.array(table.column("chunk").to_pylist(), np.int64), np.diff(edges))
        by = np.lexsort((sender, notes["when"], values))
        begins = np.flatnonzero(np.concatenate([[True], values[by][1:] != values[by][:-1]]))[: len(values)]
        size = np.diff(np.append(begins, len(values)))
        chosen, owner = np.zeros(len(values), bool), np.zeros(len(values), bool)
        chosen[by] = np.repeat((size > 1) | np.logical_or.reduceat(notes["twice"][by], begins), size)
        owner[by[begins]] = True
        return chunks.replies(table, values, edges, chosen, owner)

    again = chunks.ask(stored.groupBy("chunk").applyInArrow(lambda own: arrays.freed(fingerprints(own)), chunks.MESSAGE), met_again)
    runs = chunks.ask(stored.groupBy("chunk").cogroup(again.groupBy("chunk")).applyInArrow(lambda own, got: arrays.freed(matches(own, got)), chunks.MESSAGE), first_places)

    fields = [f for f in docs.schema.fields if f.name.lower() != "n_deleted_lines"]
    fields = [StructField(f.name, StringType(), True) if f.name == text else f for f in fields]

    def delete(table: pa.Table, replied: pa.Table) -> pa.Table:
        known = np.frombuffer(b"".join(replied.column("keys").to_pylist()), np.uint64)
        owned = arrays.Lookup(known[np.frombuffer(b"".join(replied.column("notes").to_pylist()), np.bool_)])
        hashes, _, row, start, end = positions(table, known, False)
        stays = owned.has(hashes)
        stays[1:] &= hashes[1:] != hashes[:-1]
        gone: dict[int, set[int]] = {}
        for r, lo, hi in zip(row[~stays].tolist(), start[~stays].tolist(), end[~stays].tolist(), strict=True):
            gone.setdefault(r, set()).update(range(lo, hi + 1))
        columns = {f.name: chunks.rows_of(table, f.name) for f in fields}
        body, count = columns[text].to_pylist(), np.zeros(len(table), np.int64)
        for r, numbers in gone.items():
            kept = []
            for k, line in enumerate(body[r].split("\n")):
                if k in numbers and line.strip(" \t\v\f\r"):
                    count[r] += 1
                else:
                    kept.append(line)
            body[r] = "\n".join(kept)
        columns[text] = pa.array(body, pa.string())
        return pa.table(columns | {"n_deleted_lines": pa.array(count)})

    return stored.groupBy("chunk").cogroup(runs.groupBy("chunk")).applyInArrow(
        lambda own, got: arrays.freed(delete(own, got)), StructType([*fields, StructField("n_deleted_lines", LongType(), False)]))


def shortened(docs: DataFrame) -> DataFrame:
    """``docs`` with the same columns and rows, without repeated line runs; n_chars follows the text."""
    kept = delete_repeated_runs(docs)
    changed = F.when(F.col("n_deleted_lines") > 0, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars"))
    return kept.withColumn("n_chars", changed).select(*docs.columns)


def documents_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the line runs of 50 words or more that an earlier document has."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return delete_repeated_runs(docs).select("doc_id", "n_deleted_lines", F.coalesce("text", F.lit("")).alias("text"))
