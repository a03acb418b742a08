"""Finding and removing passages of evaluation sets in training documents.

The word n-grams of all benchmark items make a set of hashes that every task holds.  Each task
rolls a window over the words of its documents; a window whose hash is in the set is verified
word by word.  The set is broadcast only up to a fixed number of windows at a time: a larger
benchmark is scanned for in several blocks, and the hits of the blocks are joined.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from . import arrays

#: Words in a window.
WINDOW_WORDS = 13
#: Characters of benchmark text whose windows are broadcast at once.
BLOCK_CHARS = 16_000_000
#: A document is contaminated if at least one in so many of its words is hit.
CONTAMINATED_ONE_IN = 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Bytes of words: digits, letters, and all of every character beyond ASCII.
_INSIDE = arrays.byte_class(bytes([*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]))


def _words(texts: arrays.Texts) -> tuple[arrays.Texts, arrays.Words, np.ndarray]:
    lower = arrays.Texts(texts.first, _LOWER[texts.data], texts.offsets)
    found = arrays.words(lower, _INSIDE)
    return lower, found, arrays.segment_hashes(lower.data, found.starts, found.ends)


def _window(texts: arrays.Texts, found: arrays.Words, first: int, length: int) -> bytes:
    at = range(first, first + length)
    return b" ".join(texts.data[found.starts[k] : found.ends[k]].tobytes() for k in at)


class Windows:
    """The windows of a block of items, by length: sorted hashes, where their words begin, and whose they are.

    The items' words are held once and not for each window, so a block takes a few times its own size.
    """

    def __init__(self, items: list[tuple[str, str]], length: int):
        self.names = [name for name, _ in items]
        made: dict[int, list[tuple[np.ndarray, np.ndarray, np.ndarray]]] = {}
        body, starts, ends = [np.zeros(0, np.uint8)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        edge = count = 0
        for k, (_, text) in enumerate(items):
            for texts in arrays.slices(pa.array([text], pa.string())):
                lower, found, hashes = _words(texts)
                size = min(length, len(found))
                if not size:
                    continue
                first = arrays.windows(found, size)
                made.setdefault(size, []).append((arrays.run_hashes(hashes, first, first + size), first + count, np.full(len(first), k)))
                body.append(lower.data)
                starts.append(found.starts + edge)
                ends.append(found.ends + edge)
                edge, count = edge + len(lower.data), count + len(found)
        self.texts = arrays.Texts(0, np.concatenate(body), np.array([0, edge]))
        self.words = arrays.Words(np.concatenate(starts), np.concatenate(ends), np.array([0, count]))
        self.lengths: dict[int, tuple[arrays.Lookup, np.ndarray, np.ndarray, np.ndarray]] = {}
        for size, parts in made.items():
            keys, first, owner = (np.concatenate(column) for column in zip(*parts, strict=True))
            order = np.argsort(keys, kind="stable")
            self.lengths[size] = arrays.Lookup(keys), keys[order], first[order].astype(np.uint32), owner[order].astype(np.uint32)

    def occurrences(self, lower: arrays.Texts, found: arrays.Words, hashes: np.ndarray) -> list[tuple[int, int, list[int]]]:
        """First word, length and items of every window that occurs."""
        out = []
        for size, (lookup, keys, place, owner) in self.lengths.items():
            first = arrays.windows(found, size)
            rolled = arrays.run_hashes(hashes, first, first + size)
            hit = lookup.has(rolled)
            ranges = [np.searchsorted(keys, rolled[hit], side).tolist() for side in ("left", "right")]
            for at, lo, hi in zip(first[hit].tolist(), *ranges, strict=True):
                words = _window(lower, found, at, size)
                of = {int(owner[k]) for k in range(lo, hi) if _window(self.texts, self.words, int(place[k]), size) == words}
                if of:
                    out.append((at, size, sorted(of)))
        return out


_FOUND = StructType([
    StructField("n_words", LongType(), False), StructField("hit_words", ArrayType(LongType(), False), False),
    StructField("items", ArrayType(StringType(), False), False)])


def _blocks(benchmark: DataFrame, item: str, text: str, most: int) -> list[DataFrame]:
    """The items in blocks of about ``most`` characters, one unless there are more in all."""
    chars = benchmark.agg(F.sum(F.length(F.coalesce(text, F.lit(""))) + 1)).first()[0] or 0
    count = -(-chars // most) or 1
    return [benchmark.where(F.pmod(F.xxhash64(item, text), F.lit(count)) == k) for k in range(count)]


def _scan(docs: DataFrame, text: str, windows: object, keep_text: bool) -> DataFrame:
    def make(column: pa.Array) -> list[pa.Array]:
        n_words, hits, items = [], [], []
        block = windows.value
        for texts in arrays.slices(column):
            lower, found, hashes = _words(texts)
            words: list[set[int]] = [set() for _ in range(len(texts))]
            names: list[set[str]] = [set() for _ in range(len(texts))]
            for at, size, of in block.occurrences(lower, found, hashes):
                i = int(np.searchsorted(found.offsets, at, "right")) - 1
                words[i].update(range(at - int(found.offsets[i]), at - int(found.offsets[i]) + size))
                names[i].update(block.names[k] for k in of)
            n_words.append(np.diff(found.offsets))
            hits += [sorted(w) for w in words]
            items += [sorted(n) for n in names]
        return [pa.array(np.concatenate(n_words) if n_words else np.zeros(0, np.int64), pa.int64()),
                pa.array(hits, pa.list_(pa.int64())), pa.array(items, pa.list_(pa.string()))]

    return arrays.with_columns(docs, text, _FOUND, make, keep_text)


def find_contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                       item_text: str = "text", length: int = WINDOW_WORDS, block_chars: int = BLOCK_CHARS,
                       keep_text: bool = True) -> DataFrame:
    """``docs`` with ``n_words``, ``hit_words`` (numbers of words in a benchmark window), ``items`` and ``contaminated``.

    Words are runs of digits, letters with A-Z in lower case, and characters beyond ASCII.  An item
    of fewer than ``length`` words is one window; one without words, or null, has none.  ``items``
    names, in order and once, those with a window in the document; items without an id go unnamed
    but count as hits.  A null or empty document has no words and is clean.  Repeated documents are
    judged alike.  Input columns with the name of an added one are replaced.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.coalesce(F.col(item).cast("string"), F.lit("")).alias("item"),
                             F.coalesce(F.col(item_text), F.lit("")).alias("text"))
    scans = []
    blocks = _blocks(items, "item", "text", block_chars)
    if len(blocks) == 1:
        found = _scan(docs, text, spark.sparkContext.broadcast(Windows([tuple(r) for r in blocks[0].collect()], length)), keep_text)
    else:
        # Each block's hits join on the row's content, so that repeated rows are found alike.
        key = F.xxhash64(F.col(text)), F.sha2(F.col(text), 256)
        keyed = docs.select(F.struct(key[0], key[1]).alias("key"), F.col(text).alias("text")).where("text is not null").dropDuplicates(["key"])
        for block in blocks:
            windows = spark.sparkContext.broadcast(Windows([tuple(r) for r in block.collect()], length))
            scans.append(_scan(keyed, "text", windows, False))
        joined = reduce(DataFrame.unionByName, scans).groupBy("key").agg(
            F.max("n_words").alias("n_words"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("hit_words")))).alias("hit_words"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
        kept = [c for c in docs.columns if c.lower() not in ("n_words", "hit_words", "items") and (keep_text or c != text)]
        none = {"n_words": F.lit(0).cast("long"), "hit_words": F.array().cast("array<bigint>"), "items": F.array().cast("array<string>")}
        found = docs.select(F.struct(*[docs[f"`{c}`"] for c in kept]).alias("row"), F.struct(key[0], key[1]).alias("key")).join(
            joined, "key", "left").select("row.*", *[F.coalesce(c, value).alias(c) for c, value in none.items()])
    share = F.size("hit_words") * F.lit(CONTAMINATED_ONE_IN)
    return found.withColumns({"items": F.array_remove("items", ""), "contaminated": (F.size("hit_words") > 0) & (share >= F.col("n_words"))})


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that aren't contaminated, unchanged."""
    plain = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"))
    return find_contamination(plain, benchmark, f"row.{text}").where(~F.col("contaminated")).select("row.*")


def remove_spans(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every benchmark passage cut out of ``text``, from its first word to its last."""
    found = find_contamination(docs, benchmark, text)
    added = StructType([StructField("clean_text", StringType(), True)])
    names = [c for c in docs.columns if c.lower() not in ("n_words", "hit_words", "items", "contaminated", "clean_text")]

    def cut(batches):
        for batch in batches:
            column = arrays.text_column(batch.column(batch.schema.names.index(text)))
            hits, out = batch.column(batch.schema.names.index("hit_words")).to_pylist(), []
            for texts in arrays.slices(column):
                _, words, _ = _words(texts)
                for i in range(len(texts)):
                    at = np.array(hits[texts.first + i], np.int64) + words.offsets[i]
                    last = np.flatnonzero(np.diff(at) > 1)
                    lo, pieces = texts.offsets[i], []
                    for a, b in zip(at[np.concatenate([[0], last + 1])] if len(at) else [], at[np.append(last, len(at) - 1)] if len(at) else [], strict=True):
                        pieces.append(texts.data[lo : words.starts[a]])
                        lo = words.ends[b]
                    pieces.append(texts.data[lo : texts.offsets[i + 1]])
                    out.append(b"".join(p.tobytes() for p in pieces).decode())
            yield pa.RecordBatch.from_arrays([*[batch.column(batch.schema.names.index(n)) for n in names], pa.array(out, pa.string())], [*names, "clean_text"])

    fields = [found.schema[n] for n in names]
    clean = found.select(*names, "hit_words").mapInArrow(cut, StructType([*fields, *added.fields]))
    return clean.withColumn(text, F.when(F.col(text).isNotNull(), F.col("clean_text"))).drop("clean_text")


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, how many words lie in benchmark windows, of which items, and the verdict."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = find_contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), keep_text=False)
    return found.select(
        "doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")
