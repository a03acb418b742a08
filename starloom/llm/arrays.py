"""Words, segments and rolling hashes of Arrow text columns as NumPy arrays.

Texts are read in place from the UTF-8 buffer of an Arrow column, a bounded slice of documents
at a time, so no Python string is made per document or word.  Hashes are 64-bit.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

Result = TypeVar("Result")
SLICE_BYTES = 1 << 18
#: Most rows in a batch that Spark hands to Python: texts are long.
BATCH_ROWS = 2000
_BYTE_BASE, _ITEM_BASE = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)


def _power_tables(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd ``base`` and of its inverse modulo 2**64, at least ``n`` of each."""
    if base not in _powers or len(_powers[base][0]) < n:
        n = max(n, SLICE_BYTES + 1)
        tables = []
        for b in (base, pow(base, -1, 1 << 64)):
            steps = np.full(n, b, np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        _powers[base] = tuple(tables)
    return _powers[base]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def segment_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes of each segment ``data[start:end]``."""
    up, down = _power_tables(_BYTE_BASE, len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def run_hashes(items: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each run ``items[start:end]`` of item hashes, order included."""
    up, down = _power_tables(_ITEM_BASE, len(items) + 1)
    total = np.zeros(len(items) + 1, np.uint64)
    np.cumsum(items * up[: len(items)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def text_column(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """A string array without nulls: a null text is an empty one."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks() if column.num_chunks != 1 else column.chunk(0)
    return pc.fill_null(column.cast(pa.string()), "")


@dataclass
class Texts:
    """Documents ``first`` to ``first + len`` of a column: ``data[offsets[i]:offsets[i + 1]]``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[Texts]:
    """The column in runs of documents of about ``most`` bytes; a longer text is a run alone."""
    n = len(texts)
    if not n:
        return
    _, ends, body = texts.buffers()
    offsets = np.frombuffer(ends, np.int32)[texts.offset : texts.offset + n + 1].astype(np.int64)
    data = np.frombuffer(body, np.uint8) if body is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1
        last = min(max(last, first + 1), n)
        yield Texts(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def byte_class(members: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


NOT_SPACE = ~byte_class(b" \t\n\v\f\r")


@dataclass
class Words:
    """Word ``k`` is ``data[starts[k]:ends[k]]``; document ``i`` has words ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def last(self) -> np.ndarray:
        """For each word, the end of its document's words."""
        return np.repeat(self.offsets[1:], np.diff(self.offsets))


def words(texts: Texts, inside: np.ndarray = NOT_SPACE) -> Words:
    """Longest runs of bytes for which ``inside`` holds; runs end at the document's end."""
    own = inside[texts.data]
    opens, closes = own.copy(), own.copy()
    opens[1:] &= ~own[:-1]
    closes[:-1] &= ~own[1:]
    full = texts.offsets[:-1] < texts.offsets[1:]
    heads, tails = texts.offsets[:-1][full], texts.offsets[1:][full] - 1
    opens[heads] = own[heads]
    closes[tails] = own[tails]
    starts = np.flatnonzero(opens)
    return Words(starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, texts.offsets))


def windows(found: Words, length: int) -> np.ndarray:
    """First words of all windows of ``length`` words that lie in one document."""
    at = np.arange(len(found))
    return at[at + length <= found.last()]


def covered(starts: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` positions lie in any of the ranges ``start:end``."""
    depth = np.bincount(starts, minlength=n + 1) - np.bincount(ends, minlength=n + 1)
    return np.cumsum(depth[:n]) > 0


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values[offsets[i]:offsets[i + 1]]`` for each i; empty ranges give 0."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]


class Lookup:
    """Membership in a fixed set of 64-bit hashes, with a table of bits before the search."""

    def __init__(self, members: np.ndarray):
        self.members = np.unique(members.astype(np.uint64))
        bits = min(24, max(10, int(len(self.members)).bit_length() + 4))
        self.shift = np.uint64(64 - bits)
        self.seen = np.zeros(1 << bits, bool)
        self.seen[self.members >> self.shift] = True

    def has(self, values: np.ndarray) -> np.ndarray:
        found = self.seen[values >> self.shift]
        if len(self.members):
            at = np.flatnonzero(found)
            near = np.minimum(np.searchsorted(self.members, values[at]), len(self.members) - 1)
            found[at] = self.members[near] == values[at]
        return found


def freed(result: Result = None) -> Result:
    """``result``, after memory that is no longer used went back to the system.

    A Python worker lives on after its task, idle or for another one, and would keep what it once used.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # the GNU C library has it
    if trim:
        trim(0)
    return result


def bound_batches(spark: SparkSession) -> None:
    """Lower the session's limit of rows in an Arrow batch to ``BATCH_ROWS``, if it is higher or unset."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= BATCH_ROWS:
        spark.conf.set(setting, BATCH_ROWS)


def with_columns(docs: DataFrame, text: str, added: StructType, make: Callable[[pa.Array], list],
                 keep_text: bool = True) -> DataFrame:
    """``docs`` and the columns ``make`` gives for each batch of texts, in one pass without a shuffle.

    A column of ``docs`` that has the name of an added one is replaced.  ``make`` takes the text
    column without nulls and returns one array for each field of ``added``.  Without ``keep_text``
    the texts don't come back from the Python workers.  ``text`` may be a field of a struct column,
    as in ``row.text``, which then stays whole.
    """
    bound_batches(docs.sparkSession)
    if "." in text:
        whole, field = text.split(".")
        place = docs.columns.index(whole)

        def extend_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                made = make(text_column(batch.column(place).field(field)))
                yield pa.RecordBatch.from_arrays([*batch.columns, *made], [*batch.schema.names, *added.fieldNames()])
            batch = made = None
            freed()

        return docs.mapInArrow(extend_rows, StructType([*docs.schema.fields, *added.fields]))
    names = {f.name.lower() for f in added}
    kept = [c for c in docs.columns if c.lower() not in names and c.lower() != text.lower()]
    stays = keep_text and text.lower() not in names
    source = docs.select(*[docs[f"`{c}`"] for c in kept], docs[f"`{text}`"])
    fields = source.schema.fields[: len(kept) + stays]

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = make(text_column(batch.column(len(kept))))
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(fields)], *made], [f.name for f in [*fields, *added]])
        batch = made = None
        freed()

    return source.mapInArrow(extend, StructType([*fields, *added.fields])).select(
        *[f"`{c}`" for c in docs.columns if c.lower() not in names and (stays or c.lower() != text.lower())], *added.fieldNames())
