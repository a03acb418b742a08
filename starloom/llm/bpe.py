"""Byte-level BPE encoding and decoding of whole text columns.

The distinct words of a large slice of the corpus are merged together: an inverted index from
token pair to word positions holds every pair that has a rank, a band of ranks together; band by
band, each word merges its pairs in rank order, and a merge updates only the pairs beside it.  A word's ids are
then copied to all its occurrences.  Words met before keep their ids while a worker lives.
"""

from __future__ import annotations

import base64
import heapq
import os
import unicodedata
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from . import arrays

RANK_FILE = "byte_bpe_50k.tiktoken"
#: Bytes of text whose words are merged together.
BATCH_BYTES = 1 << 20
#: Ranks in a band of the inverted index.
BAND_RANKS = 128
#: Distinct words a worker remembers.
KNOWN_WORDS = 500_000
_NO_RANK = np.iinfo(np.int32).max

_SPACE, _LETTER, _NUMBER, _OTHER = range(4)
_WHITE = [*range(0x9, 0xE), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
_kinds: list[np.ndarray] = []


def _kind_table() -> np.ndarray:
    """The kind of every code point: white space, letter, number or other."""
    if not _kinds:
        table = np.full(0x110000, _OTHER, np.uint8)
        major = np.array([unicodedata.category(chr(c))[0] for c in range(0x110000)])
        table[major == "L"] = _LETTER
        table[major == "N"] = _NUMBER
        table[_WHITE] = _SPACE
        _kinds.append(table)
    return _kinds[0]


def _kinds_of(data: np.ndarray) -> np.ndarray:
    """The kind of the character that each byte belongs to."""
    table = _kind_table()
    kinds = table[data]
    lead = np.flatnonzero(data >= 0xC0)
    if len(lead):
        b = data.astype(np.uint32) if len(lead) * 8 > len(data) else data
        first = data[lead]
        size = 2 + (first >= 0xE0) + (first >= 0xF0)
        point = (first & (0x7F >> size)).astype(np.uint32)
        for k in range(1, 4):
            more = size > k
            point[more] = point[more] << 6 | (b[lead[more] + k] & 0x3F)
        own = table[point]
        kinds[lead] = own
        for k in range(1, 4):
            more = size > k
            kinds[lead[more] + k] = own[more]
    return kinds


def split_words(texts: arrays.Texts) -> np.ndarray:
    """Where the words to encode begin; each ends where the next begins, or with its document.

    The words are contractions ('s 't 're 've 'm 'll 'd), runs of letters, of numbers or of other
    characters, each with one blank before it, and the white space left between them.
    """
    data, n = texts.data, len(texts.data)
    if not n:
        return np.zeros(0, np.int64)
    kinds = _kinds_of(data)
    heads = texts.offsets[:-1][texts.offsets[:-1] < texts.offsets[1:]]
    new = np.ones(n, bool)
    new[1:] = kinds[1:] != kinds[:-1]
    new[heads] = True
    runs = np.flatnonzero(new)
    ends = np.append(runs[1:], n)
    at_head = np.zeros(n + 1, bool)
    at_head[heads] = True
    at_head[n] = True
    begins = np.zeros(n + 1, bool)
    begins[runs] = True

    # White space before another word of the document gives its last character up: a blank goes
    # to that word, anything else is a word alone.
    inner = (kinds[runs] == _SPACE) & ~at_head[ends]
    last = ends[inner] - 1
    for _ in range(3):
        last = np.where((data[last] & 0xC0) == 0x80, last - 1, last)
    begins[last] = True
    begins[ends[inner]] = data[last] != 32

    # An apostrophe that begins a word, with a contraction's letters after it.
    mark = runs[(data[runs] == 39) & (ends - runs == 1) & ~at_head[ends] & begins[runs]]
    mark = mark[kinds[mark + 1] == _LETTER]
    after = np.append(data, np.zeros(3, np.uint8))
    inside = ~at_head[np.minimum(mark + 2, n)]
    one, two = after[mark + 1], np.where(inside, after[mark + 2], 0)
    short = np.isin(one, list(b"stmd"))
    long = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
    for chosen, size in ((short, 2), (long, 3)):
        tail = mark[chosen] + size
        begins[mark[chosen] + 1] = False
        rest = tail[tail < n]
        rest = rest[(kinds[rest] == _LETTER) & ~at_head[rest]]
        begins[rest] = True
    return np.flatnonzero(begins[:n])


@dataclass
class Ranks:
    """Merge ranks of byte strings, and what follows from them."""

    tokens: list[bytes]
    byte_ids: np.ndarray = field(init=False)
    pairs: np.ndarray = field(init=False)
    merged: np.ndarray = field(init=False)

    def __post_init__(self):
        sizes = np.array([len(t) for t in self.tokens], np.int64)
        ends = np.cumsum(sizes)
        data, starts = np.frombuffer(b"".join(self.tokens), np.uint8), ends - sizes
        hashes = arrays.segment_hashes(data, starts, ends)
        order = np.argsort(hashes)
        in_order = hashes[order]

        def ids(lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
            """The token that is ``data[lo:hi]``, or -1."""
            wanted = arrays.segment_hashes(data, lo, hi)
            at = np.minimum(np.searchsorted(in_order, wanted), len(order) - 1)
            return np.where(in_order[at] == wanted, order[at], -1)

        self.byte_ids = np.zeros(256, np.int32)
        single = np.flatnonzero(sizes == 1)
        self.byte_ids[data[starts[single]]] = single
        # Every place to cut a token in two; a cut between two tokens is a merge.
        token = np.repeat(np.arange(len(sizes)), sizes - 1)
        cut = np.delete(np.arange(len(data)), starts)
        left, right = ids(starts[token], cut), ids(cut, ends[token])
        merge = np.flatnonzero((left >= 0) & (right >= 0))
        pairs = left[merge] << 32 | right[merge]
        order = np.argsort(pairs)
        self.pairs, self.merged = pairs[order], token[merge][order].astype(np.int32)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank, and so id, of each merged pair."""
        key = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.merged[at], _NO_RANK).astype(np.int32)


def read_ranks(path: str) -> list[bytes]:
    """The byte strings of a rank file, in order of rank; ranks run from 0 without gaps."""
    with open(path, "rb") as lines:
        found = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, filter(bytes.strip, lines))}
    return [found[k] for k in range(len(found))]


def merge_words(ranks: Ranks, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of many words, one after the other, and where those of each word begin."""
    sizes = ends - starts
    edge = np.concatenate([[0], np.cumsum(sizes)])
    total = int(edge[-1])
    if not total:
        return np.zeros(0, np.int32), edge
    ids = ranks.byte_ids[data[np.repeat(starts - edge[:-1], sizes) + np.arange(total)]]
    word = np.repeat(np.arange(len(sizes)), sizes)
    after, before = np.arange(1, total + 2), np.arange(-1, total)  # one place beyond the end takes what falls off
    after[edge[1:][sizes > 0] - 1] = total
    before[edge[:-1][sizes > 0]] = total
    ids = np.append(ids, np.int32(-1))
    word = np.append(word, -1)
    alive = np.ones(total + 1, bool)
    place = np.flatnonzero(after[:total] < total)
    best = np.full(total + 1, _NO_RANK, np.int32)
    best[place] = ranks.rank(ids[place], ids[place + 1])

    index: dict[int, list[np.ndarray]] = {}
    queue: list[int] = []

    def put(places: np.ndarray) -> None:
        """File positions under the band of ranks of the pair that begins there."""
        places = places[best[places] < _NO_RANK]
        band = best[places] // BAND_RANKS
        order = np.argsort(band, kind="stable")
        places, band = places[order], band[order]
        cuts = np.flatnonzero(np.append(True, band[1:] != band[:-1])[: len(band)])
        for at, lo, hi in zip(band[cuts].tolist(), cuts.tolist(), [*cuts[1:].tolist(), len(places)], strict=False):
            if at not in index:
                heapq.heappush(queue, at)
            index.setdefault(at, []).append(places[lo:hi])

    put(place)
    while queue:
        band = heapq.heappop(queue)
        at = np.unique(np.concatenate(index.pop(band)))
        at = at[best[at] // BAND_RANKS == band]
        # No pair has a rank below the band, so each word merges its lowest one here, the first of
        # equals; its others wait for what that changes.
        at = at[np.lexsort((best[at], word[at]))]
        first = np.append(True, word[at[1:]] != word[at[:-1]])[: len(at)]
        if not first.all():
            put(at[~first])
            at = at[first]
        gone = after[at]
        then, ahead = after[gone], before[at]
        ids[at] = best[at]
        alive[gone] = False
        best[gone] = _NO_RANK
        after[at] = then
        before[then] = at
        best[at] = np.where(then < total, ranks.rank(ids[at], ids[then]), _NO_RANK)
        ahead = ahead[ahead < total]
        best[ahead] = ranks.rank(ids[ahead], ids[after[ahead]])
        put(np.concatenate([at, ahead]))
    alive = alive[:total]
    return ids[:total][alive], np.concatenate([[0], np.cumsum(alive)])[edge]


def gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``values[start:start + size]`` of many ranges, one after the other."""
    ends = np.cumsum(sizes)
    return values[np.repeat(starts - (ends - sizes), sizes) + np.arange(int(ends[-1]) if len(ends) else 0)]


class Encoder:
    """Encodes texts by a rank file; remembers the words it has met."""

    def __init__(self, ranks: Ranks):
        self.ranks = ranks
        self.forget()

    def forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.where = np.zeros(0, np.int64)
        self.size = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def learn(self, hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        ids, edge = merge_words(self.ranks, data, starts, ends)
        known = np.concatenate([self.known, hashes])
        order = np.argsort(known, kind="stable")
        self.known = known[order]
        self.where = np.concatenate([self.where, edge[:-1] + len(self.ids)])[order]
        self.size = np.concatenate([self.size, np.diff(edge)])[order]
        self.ids = np.concatenate([self.ids, ids])

    def encode(self, texts: arrays.Texts) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all documents, one after the other, and where those of each document begin."""
        starts = split_words(texts)
        ends = np.append(starts[1:], len(texts.data))[: len(starts)]
        hashes = arrays.segment_hashes(texts.data, starts, ends)
        distinct, first, each = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.known) > KNOWN_WORDS:
            self.forget()
        at = np.searchsorted(self.known, distinct)
        new = np.ones(len(distinct), bool)
        inside = at < len(self.known)
        new[inside] = self.known[at[inside]] != distinct[inside]
        if new.any():
            self.learn(distinct[new], texts.data, starts[first[new]], ends[first[new]])
            at = np.searchsorted(self.known, distinct)
        size = self.size[at][each]
        ids = gather(self.ids, self.where[at][each], size)
        edge = np.concatenate([[0], np.cumsum(size)])
        return ids, edge[np.searchsorted(starts, texts.offsets)]


_encoders: dict[int, Encoder] = {}


def encoder_of(tokens: list[bytes]) -> Encoder:
    """The worker's encoder for a rank list; it lives as long as the worker."""
    key = hash(tuple(tokens))
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = Encoder(Ranks(tokens))
    return _encoders[key]


def token_ids(tokens: list[bytes], column: pa.Array) -> pa.Array:
    """The ids of each text of a column."""
    encoder, parts = encoder_of(tokens), []
    for texts in arrays.slices(column, BATCH_BYTES):
        made, edge = encoder.encode(texts)
        parts.append(pa.ListArray.from_arrays(pa.array(edge, pa.int32()), pa.array(made, pa.int32())))
    return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))


def spelled(tokens: list[bytes], column: pa.Array) -> pa.Array:
    """The bytes that each list of ids stands for."""
    sizes = np.array([len(t) for t in tokens], np.int64)
    starts, letters = np.cumsum(sizes) - sizes, np.frombuffer(b"".join(tokens), np.uint8)
    out = []
    for lo in range(0, len(column), 64):
        part = column.slice(lo, 64)
        flat = part.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        body = gather(letters, starts[flat], sizes[flat]).tobytes()
        count = part.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        edge = np.concatenate([[0], np.cumsum(sizes[flat])])[np.concatenate([[0], np.cumsum(count)])]
        out.append(pa.array([body[a:b] for a, b in zip(edge[:-1].tolist(), edge[1:].tolist(), strict=True)], pa.binary()))
    return pa.concat_arrays(out) if out else pa.array([], pa.binary())


def encode(docs: DataFrame, rank_path: str, text: str = "text", ids: str = "token_ids", keep_text: bool = True,
           decoded: str | None = None) -> DataFrame:
    """``docs`` with the token ids of the whole text.

    Special tokens are ordinary text.  A null or empty text has no ids.  Repeated rows and texts
    get equal ids.  An input column named like ``ids`` is replaced.  With ``decoded``, a column of
    that name holds the bytes that the ids stand for, from the same pass.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(rank_path))
    added = [StructField(ids, ArrayType(IntegerType(), False), False)]
    if decoded:
        added.append(StructField(decoded, BinaryType(), False))

    def make(column: pa.Array) -> list[pa.Array]:
        made = token_ids(ranks.value, column)
        return [made, spelled(ranks.value, made)] if decoded else [made]

    return arrays.with_columns(docs, text, StructType(added), make, keep_text)


def decode(encoded: DataFrame, rank_path: str, ids: str = "token_ids", into: str = "decoded") -> DataFrame:
    """``encoded`` with the bytes that its ids stand for; null and empty lists give no bytes."""
    ranks = encoded.sparkSession.sparkContext.broadcast(read_ranks(rank_path))
    kept = [f for f in encoded.schema.fields if f.name.lower() != into.lower()]

    def make(batches):
        for batch in batches:
            columns = [batch.column(batch.schema.names.index(f.name)) for f in kept]
            made = spelled(ranks.value, batch.column(batch.schema.names.index(ids)))
            yield pa.RecordBatch.from_arrays([*columns, made], [*[f.name for f in kept], into])

    return encoded.mapInArrow(make, StructType([*kept, StructField(into, BinaryType(), False)]))


def round_trip(docs: DataFrame, rank_path: str, keep_ids: bool = False) -> DataFrame:
    """Per document: token count, a digest of the ids, one of the bytes they decode to, and the ids if wanted."""
    decoded = encode(docs.select("doc_id", "text"), rank_path, keep_text=False, decoded="decoded")
    joined = F.array_join(F.col("token_ids").cast("array<string>"), " ").cast("binary")
    return decoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                          F.sha2(joined, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
                          *(["token_ids"] if keep_ids else []))


def encoded_documents(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every whole text and decode it again; the folder of rank files defaults to TOKENIZER_DIR."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    return round_trip(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"), path)
