"""Telling content from boilerplate line by line, and keeping documents that are mostly content.

The lines of a text are a sequence labelled by a linear-chain conditional random field: each
line has a few features, and a label leans on that of the line before.  Viterbi decoding finds
the likeliest labels of the whole text; the share of its words in content lines decides.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, LongType, StructField, StructType

from . import arrays

#: Most labelled documents that the field is fitted on.
TRAINING_DOCUMENTS = 2000
#: Lines in the pieces that it is fitted on.
TRAINING_LINES = 32
#: Most of these pieces.
TRAINING_PIECES = 10_000
#: A text is kept if at least this share of its words is in content lines.
CONTENT_SHARE = 0.5
#: Basic rules: fewest words, words in a repeated window, and the most of them in a hundred.
FEWEST_WORDS, WINDOW_WORDS, MOST_REPEATED = 20, 8, 30

_SYMBOLS = arrays.byte_class(b"#*$%&|<>")
_LOUD = arrays.byte_class(b"#*$%&|<>!{}[]=+_~^\\/@")
_UPPER = arrays.byte_class(bytes(range(65, 91)))
_DIGITS = arrays.byte_class(b"0123456789")
N_FEATURES = 9


@dataclass
class Lines:
    """Lines that have words; document ``i`` has lines ``offsets[i]:offsets[i + 1]``."""

    offsets: np.ndarray
    words: np.ndarray
    repeats: np.ndarray
    features: np.ndarray


def _within(hashes: np.ndarray, document: np.ndarray) -> np.ndarray:
    return arrays.mix(hashes + arrays.mix(document.astype(np.uint64)))


def _later(keys: np.ndarray) -> np.ndarray:
    """Which keys equal an earlier one."""
    again = np.ones(len(keys), bool)
    again[np.unique(keys, return_index=True)[1]] = False
    return again


def lines_of(texts: arrays.Texts, found: arrays.Words, hashes: np.ndarray) -> Lines:
    document = np.repeat(np.arange(len(texts)), np.diff(found.offsets))
    breaks = np.flatnonzero(texts.data == 10)
    line = np.searchsorted(breaks, found.starts)
    new = np.ones(len(found), bool)
    new[1:] = (line[1:] != line[:-1]) | (document[1:] != document[:-1])
    first = np.flatnonzero(new)
    edges = np.append(first, len(found))
    own, of = line[first], document[first]
    begin = np.maximum(np.concatenate([[0], breaks + 1])[own], texts.offsets[:-1][of])
    end = np.minimum(np.append(breaks, len(texts.data))[own], texts.offsets[1:][of])
    repeats = _later(_within(arrays.segment_hashes(texts.data, begin, end), of))

    count = np.diff(edges)
    size = np.maximum(end - begin, 1)

    def share(members: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(members[texts.data])])
        return np.sqrt((total[end] - total[begin]) / size)

    word_line = np.repeat(np.arange(len(first)), count)
    again = arrays.sums(_later(_within(hashes, word_line)), edges)
    loud_end = arrays.sums(_LOUD[texts.data[found.ends - 1]], edges) if len(found) else np.zeros(0)
    mean = arrays.sums(found.ends - found.starts, edges) / np.maximum(count, 1)
    features = np.stack([
        np.ones(len(first)), share(_LOUD), share(_UPPER), share(_DIGITS), loud_end / np.maximum(count, 1),
        again / (count + 10), repeats.astype(float), 1 / np.maximum(count, 1), np.minimum(mean, 20) / 20], axis=1)
    return Lines(np.searchsorted(of, np.arange(len(texts) + 1)), count, repeats, features)


@dataclass
class Field:
    """Weights of content over boilerplate for each feature, and of each step from label to label."""

    weights: np.ndarray
    steps: np.ndarray


def _by_place(offsets: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Sequences from long to short, and for each place the items that lie there."""
    size = np.diff(offsets)
    order = np.argsort(-size, kind="stable")
    starts, active = offsets[:-1][order], np.cumsum(np.bincount(size, minlength=1)[::-1])[::-1]
    return order, [starts[: active[t + 1]] + t for t in range(int(size.max(initial=0)))]


def viterbi(field: Field, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The likeliest label of each item, 1 for content, all sequences side by side."""
    _, places = _by_place(offsets)
    gain = features @ field.weights
    back = np.zeros((len(features), 2), np.int8)
    best = np.zeros((0, 2))
    labels = np.zeros(len(features), np.int8)
    final = {}
    for t, at in enumerate(places):
        if t:
            final[t - 1] = best[len(at):].argmax(axis=1)
            paths = best[: len(at), :, None] + field.steps
            back[at] = paths.argmax(axis=1)
            best = paths.max(axis=1)
        else:
            best = np.zeros((len(at), 2))
        best[:, 1] += gain[at]
    if places:
        final[len(places) - 1] = best.argmax(axis=1)
    label = np.zeros(0, np.int8)
    for t in range(len(places) - 1, -1, -1):
        at = places[t]
        if t + 1 < len(places):
            label = back[places[t + 1], label]
        label = np.concatenate([label, final[t]]).astype(np.int8)
        labels[at] = label
    return labels


def fit_field(features: np.ndarray, offsets: np.ndarray, labels: np.ndarray, rounds: int = 150, penalty: float = 1e-3) -> Field:
    """Fit by gradient ascent on the likelihood of the labels, with sums over all paths."""
    _, places = _by_place(offsets)
    weights, steps = np.zeros(features.shape[1]), np.zeros((2, 2))
    moments = [np.zeros(features.shape[1] + 4), np.zeros(features.shape[1] + 4)]
    follows = np.concatenate([p for p in places[1:]]) if len(places) > 1 else np.zeros(0, int)
    seen = np.zeros((2, 2))
    np.add.at(seen, (labels[follows - 1], labels[follows]), 1)
    spread = lambda x: np.logaddexp(x[..., 0], x[..., 1])
    for k in range(1, rounds + 1):
        local = np.stack([np.zeros(len(features)), features @ weights], axis=1)
        ahead, behind = np.zeros_like(local), np.zeros_like(local)
        for t, at in enumerate(places):
            ahead[at] = local[at] + (spread(np.swapaxes(ahead[at - 1][:, :, None] + steps, 1, 2)) if t else 0)
        for t in range(len(places) - 1, 0, -1):
            at = places[t]
            behind[at - 1] = spread(steps[None] + (local[at] + behind[at])[:, None, :])
        total = spread(ahead + behind)
        share = np.exp(ahead[:, 1] + behind[:, 1] - total)
        pairs = np.exp(ahead[follows - 1][:, :, None] + steps + (local + behind)[follows][:, None, :] - total[follows][:, None, None]).sum(axis=0)
        slope = np.concatenate([features.T @ (labels - share), (seen - pairs).ravel()]) / len(features)
        slope -= penalty * np.concatenate([weights, steps.ravel()])
        moments = [0.9 * moments[0] + 0.1 * slope, 0.99 * moments[1] + 0.01 * slope**2]
        move = 0.2 * (moments[0] / (1 - 0.9**k)) / (np.sqrt(moments[1] / (1 - 0.99**k)) + 1e-8)
        weights, steps = weights + move[:-4], steps + move[-4:].reshape(2, 2)
    return Field(weights, steps)


def fit_documents(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> Field | None:
    """A field from at most ``most`` labelled documents, whose lines all take the document's label.

    Long documents don't weigh without bound: of all their pieces of ``TRAINING_LINES`` lines at most
    ``TRAINING_PIECES`` are drawn.

    The documents are those with the smallest hashes, so the same ones each time.  None if there
    aren't documents of both labels.
    """
    known = labels.where(F.col("quality").isin(0, 1)).select("doc_id", "quality").distinct()
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(most)

    def make(column: pa.Array) -> list[pa.Array]:
        flat, counts = [], []
        for texts in arrays.slices(column):
            found = arrays.words(texts)
            lines = lines_of(texts, found, arrays.segment_hashes(texts.data, found.starts, found.ends))
            flat.append(lines.features.ravel())
            counts.append(np.diff(lines.offsets) * N_FEATURES)
        edge = np.concatenate([[0], np.cumsum(np.concatenate(counts))]) if counts else np.zeros(1)
        return [pa.ListArray.from_arrays(pa.array(edge, pa.int32()), pa.array(np.concatenate(flat) if flat else np.zeros(0)))]

    featured = arrays.with_columns(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "text",
                               StructType([StructField("features", ArrayType(DoubleType(), False), False)]), make, keep_text=False).where(F.size("features") > 0)
    size = TRAINING_LINES * N_FEATURES
    cut = featured.select("doc_id", "quality", "features", F.explode(F.sequence(F.lit(1), F.size("features"), F.lit(size))).alias("start"))
    drawn = cut.select("doc_id", "quality", "start", F.slice("features", F.col("start"), F.lit(size)).alias("features")).orderBy(
        F.xxhash64("doc_id", "start"), "doc_id", "start", "quality").limit(TRAINING_PIECES)
    pieces = [(r.quality, np.array(r.features).reshape(-1, N_FEATURES)) for r in drawn.collect()]
    if len({q for q, _ in pieces}) < 2:
        return None
    offsets = np.concatenate([[0], np.cumsum([len(f) for _, f in pieces])])
    return fit_field(np.concatenate([f for _, f in pieces]), offsets, np.repeat([int(q) for q, _ in pieces], np.diff(offsets)))


_ADDED = StructType([StructField(c, LongType(), False) for c in (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_content_words")] + [
    StructField("base_failed", BooleanType(), False), StructField("kept", BooleanType(), False)])


def judge(docs: DataFrame, field: Field | None, text: str = "text", keep_text: bool = True) -> DataFrame:
    """``docs`` with counts, whether the basic rules fail, and whether the text is kept.

    Words are runs of characters other than ASCII white space.  A text fails with fewer than 20
    words, or with over 30 % of its words in windows of 8 that it has at least twice; so null and
    empty texts fail.  Without a field every line is content.  Repeated rows are judged alike, and
    input columns with the name of an added one are replaced.
    """

    def make(column: pa.Array) -> list[pa.Array]:
        parts = [_judged(texts, field) for texts in arrays.slices(column)]
        return [pa.array(np.concatenate(c)) for c in zip(*parts, strict=True)] if parts else [pa.array([], t) for t in [pa.int64()] * 6 + [pa.bool_()] * 2]

    return arrays.with_columns(docs, text, _ADDED, make, keep_text)


def _judged(texts: arrays.Texts, field: Field | None) -> list[np.ndarray]:
    found = arrays.words(texts)
    hashes = arrays.segment_hashes(texts.data, found.starts, found.ends)
    document = np.repeat(np.arange(len(texts)), np.diff(found.offsets))
    lines = lines_of(texts, found, hashes)
    labels = viterbi(field, lines.features, lines.offsets) if field else np.ones(len(lines.words), np.int8)

    first = arrays.windows(found, WINDOW_WORDS)
    keys = _within(arrays.run_hashes(hashes, first, first + WINDOW_WORDS), document[first])
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = np.zeros(len(keys), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    repeated = arrays.covered(first[twice], first[twice] + WINDOW_WORDS, len(found))

    n_words, n_repeat = np.diff(found.offsets), arrays.sums(repeated, found.offsets)
    characters = arrays.NOT_SPACE[texts.data] & ((texts.data & 0xC0) != 0x80)
    content = arrays.sums(lines.words * labels, lines.offsets)
    failed = (n_words < FEWEST_WORDS) | (100 * n_repeat > MOST_REPEATED * n_words)
    return [n_words, arrays.sums(characters, texts.offsets), arrays.sums(_SYMBOLS[texts.data], texts.offsets),
            arrays.sums(lines.repeats, lines.offsets), n_repeat, content, failed, ~failed & (content >= CONTENT_SHARE * n_words)]


def content_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, the counts, the basic rules and the verdict of the line labels."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return judge(docs, fit_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")), keep_text=False)
