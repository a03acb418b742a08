"""Document quality by a regularised quadratic discriminant.

Every text becomes a few statistics of its characters, words and lines, transformed to spread
evenly.  Each label has a normal distribution of them, with a covariance shrunk towards the one
all labels share and towards its diagonal.  The difference of the two log densities, from
Mahalanobis distances by a Cholesky factor kept for each label, gives the probability of good
quality.  The fit needs only sums over the labelled documents, which Spark adds up.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from ..session import run_dir
from . import arrays

#: A document is good from this probability on.
GOOD_FROM = 0.3
#: Shares of the common covariance, and of its diagonal, in each label's own.
COMMON_SHARE, DIAGONAL_SHARE = 0.1, 0.05
#: A short text's shares are drawn towards the usual ones, as if it had so many more words.
PRIOR_WORDS = 20
#: One labelled document in so many is held out of the fit.
FOLDS = 5

_SYMBOLS = arrays.byte_class(b"#*$%&|<>{}[]\\^~=+_@/")
_MARKS = arrays.byte_class(b".,;:?!'\"()-")
_UPPER = arrays.byte_class(bytes(range(65, 91)))
_DIGITS = arrays.byte_class(b"0123456789")
_BREAK = arrays.byte_class(b"\n")
_LOUD = arrays.byte_class(b"!")
_CLASSES = (_SYMBOLS, _MARKS, _UPPER, _DIGITS, _BREAK, _LOUD)
N_STATISTICS = 14


def repeated(hashes: np.ndarray, document: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each document, how many items equal an earlier one of the same document."""
    _, first = np.unique(arrays.mix(hashes + arrays.mix(document.astype(np.uint64))), return_index=True)
    distinct = np.zeros(len(hashes), np.int64)
    distinct[first] = 1
    return np.diff(offsets) - arrays.sums(distinct, offsets)


def statistics(texts: arrays.Texts) -> np.ndarray:
    """One row of transformed statistics for each document."""
    n = len(texts)
    found = arrays.words(texts)
    hashes = arrays.segment_hashes(texts.data, found.starts, found.ends)
    document = np.repeat(np.arange(n), np.diff(found.offsets))
    size, count = np.diff(texts.offsets), np.diff(found.offsets)
    length = found.ends - found.starts
    letters = arrays.sums(length, found.offsets)
    per_byte = [arrays.sums(c[texts.data], texts.offsets) / (size + 8 * PRIOR_WORDS) for c in _CLASSES]
    ends_in_mark = (_SYMBOLS | _LOUD)[texts.data[np.maximum(found.ends - 1, 0)]] if len(found) else np.zeros(0, bool)
    short = length <= 2
    first = arrays.windows(found, 3)
    triples = arrays.run_hashes(hashes, first, first + 3)
    triple_offsets = np.searchsorted(document[first], np.arange(n + 1))
    share = lambda x, of, usual=0.0: (x + PRIOR_WORDS * usual) / (of + PRIOR_WORDS)
    mean = share(letters, count, 5.0)
    spread = np.sqrt(np.maximum(share(arrays.sums(length * length, found.offsets), count, 35.0) - mean**2, 0))
    columns = [
        np.log1p(count), np.log1p(mean), np.log1p(spread), *[np.sqrt(x) for x in per_byte],
        np.sqrt(share(arrays.sums(ends_in_mark, found.offsets), count)), np.sqrt(share(arrays.sums(short, found.offsets), count)),
        np.sqrt(share(repeated(hashes, document, found.offsets), count)),
        np.sqrt(share(repeated(triples, document[first], triple_offsets), np.diff(triple_offsets))),
        np.sqrt(share(arrays.sums(texts.data >= 0x80, texts.offsets), size))]
    return np.stack(columns, axis=1).astype(np.float64)


def with_statistics(docs: DataFrame, text: str = "text", into: str = "statistics") -> DataFrame:
    """``docs`` with the statistics of each whole text in place of it; a null or empty one has those of a text without anything unusual."""

    def make(column: pa.Array) -> list[pa.Array]:
        rows = [statistics(texts) for texts in arrays.slices(column)]
        flat = np.concatenate(rows).ravel() if rows else np.zeros(0)
        return [pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, N_STATISTICS), pa.int32()), pa.array(flat))]

    return arrays.with_columns(docs, text, StructType([StructField(into, ArrayType(DoubleType(), False), False)]), make, keep_text=False)


@dataclass
class Discriminant:
    """Log prior, mean and Cholesky factor of the covariance, for the labels 0 and 1."""

    priors: np.ndarray
    means: list[np.ndarray]
    factors: list[np.ndarray]

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        """Log odds of label 1 for each row; a label that was never seen has none."""
        if len(self.means) < 2:
            return np.full(len(x), np.inf if self.priors[1] >= self.priors[0] else -np.inf)
        density = []
        for prior, mean, factor in zip(self.priors, self.means, self.factors, strict=True):
            z = np.linalg.solve(factor, (x - mean).T)
            density.append(np.log(prior) - np.log(np.diag(factor)).sum() - 0.5 * (z * z).sum(axis=0))
        return density[1] - density[0]

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.log_odds(x), -700, 700)))


_SUMS = "label int, place int, value double"


def fit(labelled: DataFrame, statistics: str = "statistics", label: str = "label") -> Discriminant:
    """Fit to all rows of ``labelled``; a label other than 0 or 1, or null, is passed over."""
    d = N_STATISTICS

    def add(batches):
        total = np.zeros((2, 1 + d + d * d))
        for batch in batches:
            x = batch.column(1).flatten().to_numpy().reshape(-1, d)
            y = batch.column(0).to_numpy()
            for k in (0, 1):
                own = x[y == k]
                total[k] += np.concatenate([[len(own)], own.sum(axis=0), (own.T @ own).ravel()])
        label, place = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays([pa.array(label.ravel(), pa.int32()), pa.array(place.ravel(), pa.int32()), pa.array(total.ravel())], ["label", "place", "value"])

    rows = labelled.where(F.col(label).isin(0, 1)).select(F.col(label).cast("int"), statistics)
    total = np.zeros((2, 1 + d + d * d))
    for k, place, value in rows.mapInArrow(add, _SUMS).groupBy("label", "place").agg(F.sum("value")).collect():
        total[k, place] = value
    count = total[:, 0]
    if count.min() < 2:
        return Discriminant(count, [], [])
    means = [t[1 : d + 1] / t[0] for t in total]
    own = [t[d + 1 :].reshape(d, d) / t[0] - np.outer(m, m) for t, m in zip(total, means, strict=True)]
    common = (own[0] * count[0] + own[1] * count[1]) / count.sum()
    factors = []
    for cov, n in zip(own, count, strict=True):
        share = min(1.0, COMMON_SHARE + d / n)  # few rows lean on the common covariance
        mixed = (1 - share) * cov + share * common
        mixed = (1 - DIAGONAL_SHARE) * mixed + DIAGONAL_SHARE * np.diag(np.diag(mixed)) + 1e-4 * np.eye(d)
        factors.append(np.linalg.cholesky(mixed))
    return Discriminant(count / count.sum(), means, factors)


def score(rows: DataFrame, model: Discriminant, statistics: str = "statistics", into: str = "score") -> DataFrame:
    """``rows`` with the probability of label 1 in place of the statistics."""
    kept = [f for f in rows.schema.fields if f.name.lower() not in (statistics, into)]

    def make(batches):
        for batch in batches:
            x = batch.column(batch.schema.names.index(statistics)).flatten().to_numpy().reshape(-1, N_STATISTICS)
            columns = [batch.column(batch.schema.names.index(f.name)) for f in kept]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(model.probability(x))], [*[f.name for f in kept], into])

    return rows.mapInArrow(make, StructType([*kept, StructField(into, DoubleType(), False)]))


def held_out(key: str = "doc_id") -> F.Column:
    """Whether a document belongs to the fold that the fit never sees."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % FOLDS == 0, F.lit(True))


def fit_documents(docs: DataFrame, labels: DataFrame) -> Discriminant:
    """Fit on the labelled documents outside the held-out fold; ``docs`` has doc_id and statistics."""
    known = labels.where("quality is not null").select("doc_id", F.col("quality").alias("label")).distinct()
    return fit(docs.where(~held_out()).join(known, "doc_id"))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted for every row of ``docs``, each text read once.

    Null and empty texts are scored by their statistics, too.  With fewer than two labelled
    documents of a kind every document gets the label that is left, or 1 without any.
    """
    folder = run_dir(docs.sparkSession, "quality")
    with_statistics(docs.select("doc_id", "text")).write.parquet(folder)
    stored = docs.sparkSession.read.parquet(folder)
    scored = score(stored, fit_documents(stored, labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that aren't rejected, unchanged."""
    # Statistics are small, so the labels are joined to them and no text is shuffled.
    model = fit_documents(with_statistics(docs.select("doc_id", "text").where(~held_out())), labels)
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"))

    def make(column: pa.Array) -> list[pa.Array]:
        scores = [model.probability(statistics(texts)) for texts in arrays.slices(column)]
        return [pa.array(np.concatenate(scores) if scores else np.zeros(0))]

    scored = arrays.with_columns(rows, "row.text", StructType([StructField("score", DoubleType(), False)]), make)
    return scored.where(F.col("score") >= GOOD_FROM).select("row.*")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document, learned from ``labels``."""
    return score_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
