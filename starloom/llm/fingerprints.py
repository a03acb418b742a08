"""Fingerprints of documents that stay close when a text is edited, with DataFrame functions only.

SimHash: every pair of neighbouring words votes on each bit of the fingerprint with the bits of its
hash, once for each time it occurs, and the majority decides.  Documents whose fingerprints differ in
few bits are found over block tables: the bits are cut into blocks, and two fingerprints within
the radius agree in at least two whole blocks, so each pair of blocks is a key to look them up by.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import run_dir

BITS = 128
BLOCKS = 8
#: Most bits in which fingerprints differ that are found for each other.
RADIUS = BLOCKS - 2
WORD = r"[^\x20\x09-\x0D]+"
#: Two counters in one number: the lower one has room for 2**32 votes, the upper one for 2**31.
_TWO = (1 << 32) + 1


def _votes(half: Column) -> list[Column]:
    """Counters of the set bits of a 64-bit hash, bits k and k + 32 in counter k."""
    return [F.sum(F.shiftrightunsigned(half, k).bitwiseAND(F.lit(_TWO))) for k in range(32)]


def _majority(counters: list[str]) -> Column:
    """The 64-bit number of the bits that more than half of the votes set."""
    low, high = F.lit((1 << 32) - 1), lambda c: F.shiftrightunsigned(c, 32)
    bits = [F.when(2 * F.col(c).bitwiseAND(low) > F.col("__terms"), F.lit(1 << k)).otherwise(F.lit(0).cast("long")) for k, c in enumerate(counters)]
    # The uppermost bit is the number's sign.
    bits += [F.when(2 * high(F.col(c)) > F.col("__terms"), F.lit(1 << k if k < 63 else -(1 << 63))).otherwise(F.lit(0).cast("long"))
             for k, c in enumerate(counters, 32)]
    return reduce(Column.bitwiseOR, bits)


def fingerprints(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the two halves of each text's fingerprint, ``high`` and ``low``, in place of the text.

    The whole text counts.  Equal texts have equal fingerprints.  A text without words, such as a null
    or empty one, has no set bits.  Repeated rows and null keys stay.  Columns of ``docs`` that are
    named ``high`` or ``low`` are replaced.
    """
    kept = [c for c in docs.columns if c.lower() not in (text.lower(), "high", "low")]
    words = F.regexp_extract_all(F.coalesce(docs[f"`{text}`"], F.lit("")), F.lit(WORD), F.lit(0))
    rows = docs.select(F.struct(F.monotonically_increasing_id().alias("id"), *[docs[f"`{c}`"] for c in kept]).alias("__row"), words.alias("__words"))
    pairs = F.arrays_zip(F.col("__words").alias("word"), F.slice("__words", F.lit(2), F.greatest(F.size("__words"), F.lit(1))).alias("next"))
    terms = rows.select("__row", F.explode_outer(pairs).alias("__term"))
    first = F.when(F.col("__term").isNotNull(), F.xxhash64("__term.word", "__term.next"))
    hashed = terms.select("__row", first.alias("__first")).withColumn("__second", F.when(F.col("__first").isNotNull(), F.xxhash64("__first")))
    votes = [*_votes(F.col("__first")), *_votes(F.col("__second"))]
    names = [f"__v{k}" for k in range(len(votes))]
    counted = hashed.groupBy("__row").agg(F.count("__first").alias("__terms"), *[F.coalesce(v, F.lit(0)).alias(n) for v, n in zip(votes, names, strict=True)])
    return counted.select(*[F.col("__row")[c].alias(c) for c in kept], _majority(names[:32]).alias("high"), _majority(names[32:]).alias("low"))


def as_text(high: Column | str = "high", low: Column | str = "low") -> Column:
    """A fingerprint in hexadecimal digits."""
    return F.lower(F.concat(F.lpad(F.hex(high), 16, "0"), F.lpad(F.hex(low), 16, "0")))


def differing_bits(high: Column, low: Column, other_high: Column, other_low: Column) -> Column:
    return F.bit_count(high.bitwiseXOR(other_high)) + F.bit_count(low.bitwiseXOR(other_low))


def likeness(high: Column, low: Column, other_high: Column, other_low: Column) -> Column:
    """The share of equal bits: 1 for equal fingerprints, about 0.5 for unrelated texts."""
    return 1 - differing_bits(high, low, other_high, other_low) / F.lit(float(BITS))


def _block(high: Column, low: Column, k: int) -> Column:
    width = BITS // BLOCKS
    half, at = (high, k) if k < BLOCKS // 2 else (low, k - BLOCKS // 2)
    return F.shiftrightunsigned(half, width * at).bitwiseAND(F.lit((1 << width) - 1))


def _keys(prints: DataFrame) -> DataFrame:
    """``prints`` once for each block table, with the ``table`` and its ``key``."""
    keys = [F.struct(F.lit(t).alias("table"), F.shiftleft(_block(F.col("high"), F.col("low"), i), 32).bitwiseOR(
        _block(F.col("high"), F.col("low"), j)).alias("key")) for t, (i, j) in enumerate(combinations(range(BLOCKS), 2))]
    return prints.select("*", F.explode(F.array(*keys)).alias("__at")).select("*", "__at.*").drop("__at")


def count_within_radius(queries: DataFrame, prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """For every distinct fingerprint of ``queries``, ``n_within``: the rows of ``prints`` within ``radius`` bits.

    Equal fingerprints are compared once, and a pair that several tables hold counts in the first.
    """
    if radius > RADIUS:
        raise ValueError(f"{BLOCKS} blocks find fingerprints within {RADIUS} bits")
    folder = run_dir(prints.sparkSession, "fingerprint-queries")
    # Stored, the keys have a known size, by which Spark chooses how to join them.
    _keys(queries.select("high", "low").distinct()).write.parquet(folder)
    asked = prints.sparkSession.read.parquet(folder).withColumnsRenamed({"high": "own_high", "low": "own_low"})
    copies = prints.groupBy("high", "low").agg(F.count("*").alias("copies"))
    own, other = (F.col("own_high"), F.col("own_low")), (F.col("high"), F.col("low"))
    first = F.coalesce(*[F.when((_block(*own, i) == _block(*other, i)) & (_block(*own, j) == _block(*other, j)), F.lit(t))
                         for t, (i, j) in enumerate(combinations(range(BLOCKS), 2))])
    met = _keys(copies).join(asked, ["table", "key"]).where((differing_bits(*own, *other) <= radius) & (first == F.col("table")))
    return met.groupBy(F.col("own_high").alias("high"), F.col("own_low").alias("low")).agg(F.sum("copies").alias("n_within"))
