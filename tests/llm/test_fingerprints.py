"""Document fingerprints against votes counted one by one, and the block tables against comparing all."""

import random
import re

import pytest
import xxhash

from starloom.llm import fingerprints


def expected_print(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    hashes = []
    for k, word in enumerate(words):
        first = xxhash.xxh64_intdigest(word.encode(), 42)
        if k + 1 < len(words):
            first = xxhash.xxh64_intdigest(words[k + 1].encode(), first)
        hashes.append(first << 64 | xxhash.xxh64_intdigest(first.to_bytes(8, "little"), 42))
    return f"{sum((2 * sum(h >> k & 1 for h in hashes) > len(hashes)) << k for k in range(128)):032x}"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(6)
    long = [rng.choice("abcdefgh") * rng.randint(1, 4) for _ in range(70_000)]
    return [" ".join(rng.choices(long, k=rng.randint(1, 300))) for _ in range(30)] + [" ".join(long), "one", "one  two\n", "", None, " \t", "é 日本"]


def test_fingerprints_equal_counting_votes(spark, texts):
    rows = [(k, "h", "x", t) for k, t in enumerate(texts)] + [(None, "h", None, texts[0]), (0, "h", "x", texts[0])]
    docs = spark.createDataFrame(rows, "doc_id long, high string, words string, text string").repartition(3)
    found = fingerprints.fingerprints(docs)
    assert found.columns == ["doc_id", "words", "high", "low"]
    shown = found.select("doc_id", fingerprints.as_text().alias("fingerprint")).collect()
    assert sorted(((r.doc_id is None, r.doc_id or 0), r.fingerprint) for r in shown) == sorted(
        ((k is None, k or 0), expected_print(t)) for k, _, _, t in rows)


def test_block_tables_find_all_within_the_radius(spark):
    rng = random.Random(8)
    flip = lambda v, n: v ^ sum(1 << k for k in rng.sample(range(128), n))
    base = [rng.getrandbits(128) for _ in range(4)] + [0]
    values = [flip(v, n) for v in base for n in range(11) for _ in range(6)] + base * 3
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    prints = spark.createDataFrame([(signed(v >> 64), signed(v & (1 << 64) - 1)) for v in values], "high long, low long")
    asked = spark.createDataFrame([(signed(v >> 64), signed(v & (1 << 64) - 1)) for v in base + base], "high long, low long")
    found = fingerprints.count_within_radius(asked, prints).select(fingerprints.as_text().alias("own"), "n_within").collect()
    assert {r.own: r.n_within for r in found} == {f"{b:032x}": sum((b ^ v).bit_count() <= 6 for v in values) for b in base}


def test_no_documents(spark):
    assert fingerprints.fingerprints(spark.createDataFrame([], "doc_id long, text string")).collect() == []
