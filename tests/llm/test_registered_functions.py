"""The corpus functions over a folder of tables, with their digests, against following each definition."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken

from starloom.llm import bpe, decontamination, line_dedup, line_labels, near_duplicates, packing, quality, secret_scan, substring_dedup, token_counts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ITEM_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def sha(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


@pytest.fixture(scope="module")
def rows(spark, sf0001):
    return spark.read.parquet(f"{sf0001}/documents.parquet").collect()


@pytest.fixture(scope="module")
def library():
    def load(name):
        tokens = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], name))
        return tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks={t: k for k, t in enumerate(tokens)}, special_tokens={})
    return load


def test_encoded_documents(spark, sf0001, rows, library):
    encoding = library(bpe.RANK_FILE)
    expected = {}
    for r in rows:
        ids = encoding.encode_ordinary(r.text or "")
        expected[r.doc_id] = (len(ids), sha(" ".join(map(str, ids))), sha(r.text or ""))
    assert {r[0]: tuple(r)[1:] for r in bpe.encoded_documents(spark, sf0001).collect()} == expected


def test_packed_documents(spark, sf0001, rows, library):
    encoding, found = library(bpe.RANK_FILE), Counter()
    for r in packing.packed_documents(spark, sf0001).collect():
        lengths = np.diff(r.cumulative_lengths)
        found.update({doc: int(n) for doc, n in zip(r.documents, lengths)} if len(set(r.documents)) == len(r.documents) else Counter(
            doc for doc, n in zip(r.documents, lengths) for _ in range(n)))
    assert found == Counter({r.doc_id: n for r in rows if (n := len(encoding.encode_ordinary(r.text or "")))})


def test_token_totals(spark, sf0001, rows, library):
    first, second = library(bpe.RANK_FILE), library(token_counts.MULTILINGUAL_RANK_FILE)
    toxic = {r.doc_id for r in spark.read.parquet(f"{sf0001}/labels.parquet").collect() if r.toxic == 1}
    expected = defaultdict(lambda: [0, 0])
    for r in rows:
        if r.doc_id not in toxic:
            other = r.lang not in (None, "en")
            group = expected[r.source, r.lang, (token_counts.MULTILINGUAL_RANK_FILE if other else bpe.RANK_FILE).removesuffix(".tiktoken")]
            group[0] += 1
            group[1] += len((second if other else first).encode_ordinary(r.text or ""))
    assert {tuple(r)[:3]: list(r)[3:] for r in token_counts.corpus_token_totals(spark, sf0001).collect()} == dict(expected)


def test_no_token_totals_before_the_first_batch(spark, tmp_path):
    assert token_counts.TokenTotals(spark, str(tmp_path / "none")).totals().collect() == []


def test_contaminated_documents(spark, sf0001, rows):
    words = lambda text: ITEM_WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    owners, sizes = defaultdict(set), set()
    for r in spark.read.parquet(f"{sf0001}/benchmark.parquet").collect():
        w = words(r.text)
        size = min(13, len(w))
        sizes.add(size)
        for k in range(len(w) - size + 1 if w else 0):
            owners[tuple(w[k : k + size])].add(str(r.item_id))
    expected = {}
    for r in rows:
        w, hit, items = words(r.text), set(), set()
        for size in sizes - {0}:
            for k in range(len(w) - size + 1):
                if of := owners.get(tuple(w[k : k + size])):
                    hit.update(range(k, k + size))
                    items |= of
        expected[r.doc_id] = (len(w), len(hit), len(items), sha(",".join(sorted(items))), bool(hit) and 20 * len(hit) >= len(w))
    assert {r[0]: tuple(r)[1:] for r in decontamination.contaminated_documents(spark, sf0001).collect()} == expected
    assert any(v[4] for v in expected.values())


def test_documents_without_repeats(spark, sf0001, rows):
    texts = {r.doc_id: WORD.findall(r.text or "") for r in rows}
    count = Counter(tuple(w[k : k + 35]) for w in texts.values() for k in range(len(w) - 34))
    expected = {}
    for doc, w in texts.items():
        gone = {j for k in range(len(w) - 34) if count[tuple(w[k : k + 35])] > 1 for j in range(k, k + 35)}
        expected[doc] = (len(w), len(gone), sha(" ".join(x for j, x in enumerate(w) if j not in gone)))
    assert {r[0]: tuple(r)[1:4] for r in substring_dedup.documents_without_repeats(spark, sf0001).collect()} == expected


def test_documents_with_secrets(spark, sf0001, rows):
    rules = [("assign", re.compile(r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A), 6),
             ("access", re.compile("(AKIA[A-Z0-9]+)"), 20), ("hex", re.compile("([0-9a-f]+)"), 24)]
    found = {r.doc_id: r for r in secret_scan.documents_with_secrets(spark, sf0001).collect()}
    for r in rows:
        spans = sorted((m.start(), k, name, m.end()) for k, (name, rule, least) in enumerate(rules) for m in rule.finditer(r.text or "") if len(m[1]) >= least)
        own = found[r.doc_id]
        assert (own.n_assign, own.n_access, own.n_hex) == tuple(sum(s[1] == k for s in spans) for k in range(3))
        assert own.base_sha256 == sha(",".join(f"{name}:{lo}:{hi}" for lo, _, name, hi in spans))


def test_document_quality_and_content(spark, sf0001, rows):
    known = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf0001}/labels.parquet").collect()}
    scored = quality.document_quality(spark, sf0001).collect()
    assert {r.doc_id for r in scored} == {r.doc_id for r in rows} and all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in scored)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in scored)
    unseen = [r for r in scored if r.held_out and known.get(r.doc_id) in (0, 1)]
    assert sum(r.predicted == known[r.doc_id] for r in unseen) >= 0.9 * len(unseen) > 0
    judged = line_labels.content_documents(spark, sf0001).collect()
    assert {r.doc_id: r.n_words for r in judged} == {r.doc_id: len(WORD.findall(r.text or "")) for r in rows}
    assert not any(r.kept and r.base_failed for r in judged)


def test_lines_and_near_duplicates(spark, sf0001, rows):
    assert {r.doc_id for r in line_dedup.documents_without_repeated_lines(spark, sf0001).collect()} == {r.doc_id for r in rows}
    sets = {r.doc_id: {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} for r in rows if (w := WORD.findall(r.text or ""))}
    links = Counter()
    for a in sets:
        links[a] = sum(a != b and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]) for b in sets)
    assert {r.doc_id: r.n_links for r in near_duplicates.near_duplicate_documents(spark, sf0001).collect()} == {r.doc_id: links[r.doc_id] for r in rows}


def test_decoding_finds_the_best_labels():
    rng = np.random.default_rng(1)
    sizes = np.array([1, 4, 0, 7, 2])
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    features = rng.normal(size=(offsets[-1], 3))
    field = line_labels.Field(rng.normal(size=3), rng.normal(size=(2, 2)))
    found = line_labels.viterbi(field, features, offsets)
    score = lambda x, path: sum((x @ field.weights)[k] * y for k, y in enumerate(path)) + sum(field.steps[a, b] for a, b in zip(path, path[1:]))
    for lo, hi in zip(offsets, offsets[1:]):
        paths = [[n >> k & 1 for k in range(hi - lo)] for n in range(2 ** (hi - lo))]
        assert found[lo:hi].tolist() == max(paths, key=lambda p: score(features[lo:hi], p))
