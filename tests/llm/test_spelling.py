"""Spelling variants against comparing all pairs of words, on made-up vocabularies."""

import random
from collections import defaultdict

import pytest

from starloom.llm import spelling


def apart(a, b):
    """Whether one inserted, deleted or replaced letter makes ``a`` into ``b``."""
    a, b = sorted((a, b), key=len)
    if len(b) - len(a) > 1 or a == b:
        return False
    return any(a[:k] + b[k] + a[k + (len(a) == len(b)):] == b for k in range(len(b)))


@pytest.fixture(scope="module")
def counts():
    rng = random.Random(9)
    made = {"".join(rng.choices("aabé", k=rng.randint(1, 7))) for _ in range(260)}
    return {w: rng.choice([1, 2, 3, 30, 30, 400, 5000]) for w in sorted(made)} | {"x" * 3000 + "y": 2, "x" * 3001 + "y": 50, "x" * 3000: 2}


def test_pairs_equal_comparing_all_words(counts):
    words = sorted(w for w in counts if len(w) < 20)
    found = [tuple(sorted(p)) for p in spelling.one_edit_apart(words).T.tolist()]
    assert sorted(found) == [(i, j) for i in range(len(words)) for j in range(i + 1, len(words)) if apart(words[i], words[j])]


@pytest.mark.parametrize("letters", [1 << 18, 60, 1])
def test_forms_equal_comparing_all_words(spark, counts, letters):
    near, expected = defaultdict(list), {}
    for a in counts:
        near[a] = [b for b in counts if abs(len(a) - len(b)) < 2 and apart(a, b)]
    form = {w: min(near[w], key=lambda o: (-counts[o], o), default=None) for w in counts}
    form = {w: f if f and counts[f] >= 10 * counts[w] else None for w, f in form.items()}
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        expected[w] = (form[w], root, n, len(near[w]), counts.get(form[w]))
    rows = [(w, n - 1, "x") for w, n in counts.items()] + [(w, 1, "y") for w in counts] + [(None, 5, "z")]
    vocabulary = spark.createDataFrame(rows, "word string, n long, top string").repartition(3)
    found = spelling.spelling_variants(vocabulary.select("word", "n", "top"), acceptor_letters=letters).collect()
    assert {r.word: tuple(r)[1:] for r in found} == expected and len(found) == len(expected)


def test_words_are_runs_of_latin_letters(spark):
    docs = spark.createDataFrame([(1, "Straßen-BAHNHÖFE çaaaaaa9Abcdefg, short"), (2, "abcdefg"), (3, None), (4, "")], "doc_id long, text string")
    runs = spelling.letter_runs(docs)
    assert sorted(map(tuple, runs.collect())) == [(1, "abcdefg"), (1, "bahnhÖfe"), (1, "straßen"), (1, "çaaaaaa"), (2, "abcdefg")]
    assert [tuple(r) for r in spelling.count_words(runs).collect()] == [("abcdefg", 2)]


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string, n long")).collect() == []
