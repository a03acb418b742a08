"""Grouping the spelling variants of a vocabulary.

Words that begin alike share a minimised acceptor.  Composing it with a transducer of one edit and
with itself accepts just the pairs of words that are one inserted, deleted or replaced letter apart;
they are enumerated for each initial state, that is, for each beginning that few enough words have.
Pairs that differ within such a beginning are equal once the letter is left out, and meet by that.
"""

from __future__ import annotations

import math
import string
import sys
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import run_dir
from . import arrays
from .prefixes import beginning, burst

LEAST_LETTERS = 7
LEAST_COUNT = 2
#: How many times as frequent as a word its form must be.
RATIO = 10
#: Most letters of the words of an acceptor.
ACCEPTOR_LETTERS = 1 << 18

_NEAR = "word string, n long, n_near long, better struct<rank:long,word:string>"
_NONE = np.zeros((2, 0), np.int64)


def letter_runs(docs: DataFrame, text: str = "text", least_letters: int = LEAST_LETTERS) -> DataFrame:
    """``docs`` with one row and ``word`` for every longest run of Latin letters, in place of the text.

    Runs of fewer than ``least_letters`` are left out.  Only A to Z are lower-cased.
    """
    run = F.explode(F.regexp_extract_all(docs[f"`{text}`"], F.lit(rf"[A-Za-zÀ-ÿ]{{{least_letters},}}"), F.lit(0)))
    kept = [docs[f"`{c}`"] for c in docs.columns if c not in (text, "word")]
    plain = F.translate("word", string.ascii_uppercase, string.ascii_lowercase)
    other_capitals = F.regexp_like("word", F.lit(r"[À-Þ]"))
    return docs.select(*kept, run.alias("word")).withColumn("word", F.when(other_capitals, plain).otherwise(F.lower("word")))


def count_words(runs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """The vocabulary of ``runs``: each ``word`` and how often it occurs, ``n``."""
    return runs.where(F.length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


class Acceptor:
    """The minimal automaton of sorted distinct words.

    ``edges[state]`` maps a letter to the next state and to how many of the state's words come before
    those that go on with it, so that a path adds up to the number of its word.
    """

    def __init__(self, words: list[str]):
        self.edges: list[dict[str, tuple[int, int]]] = []
        self.final: list[bool] = []
        self.count: list[int] = []
        same: dict[tuple, int] = {}
        path: list[tuple[dict, list]] = [({}, [False])]

        def close(depth: int, word: str) -> int:
            state = -1
            while len(path) > depth:
                own, (final,) = path.pop()
                key = (final, *own.items())
                state = same.get(key, -1)
                if state < 0:
                    state, before = len(self.edges), int(final)
                    placed = {}
                    for letter, to in own.items():
                        placed[letter] = (to, before)
                        before += self.count[to]
                    same[key] = state
                    self.edges.append(placed)
                    self.final.append(final)
                    self.count.append(before)
                if path:
                    path[-1][0][word[len(path) - 1]] = state
            return state

        last = ""
        for word in words:
            shared = next((k for k, (a, b) in enumerate(zip(last, word, strict=False)) if a != b), min(len(last), len(word)))
            close(shared + 1, last)
            path += [({}, [False]) for _ in range(len(word) - shared)]
            path[-1][1][0] = True
            last = word
        self.start = close(0, last)


def one_edit_apart(words: list[str]) -> np.ndarray:
    """Numbers of all pairs of the sorted distinct ``words`` that are one edit apart, each pair once, in two rows."""
    accepted = Acceptor(words)
    edges, final, count = accepted.edges, accepted.final, accepted.count
    both: dict[tuple[int, int], list[tuple[int, int]]] = {}
    sys.setrecursionlimit(max(sys.getrecursionlimit(), 4 * max(map(len, words), default=0) + 1000))

    def common(a: int, b: int) -> list[tuple[int, int]]:
        """What both states accept, numbered from each of them."""
        found = both.get((a, b))
        if found is None:
            if a == b:
                found = [(k, k) for k in range(count[a])]
            else:
                found = [(0, 0)] if final[a] and final[b] else []
                found += further(a, b, "")
            both[a, b] = found
        return found

    def further(a: int, b: int, but: str) -> list[tuple[int, int]]:
        """What both accept after a letter, which is not ``but``."""
        own, other = edges[a], edges[b]
        return [(x + i, y + j) for letter in own if letter in other and letter != but
                for (to, x), (at, y) in ((own[letter], other[letter]),) for i, j in common(to, at)]

    # States are numbered from the ends of the words on, so those further down come first.
    below: list[np.ndarray] = []
    for state, own in enumerate(edges):
        edited = []
        for (_, (a, x)), (_, (b, y)) in combinations(own.items(), 2):
            edited += [(x + i, y + j) for i, j in common(a, b)]
        for letter, (to, x) in own.items():
            # Without the letter the word goes on from here, and not with the same letter: that
            # would be an edit further down.
            edited += [(x + i, j) for i, j in further(to, state, letter)]
            if final[to] and final[state]:
                edited.append((x, 0))
        parts = [below[to] + x for to, x in own.values() if below[to].shape[1]]
        if edited:
            parts.append(np.array(edited, np.int64).T)
        below.append(np.concatenate(parts, axis=1) if parts else _NONE)
    return below[accepted.start]


def _near_words(group: pa.Table) -> pa.Table:
    """For the words of an acceptor: how many of them are near, and which of those is the most frequent."""
    group = group.sort_by("word")
    words, n = group.column("word").to_pylist(), group.column("n").to_numpy()
    a, b = one_edit_apart(words)
    # The most frequent word comes first, of equals the first in order.
    place = np.argsort(np.lexsort((np.arange(len(n)), -n)))
    best = np.full(len(n), len(n))
    np.minimum.at(best, np.concatenate([a, b]), place[np.concatenate([b, a])])
    near = np.bincount(np.concatenate([a, b]), minlength=len(n))
    has = np.flatnonzero(near)
    other = np.argsort(place)[best[has]]
    names = group.column("word").combine_chunks()
    better = pa.StructArray.from_arrays([pa.array(-n[other]), names.take(pa.array(other))], ["rank", "word"])
    return pa.table({"word": names.take(pa.array(has)), "n": pa.nulls(len(has), pa.int64()), "n_near": pa.array(near[has]), "better": better})


def _near_without_a_letter(words: DataFrame) -> DataFrame:
    """The same for words whose difference lies above the acceptors.

    They are equal without the letter at one place.  A group has at most one word for each letter
    there, and the word that lacks it.
    """
    places = F.explode(F.sequence(F.lit(1), F.least("top", F.length("word") + 1)))
    left = words.where("top > 0").select("word", "n", places.alias("place"))
    letter = lambda k: F.substring("word", k, F.lit(1))
    rest = F.concat(F.substring("word", F.lit(1), F.col("place") - 1), F.substring("word", F.col("place") + 1, F.length("word")))
    without = left.where(F.col("place") <= F.length("word")).select(
        "place", rest.alias("rest"), F.struct("word", "n", letter(F.col("place")).alias("letter"), F.lit(False).alias("whole")).alias("member"))
    whole = left.select("place", F.col("word").alias("rest"), F.struct(
        "word", "n", letter(F.col("place")).alias("letter"), F.lit(True).alias("whole")).alias("member"))
    groups = without.unionByName(whole).groupBy("place", "rest").agg(F.collect_list("member").alias("members")).where(F.size("members") > 1)
    # A letter that is doubled can be left out at two places; the later one counts.
    near = F.filter("members", lambda o: (o["word"] != F.col("m.word")) & ((o["whole"] == F.col("m.whole")) | (o["letter"] != F.col("m.letter"))))
    pairs = groups.select("members", F.explode("members").alias("m")).select("m.word", near.alias("near")).where(F.size("near") > 0)
    return pairs.select("word", F.lit(None).cast("long").alias("n"), F.size("near").cast("long").alias("n_near"),
                        F.array_min(F.transform("near", lambda o: F.struct((-o["n"]).alias("rank"), o["word"].alias("word")))).alias("better"))


def spelling_variants(words: DataFrame, ratio: int = RATIO, acceptor_letters: int = ACCEPTOR_LETTERS) -> DataFrame:
    """For every ``word`` of a vocabulary with counts ``n``: the form that it is a variant of.

    ``n_near`` counts the words that are one inserted, deleted or replaced letter away.  ``form`` is the
    most frequent of them (of equals, the first in the order of code points), if it occurs at least
    ``ratio`` times as often; ``form_n`` is its count.  ``root`` is where following the forms ends, the
    word itself if it has none.  Null words are left out, and the counts of repeated words are added
    up.  Other columns are ignored.
    """
    if ratio < 2:
        raise ValueError("a form must be at least twice as frequent")
    spark, folder = words.sparkSession, run_dir(words.sparkSession, "spelling")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    vocabulary = words.where("word IS NOT NULL").groupBy("word").agg(F.sum("n").alias("n"))
    rows, _ = burst(vocabulary, "word", 1, F.length("word"), acceptor_letters)
    near = rows.select("word", "n", beginning("word", F.col("top"), 1).alias("start")).groupBy("start").applyInArrow(
        lambda group: arrays.freed(_near_words(group)), _NEAR)
    own = rows.select("word", "n", F.lit(0).cast("long").alias("n_near"), F.lit(None).cast("struct<rank:long,word:string>").alias("better"))
    found = near.unionByName(_near_without_a_letter(rows)).unionByName(own).groupBy("word").agg(
        F.max("n").alias("n"), F.sum("n_near").alias("n_near"), F.min("better").alias("better"))
    is_form = -F.col("better.rank") >= F.col("n") * ratio
    judged = stored(found.select("word", "n", "n_near", F.when(is_form, F.col("better.word")).alias("form"),
                                 F.when(is_form, -F.col("better.rank")).alias("form_n")), "judged")

    # Every step multiplies the count, which bounds the steps; each round doubles those taken.
    most = judged.agg(F.max("n")).first()[0] or 1
    steps = max(1, math.floor(math.log(most, ratio) + 1e-9))
    roots = judged.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    for turn in range(math.ceil(math.log2(steps))):
        roots = stored(roots, f"roots-{turn}")
        then = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(then, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
