"""The conversation trie against nodes counted one by one, on made-up chat turns."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from starloom.llm import conversation_trie

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "conv_id long, turn long, role string, text string, path string, head string"  # the last two clash with names used inside


def expected_nodes(conversations):
    """Every distinct beginning with its members, straight from the definition."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
        ends[tuple(turns)].append(conv)
    children = Counter(node[:-1] for node in members if node)
    out = Counter()
    for node, own in members.items():
        below = [n for n in members if n[: len(node)] == node]
        saved = sum((len(members[n]) - 1) * len(WORD.findall(n[-1][1])) for n in below if n)
        digest = hashlib.sha256(",".join(map(str, sorted(ends.get(node, [])))).encode()).hexdigest()
        out[min(own), len(node), min(members[node[:-1]]) if node else None, len(own), children[node],
            sum(not children[n] for n in below), saved, digest] += 1
    return out


@pytest.fixture(scope="module")
def conversations():
    """Chats that begin alike to various depths, copies, one long chat with continuations, and one without turns."""
    rng = random.Random(4)
    turns = [(role, " ".join(rng.choices(["hm", "a  b", "so\tit", "é"], k=rng.randint(0, 4)))) for role in ("user", "assistant", "") for _ in range(3)]
    made = {k: rng.choices(turns, k=rng.randint(1, 5)) for k in range(120)}
    long = rng.choices(turns, k=40)
    made |= {200 + k: [*long, ("user", f"so {k}")] for k in range(9)} | {300: long, 301: long, 70_000: long, 302: long[:39]}
    return made | {k: made[3] for k in range(400, 420)} | {500: []}


@pytest.mark.parametrize("size", [1 << 18, 400, 1])
def test_nodes_equal_counting_them(spark, conversations, size):
    rows = [(conv, k, role or None, text or None, "x", "y") for conv, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "left out", "x", "y")], SCHEMA).repartition(3)
    named = spark.createDataFrame([(500, "x"), (3, "x")], "conv_id long, path string")
    found = conversation_trie.conversation_trie(turns, named, container_bytes=size)
    assert Counter(map(tuple, found.collect())) == expected_nodes(conversations)


def test_turns_without_number_come_first_and_repeated_rows_count(spark):
    rows = [(1, 2, "user", "b"), (1, None, "user", "a"), (2, 0, "user", "a"), (2, 1, "user", "b"), (2, 1, "user", "b")]
    found = conversation_trie.conversation_trie(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert sorted((r.depth, r.conv_id, r.n_convs) for r in found) == [(0, 1, 2), (1, 1, 2), (2, 1, 2), (3, 2, 1)]


def test_no_conversations(spark):
    assert conversation_trie.conversation_trie(spark.createDataFrame([], SCHEMA)).collect() == []
