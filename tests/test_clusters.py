"""Duplicate-customer clusters against a brute-force union-find over the same rules."""

import re

from starloom.plans.customers import duplicate_clusters
from starloom.sources.tables import read_typed


def norm_text(s):
    if s is None:
        return None
    t = " ".join(re.sub(r"\s+", " ", s.lower()).split(" ")).strip(" ")
    return t or None


def norm_phone(s):
    if s is None:
        return None
    digits = "".join(ch for ch in s if ch in "0123456789")
    return digits if len(digits) >= 7 else None


def brute_force(rows):
    parent = {k: k for k, *_ in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_token = {}
    for key, name, address, phone in rows:
        tokens = []
        if norm_phone(phone):
            tokens.append(("p", norm_phone(phone)))
        if norm_text(name) and norm_text(address):
            tokens.append(("n", norm_text(name), norm_text(address)))
        for t in tokens:
            if t in by_token:
                a, b = find(key), find(by_token[t])
                parent[max(a, b)] = min(a, b)
            else:
                by_token[t] = key
    groups = {}
    for k in parent:
        groups.setdefault(find(k), []).append(k)
    out = {}
    for members in groups.values():
        if len(members) > 1:
            for m in members:
                out[m] = (min(members), len(members))
    return out


def made_up_accounts(spark):
    # Made-up accounts for the test: a chain a-b (phone), b-c (name and address), c-d (phone).
    rows = [
        (10, "Ann  Lee", "1 Main St", "11-222-333-4444"),
        (11, "ANN LEE ", "2 Side St", "+11 222 333 4444"),
        (12, "ann lee", "2 side\tst", "99-000-000-0000"),
        (13, None, None, "99 000 000 0000"),
        (14, "Bob", "", "123"),  # short phone, empty address: no link
        (15, "Bob", None, "123"),
        (16, "Émile", "Rue Un", None),
        (17, "émile", "rue un", None),  # NBSP counts as white space
    ]
    return spark.createDataFrame(rows, "c_custkey bigint, c_name string, c_address string, c_phone string"), rows


def test_made_up_chain(spark):
    df, rows = made_up_accounts(spark)
    got = {r.c_custkey: (r.cluster_id, r.cluster_size) for r in duplicate_clusters(df).collect()}
    assert got == {10: (10, 4), 11: (10, 4), 12: (10, 4), 13: (10, 4), 16: (16, 2), 17: (16, 2)}


def test_matches_brute_force_on_extract(spark, sf001):
    df = read_typed(spark, sf001, "customer_master", ["c_custkey", "c_name", "c_address", "c_phone"])
    rows = [tuple(r) for r in df.collect()]
    got = {r.c_custkey: (r.cluster_id, r.cluster_size) for r in duplicate_clusters(df).collect()}
    assert got == brute_force(rows)


def test_long_chain_converges(spark):
    from starloom.operators.graph import connected_components

    # A made-up chain of 300 accounts, each sharing a token with the next.
    edges = [(i, f"t{i}") for i in range(300)] + [(i + 1, f"t{i}") for i in range(299)]
    df = spark.createDataFrame(edges[::-1], "node bigint, token string")
    got = {r.node: r.component for r in connected_components(df, "node", "token").collect()}
    assert got == {i: 0 for i in range(300)}
