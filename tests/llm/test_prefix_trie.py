"""The trie of shared beginnings against a brute-force version, on made-up conversations with odd rows."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from storelens.llm import prefix_trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string, node string, part string, `odd.name` string"


def expected(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, children, leaves, saved = defaultdict(list), defaultdict(int), defaultdict(int), defaultdict(int)
    for i, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(i)
    for path in members:
        if path:
            children[path[:-1]] += 1
    for path, inside in members.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += children[path] == 0
            saved[path[:depth]] += (len(inside) - 1) * len(path[-1][1].split()) if path else 0
    ended = lambda path: ",".join(str(i) for i in sorted(members[path]) if len(conversations[i]) == len(path))
    return sorted(
        (min(m), len(p), min(members[p[:-1]]) if p else -1, len(m), children[p], leaves[p], saved[p], hashlib.sha256(ended(p).encode()).hexdigest())
        for p, m in members.items()
    )


def trie(spark, conversations: dict[int, list[tuple]], every=None) -> list[tuple]:
    rows = [(i, n, role, text, "n", "p", "o") for i, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    found = prefix_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA), every).collect()
    return sorted(tuple(-1 if value is None else value for value in row) for row in found)


@pytest.mark.parametrize("part_conversations", [3, 200_000])
def test_trie_matches_brute_force(spark, monkeypatch, part_conversations):
    monkeypatch.setattr(prefix_trie, "PART_CONVERSATIONS", part_conversations)
    rng = random.Random(part_conversations)
    # Few different turns, so that beginnings and whole conversations are shared; a third are the same.
    turns = [("user", "a b"), ("user", "c"), ("assistant", "a b"), ("", ""), ("user", "long " * 3000)]
    made = {i: [rng.choice(turns) for _ in range(rng.randrange(1, 6))] if i % 3 else turns[:4] for i in range(-5, 90)}
    made[500] = [("user", str(n)) for n in range(120)]
    assert trie(spark, made) == expected(made)
    ids = spark.createDataFrame([(i,) for i in [*made, 700, 701, 701, None]], "conv_id bigint")
    assert trie(spark, made, ids) == expected(made | {700: [], 701: []})


def test_nulls_and_repeated_turns_have_a_place(spark):
    rows = [(1, None, None, "first"), (1, 1, "user", None), (2, 1, "", "first"), (2, 2, "user", ""), (2, 2, "user", ""), (None, 1, "user", "x")]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    found = sorted((r.depth, r.conv_id, r.n_convs, r.saved_tokens) for r in prefix_trie.prefix_trie(turns).collect())
    assert found == [(0, 1, 2, 1), (1, 1, 2, 1), (2, 1, 2, 0), (3, 2, 1, 0)]
    assert prefix_trie.prefix_trie(turns.limit(0)).count() == 0


def test_range_minima_find_both_ends():
    rng = np.random.default_rng(3)
    for size in (1, 2, 7, 64, 100):
        values = np.concatenate([[-1], rng.integers(0, 6, size), [-1]])
        table = prefix_trie.RangeMinimum(values)
        for place in range(len(values)):
            for bound in range(6):
                at, least = np.array([place]), np.array([bound])
                assert table.right(at, least)[0] == next(i for i in range(place, len(values)) if values[i] < bound or i == len(values) - 1)
                assert table.left(at, least)[0] == next(i for i in range(place, -1, -1) if values[i] < bound or i == 0)
            assert table.least(np.array([0]), np.array([place + 1]))[0] == values[: place + 1].min()
