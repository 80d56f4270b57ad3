"""The trie of shared first turns, compared with a dictionary of prefixes on made-up chat turns."""

from __future__ import annotations

import hashlib
import random

import pytest

from shopcast.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, path string, node string"


def expected(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """All nodes by brute force."""
    members: dict[tuple, list[int]] = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    rows = set()
    for node, ids in members.items():
        subtree = [n for n in members if n[:len(node)] == node]
        children = [n for n in members if n and n[:-1] == node]
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(node))
        rows.add((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children),
                  sum(not any(m and m[:-1] == n for m in members) for n in subtree),
                  sum((len(members[n]) - 1) * len(n[-1][1]) for n in subtree if n),
                  hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def rows_of(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    return [(c, k, role, text, "x", "y") for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]


@pytest.mark.parametrize("seed", range(3))
def test_nodes_match_brute_force(spark, seed, monkeypatch):
    """Half of the conversations are copies, so that they fill several shards."""
    monkeypatch.setattr("shopcast.llm.prefix_trie._ENDS_BYTES", 50)
    rng = random.Random(seed)
    texts = ["", "a", "é😀", "hello there"]
    conversations = {rng.randrange(10 ** 6): [(rng.choice(["user", "bot"]), rng.choice(texts))
                                              for _ in range(rng.randint(0, 5))] for _ in range(150)}
    copy = [("user", "same"), ("bot", "words"), ("user", "again")]
    conversations |= {i: copy[:rng.choice([2, 3, 3, 3, 3])] for i in range(-5, 150)}
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    turns = spark.createDataFrame(rows_of(conversations), SCHEMA)
    nodes = [tuple(r) for r in prefix_trie(turns, ids, shard_rows=30).collect()]
    assert len(nodes) == len(set(nodes)) and set(nodes) == expected(conversations)


def test_nulls_repeats_and_order(spark):
    turns = [(1, None, None, "first"), (1, 2, "user", None), (1, 2, "user", None), (None, 1, "user", "lost"),
             (2, 5, "", "first"), (2, 9, "user", ""), (2, 10, "user", "")]
    nodes = prefix_trie(spark.createDataFrame([(*t, None, None) for t in turns], SCHEMA)).collect()
    path = [("", "first"), ("user", ""), ("user", "")]
    assert {tuple(r) for r in nodes} == expected({1: path, 2: path})
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []


def test_long_conversations(spark):
    long = [("user", str(i)) for i in range(1500)]
    conversations = {i: long[:1500 - i] for i in range(4)}
    nodes = prefix_trie(spark.createDataFrame(rows_of(conversations), SCHEMA))
    assert nodes.count() == 1501
    assert nodes.where("depth = 0").first().saved_tokens == \
        sum((min(4, 1500 - d) - 1) * len(str(d)) for d in range(1500))
