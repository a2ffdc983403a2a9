"""The trie of conversations against a dictionary of all beginnings."""

import hashlib
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from tollgauge.llm import conversation_trie as trie

COLUMNS = "conv_id long, turn long, role string, text string"


def branched(rows):
    """Conversations as lists of (role, text), each begun with turns of the first of its hundred."""
    own = defaultdict(list)
    for conv_id, turn, role, text in rows:
        own[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [turn[2:] for turn in sorted(turns)] for c, turns in own.items()}
    result = {}
    for c, turns in own.items():
        h = zlib.crc32(str(c).encode()) % 6
        result[c] = own.get(c - c % 100, [])[:h] + turns[h:]
    return result


def plain_nodes(conversations):
    members = defaultdict(list)
    for c, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(c)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for path in sorted(members, key=len, reverse=True):
        leaves[path] += not children[path]
        saved[path] += (len(members[path]) - 1) * len(path[-1][1]) if path else 0
        if path:
            children[path[:-1]] += 1
            leaves[path[:-1]] += leaves[path]
            saved[path[:-1]] += saved[path]
    nodes = []
    for path, ids in members.items():
        ends = ",".join(str(c) for c in sorted(ids) if len(conversations[c]) == len(path))
        nodes.append((min(ids), len(path), min(members[path[:-1]]) if path else None, len(ids), children[path],
                      leaves[path], saved[path], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(nodes, key=str)


@pytest.fixture(scope="module")
def odd_turns():
    """Made-up chat turns: a common first turn, a common conversation, a long one, NULLs and repeated rows."""
    rng = random.Random(4)
    rows = [(c, turn, rng.choice(["user", "assistant", None]), rng.choice(["yes", "no", None, "", "why?", "é" * 9]))
            for c in range(0, 900, 2) for turn in range(rng.randint(1, 7))]
    rows += [(c, turn, "user", text) for c in range(1, 900, 2) for turn, text in enumerate(["hello", "well", "bye"][: 2 + c % 3 // 2])]
    rows += [(5000, turn, "user", str(turn)) for turn in range(700)]
    return rows + [(5001, None, None, None), (5001, None, None, None), (5001, -1, "user", "x")]


@pytest.mark.parametrize("shard_paths", [3, 40, 20_000])
def test_nodes_of_odd_turns(spark, odd_turns, shard_paths, monkeypatch):
    monkeypatch.setattr(trie, "IDS_TOGETHER", 50)
    turns = spark.createDataFrame(odd_turns, COLUMNS).repartition(5)
    got = trie.conversation_trie(trie.share_beginnings(trie.turn_paths(turns)), shard_paths)
    assert sorted(map(tuple, got.collect()), key=str) == plain_nodes(branched(odd_turns))


def test_few_conversations(spark):
    for rows in ([], [(7, 0, "user", "hi")], [(1, 0, "user", "only turn"), (103, 0, "a", "b")]):
        paths = trie.share_beginnings(trie.turn_paths(spark.createDataFrame(rows, COLUMNS)))
        assert sorted(map(tuple, trie.conversation_trie(paths).collect()), key=str) == plain_nodes(branched(rows))


def test_places_are_never_shared():
    rng, array, nodes = np.random.default_rng(2), trie.DoubleArray(), np.zeros(1, dtype=np.int64)
    known = {0: (0, -1)}
    for _ in range(12):
        pairs = np.unique(np.stack([rng.choice(nodes, 300), rng.integers(0, 5000, 300)], axis=1), axis=0)
        array.add(pairs[:, 0], pairs[:, 1])
        nodes = array.base[pairs[:, 0]] + pairs[:, 1]
        assert (array.check[nodes] == pairs[:, 0]).all()
        assert known.keys().isdisjoint(nodes.tolist()) and len(set(nodes.tolist())) == len(nodes)
        known.update(zip(nodes.tolist(), map(tuple, pairs.tolist())))


def test_stored_conversations(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    rows = spark.read.parquet(f"{folder}/conversations.parquet").select("conv_id", "turn", "role", "text").collect()
    got = trie.branch_conversations(spark, folder).collect()
    assert sorted(map(tuple, got), key=str) == plain_nodes(branched(map(tuple, rows)))
