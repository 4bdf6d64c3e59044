"""The prefix trie against a dictionary of prefixes, on conversations made up for the tests."""
import hashlib
import random

import numpy as np
import pytest

from storecast.llm import prefix_trie as trie


def _plain(conversations):
    """{(conv_id, depth): the other columns}, from every prefix itself."""
    members, ends, children = {}, {}, {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
            if d:
                children.setdefault(tuple(turns[:d - 1]), set()).add(tuple(turns[:d]))
        ends.setdefault(tuple(turns), []).append(conv)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children.get(node, ())
        leaves[node] = sum(leaves[c] for c in below) or 1
        size = len(node[-1][1].encode()) if node else 0
        saved[node] = (len(members[node]) - 1) * size + sum(saved[c] for c in below)
    return {(min(who), len(node)): (
        min(members[node[:-1]]) if node else None, len(who), len(children.get(node, ())), leaves[node], saved[node],
        hashlib.sha256(",".join(map(str, sorted(ends.get(node, [])))).encode()).hexdigest())
        for node, who in members.items()}


def _conversations():
    rng = random.Random(8)
    out = {}
    for conv in range(120):
        base = list(out[rng.randrange(conv)]) if conv and rng.random() < 0.8 else []
        base = base[:rng.randint(0, len(base))]
        out[conv] = base + [(rng.choice(["user", "assistant"]), rng.choice(["", "é", "ok", "ok then"]))
                            for _ in range(rng.randint(0, 9))]
    out |= {500: [("user", "hi")] * 40, 501: [("user", "hi")] * 41, 502: [], 1000: list(out[7]), 1001: list(out[7])}
    return out


@pytest.mark.parametrize("block_turns, shard_rows, hot", [(1 << 16, 1 << 18, 1 << 16), (2, 40, 1), (5, 100, 3)])
def test_nodes_equal_plain_prefixes(spark, monkeypatch, block_turns, shard_rows, hot):
    monkeypatch.setattr(trie, "HOT_CHILDREN", hot)
    conversations = _conversations()
    rows = [(c, i if i else None, r, t or None, 0) for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows + [(None, 1, "user", "lost", 0)],
                                  "conv_id long, turn int, role string, text string, depth int")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = trie.summarised_trie(turns, ids, block_turns=block_turns, shard_rows=shard_rows)
    assert {(r[0], r[1]): tuple(r)[2:] for r in found.collect()} == _plain(conversations)


def test_no_conversations_give_no_nodes(spark):
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert trie.summarised_trie(turns).count() == 0


def test_slots_are_minimal_and_verified():
    rng = np.random.default_rng(2)
    hi, lo = rng.integers(-2**63, 2**63 - 1, (2, 5000))
    hi[:100] = hi[0]
    table = trie.NodeTable(hi, lo)
    assert sorted(table.slots(hi, lo)) == list(range(5000))
    assert (table.slots(hi, lo + 1) == -1).all()
