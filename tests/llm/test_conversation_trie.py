"""The trie of conversations equals one built from dictionaries, however it is cut into blocks."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from concord.llm.conversation_trie import SlotTable, conversation_trie, trie_report


def expected(told: dict[int, tuple]) -> list[tuple]:
    members, children = defaultdict(list), defaultdict(list)
    for conv, turns in told.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[x] for x in children[node]) or 1
        saved[node] = sum(saved[x] for x in children[node]) + (
            (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0)
    ends = lambda node: ",".join(str(c) for c in sorted(members[node]) if told[c] == node)
    return sorted((min(own), len(node), min(members[node[:-1]]) if node else -1, len(own), len(children[node]), leaves[node],
                   saved[node], hashlib.sha256(ends(node).encode()).hexdigest()) for node, own in members.items())


@pytest.mark.parametrize("block", [5, 500_000])
def test_trie_equals_dictionaries(spark, block, monkeypatch):
    # Made-up turns: many conversations open alike, a third are copies, one is long, two have no turns.
    draw = random.Random(7)
    told = {c: tuple((draw.choice(["user", ""]), "é" * draw.randint(0, 2)) for _ in range(draw.randint(1, 5))) for c in range(60)}
    told |= {c: (("user", "hello"), ("assistant", "hi")) for c in range(100, 130)}
    told |= {99: tuple(("user", str(k % 3)) for k in range(200)), 140: (), 141: ()}
    rows = [(c, k or None, role or None, text or None, "x") for c, turns in told.items() for k, (role, text) in enumerate(turns)]
    draw.shuffle(rows)
    turns = spark.createDataFrame(rows + [(None, 1, "user", "lost", "x")], "conv_id bigint, turn int, role string, text string, node string")
    convs = spark.createDataFrame([(140,), (141,), (3,), (None,)], "conv_id bigint")
    monkeypatch.setattr(conversation_trie, "__defaults__", (*conversation_trie.__defaults__[:-1], block))
    found = trie_report(turns, convs).collect()
    assert sorted(tuple(-1 if x is None else x for x in r) for r in found) == expected(told)


def test_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id bigint, turn int, role string, text string")
    assert trie_report(turns).count() == 0


def test_slots_are_minimal_perfect_and_checked():
    digests = np.unique(np.frombuffer(np.random.default_rng(1).bytes(16 * 5000), "V16"))
    table = SlotTable(digests[:4000])
    assert sorted(table.slots(digests[:4000])) == list(range(4000))
    assert (table.slots(digests[4000:]) == -1).all()
