"""The prefix trie against sets of prefixes. All chat turns are made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from meterline.llm import conversation_trie

TURN = "conv_id long, turn long, role string, text string, path string"


def chats(seed: int) -> dict[int, list[tuple[str | None, str | None]]]:
    """Conversations over few different turns, among them empty, equal and very long ones."""
    draw = random.Random(seed)
    turns = [("user", "hi there"), ("assistant", "hello"), ("user", None), (None, "one  two\tthree"), ("user", "")]
    found = {i: draw.choices(turns, weights=[9, 4, 1, 2, 1], k=draw.randint(0, 6)) for i in range(120)}
    found |= {i: found[3] for i in range(120, 160)}
    return found | {200: found[5] + turns * 40, 201: found[5] + turns * 40 + turns[:2]}


def sets_of_prefixes(full: dict) -> set:
    full = {c: tuple((role or "", text or "") for role, text in turns) for c, turns in full.items()}
    members, children = defaultdict(list), defaultdict(set)
    for conv, turns in full.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
            if depth:
                children[turns[:depth - 1]].add(turns[:depth])
    leaves, saved, nodes = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        words = len(node[-1][1].split()) if node else 0
        leaves[node] = sum(leaves[child] for child in children[node]) or 1
        saved[node] = sum(saved[child] for child in children[node]) + (len(members[node]) - 1) * words
        ends = [conv for conv in members[node] if len(full[conv]) == len(node)]
        nodes.add((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]),
                   len(children[node]), leaves[node], saved[node], min(ends, default=None)))
    return nodes


@pytest.mark.parametrize("shard_turns", [40, 1_000_000])
def test_nodes_equal_sets_of_prefixes(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(conversation_trie, "SHARD_TURNS", shard_turns)
    full = chats(1)
    rows = [(conv, i or None, role, text, "x") for conv, turns in full.items() for i, (role, text) in enumerate(turns)]
    random.Random(2).shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "nobody's", "x")], TURN)
    ids = spark.createDataFrame([(conv,) for conv in full], "conv_id long")
    nodes, ends = conversation_trie.prefix_trie(turns, ids)
    assert {tuple(row) for row in nodes.collect()} == sets_of_prefixes(full)
    same = {row["conv_id"]: row["same_as"] for row in ends.collect()}
    assert same.keys() == full.keys() and all(same[i] == same[3] for i in range(120, 160))


def test_only_conversations_without_turns(spark):
    nodes, _ = conversation_trie.prefix_trie(spark.createDataFrame([], TURN), spark.createDataFrame([(4,), (2,)], "conv_id long"))
    assert [tuple(row) for row in nodes.collect()] == [(2, 0, None, 2, 0, 1, 0, 2)]


def test_no_conversations_give_no_nodes(spark):
    nodes, ends = conversation_trie.prefix_trie(spark.createDataFrame([], TURN))
    assert nodes.collect() == [] and ends.collect() == []
