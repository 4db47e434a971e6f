"""The tree of shared beginnings against building it in memory."""

from __future__ import annotations

import hashlib
import random

import pytest

from shelfwatch.llm import conversation_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string, k1 string, depth string, block int"


def tree_of(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    found = set()
    for node, convs in members.items():
        below = [other for other in members if other[: len(node)] == node]
        children = {other[: len(node) + 1] for other in below if len(other) > len(node)}
        inner = {other[:-1] for other in below if other}
        ends = ",".join(str(c) for c in convs if len(conversations[c]) == len(node))
        found.add((
            convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), len(children), sum(other not in inner for other in below),
            sum((len(members[other]) - 1) * len(other[-1][1].split()) for other in below if other), hashlib.sha256(ends.encode()).hexdigest()))
    return found


def rows_of(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    return [(c, turn, role, text, "x", "y", 0) for c, turns in conversations.items() for turn, (role, text) in enumerate(turns)]


@pytest.mark.parametrize("block", [256, 3])
def test_tree_equals_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(trie, "BLOCK_TURNS", block)
    monkeypatch.setattr(trie, "BLOCK_IDS", 5)
    pick = random.Random(5)
    # Made-up turns.
    talks = {n: [(pick.choice(["user", "bot"]), pick.choice(["yes", "no no", ""])) for _ in range(pick.randrange(1, 9))] for n in range(150)}
    talks |= {n: [("user", "hello there")] * 12 for n in range(150, 190)}
    turns = trie.numbered_turns(spark.createDataFrame(rows_of(talks), SCHEMA).repartition(5))
    nothing = spark.createDataFrame([(3,), (500,), (501,), (None,)], "conv_id long")
    found = [tuple(row) for row in trie.trie_report(turns, nothing).collect()]
    expected = tree_of(talks | {500: [], 501: []})
    assert len(found) == len(expected) and set(found) == expected


def test_odd_turns(spark):
    # Made-up turns.
    rows = [(1, None, "user", "b"), (1, None, "user", "a"), (1, 7, None, None), (2, 3, "user", "a"), (2, 9, "user", "b"), (2, 9, "user", "b"),
            (None, 0, "user", "a")]
    turns = trie.numbered_turns(spark.createDataFrame([(*row, None, None, None) for row in rows], SCHEMA))
    assert sorted(tuple(row) for row in turns.collect()) == [
        (1, 0, "user", "a"), (1, 1, "user", "b"), (1, 2, "", ""), (2, 0, "user", "a"), (2, 1, "user", "b"), (2, 2, "user", "b")]
    talks = {1: [("user", "a"), ("user", "b"), ("", "")], 2: [("user", "a"), ("user", "b"), ("user", "b")]}
    assert {tuple(row) for row in trie.trie_report(turns).collect()} == tree_of(talks)
    none = trie.numbered_turns(spark.createDataFrame([], SCHEMA))
    assert trie.trie_report(none).count() == 0
    assert {tuple(row) for row in trie.trie_report(none, spark.createDataFrame([(4,)], "conv_id int")).collect()} == tree_of({4: []})
