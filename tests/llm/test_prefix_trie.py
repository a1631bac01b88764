"""The prefix trie against one built node by node, on made-up conversations."""

from __future__ import annotations

import hashlib
import random

import pytest

from stratus.llm import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, key string, depth int"


def _expected(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """All nodes of the trie; conversations map an id to its (role, text) turns."""
    members: dict[tuple, list[int]] = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    leaves, saved, children = ({node: 0 for node in members} for _ in range(3))
    for node, convs in members.items():
        if node:
            children[node[:-1]] += 1
    for node, convs in members.items():
        own = (len(convs) - 1) * len(node[-1][1].encode()) if node else 0
        for depth in range(len(node) + 1):
            saved[node[:depth]] += own
            leaves[node[:depth]] += not children[node]
    rows = set()
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        rows.add((min(convs), len(node), parent, len(convs), children[node], leaves[node], saved[node], digest))
    return rows


def _rows(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    rows = [(conv, n, role, text, "x", None) for conv, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    return rows


@pytest.fixture(scope="module")
def conversations() -> dict[int, list[tuple[str, str]]]:
    """Made up: few different turns, so that many conversations start alike; copies, and one very long conversation."""
    rng = random.Random(5)
    turn = lambda n: ("user" if n % 2 == 0 else "assistant", rng.choice(["", "a", "bb", "ü", "ccc"]))
    found = {n - 50: [turn(k) for k in range(rng.choice([1, 2, 3, 5, 8, 20]))] for n in range(400)}
    found |= {20_000 + 7 * n: [("user", "same"), ("assistant", "answer")] for n in range(3000)}
    found[999] = [("user", "same")] * 700
    found[1000] = [("user", "same")] * 699 + [("user", "other")]
    return found


@pytest.mark.parametrize("shard_turns", [prefix_trie.SHARD_TURNS, 100])
def test_trie_equals_one_built_by_node(spark, conversations, shard_turns):
    sequences = prefix_trie.sequences(spark.createDataFrame(_rows(conversations), SCHEMA))
    found = [tuple(row) for row in prefix_trie.prefix_trie(sequences, shard_turns).collect()]
    assert len(found) == len(set(found))
    assert set(found) == _expected(conversations)


def test_conversations_without_turns_end_at_the_root(spark):
    rows = [(4, [], []), (3, [], []), (5, [1, 2], [10, 20]), (6, [1], [10])]
    frame = spark.createDataFrame(rows, "conv_id long, ids array<long>, sizes array<long>")
    for shard_turns in (1, 100):
        found = {(r.conv_id, r.depth): r for r in prefix_trie.prefix_trie(frame, shard_turns).collect()}
        assert set(found) == {(3, 0), (5, 1), (5, 2)}
        root = found[3, 0]
        assert (root.n_convs, root.n_children, root.n_leaves, root.saved_tokens, root.parent_conv_id) == (4, 1, 1, 10, None)
        assert root.ends_sha256 == hashlib.sha256(b"3,4").hexdigest()
    only = prefix_trie.prefix_trie(frame.where("conv_id = 4")).collect()
    assert [(r.n_convs, r.n_children, r.n_leaves) for r in only] == [(1, 0, 1)]


def test_null_turns_come_first_and_null_texts_are_empty(spark):
    rows = [(1, 0, "user", "a", None, 1), (1, None, None, None, None, 1), (2, 0, "", "", None, 1), (None, 0, "user", "a", None, 1)]
    found = prefix_trie.prefix_trie(prefix_trie.sequences(spark.createDataFrame(rows, SCHEMA))).collect()
    assert {(r.conv_id, r.depth, r.n_convs) for r in found} == {(1, 0, 2), (1, 1, 2), (1, 2, 1)}


def test_no_conversations(spark):
    assert prefix_trie.prefix_trie(prefix_trie.sequences(spark.createDataFrame([], SCHEMA))).collect() == []
