"""The prefix tree against one made with a plain dictionary, on conversations made up for the test."""

from __future__ import annotations

import hashlib
import random

import pytest

from cellpress.llm import prefix_tree as tree


def plain_tree(conversations):
    """All nodes by a dictionary of prefixes, from ``id: [(role, text), ...]``."""
    members = {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    least = lambda p: min((c for c in members[p] if c is not None), default=None)
    nodes = []
    for prefix, convs in members.items():
        below = [p for p in members if p[:len(prefix)] == prefix]
        childless = [p for p in below if not any(q[:-1] == p for q in members if q)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].split()) for p in below if p)
        ends = sorted(c for c in convs if len(conversations[c]) == len(prefix) and c is not None)
        nodes.append((least(prefix), len(prefix), least(prefix[:-1]) if prefix else None, len(convs), sum(p[:-1] == prefix for p in members if p), len(childless), saved,
                      hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(nodes, key=str)


@pytest.mark.parametrize("shard_turns", [1, 7, 40, 200_000])
def test_nodes_match_a_dictionary_of_prefixes(spark, shard_turns):
    # Made-up chat turns. A third of the conversations are alike, many begin alike, and some have no turns.
    draw, conversations = random.Random(5), {}
    for conv in range(90):
        turns = [(draw.choice(["user", "assistant"]), draw.choice(["a b", "a  b c", "é", ""])) for _ in range(draw.randrange(5))]
        conversations[conv * 70_000] = [("user", "the same  words"), ("assistant", "yes")] if conv % 3 == 0 else turns
    conversations[None] = [("user", "a b")]
    rows = [(c, i if i else None, r or None, t or None) for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 as key", "'x' as path").repartition(5)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = tree.prefix_tree(df, ids, shard_turns=shard_turns)
    assert got.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    assert sorted(map(tuple, got.collect()), key=str) == plain_tree(conversations)


def test_middle_ones_come_first():
    order = list(tree.middle_first(7))
    assert order == [3, 1, 5, 0, 2, 4, 6] and list(tree.middle_first(0)) == []
    # Sorted sequences make a balanced tree: no element is more than three comparisons away.
    search = tree.SearchTree()
    for i in order:
        search.insert([i])
    depth = {search.child[0]: 1}
    for node in range(1, 8):
        depth |= {to: depth[node] + 1 for to in (search.smaller[node], search.larger[node]) if to}
    assert max(depth.values()) == 3


def test_no_conversations_have_no_tree(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert tree.prefix_tree(none).count() == 0
