"""The tree of conversations against one built turn by turn in plain Python."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from cadenza.llm.prefix_tree import prefix_tree

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def brute_force(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
    out = set()
    for node, convs in members.items():
        ends = ",".join(str(c) for c in convs if len(conversations[c]) == len(node))
        parent = members[node[:-1]][0] if node else None
        out.add((convs[0], len(node), parent, len(convs), len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return out


def tree_of(spark, rows, more=None):
    turns = spark.createDataFrame([(*r, "x", 7) for r in rows], "conv_id long, turn int, role string, text string, k1 string, depth int")
    ids = spark.createDataFrame([(i,) for i in more], "conv_id long") if more else None
    got = prefix_tree(turns.repartition(3), ids).select(*COLUMNS).collect()
    assert len(got) == len(set(got))
    return set(map(tuple, got))


def test_random_conversations(spark):
    """Invented turns from a few texts, so that beginnings, whole conversations and single turns repeat."""
    rng = random.Random(11)
    texts = ["", "hello", "hé🎵", "tell me more", "no"]
    conversations = {i * 3: [(rng.choice(["user", "bot"]), rng.choice(texts)) for _ in range(rng.randint(1, 6))] for i in range(150)}
    for i in range(40):
        conversations[1000 + i] = conversations[0] + [("user", "on")] * (i % 3)
    rows = [(c, n, role, text) for c, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    assert tree_of(spark, rows) == brute_force(conversations)


def test_nulls_ties_and_conversations_without_turns(spark):
    rows = [
        (1, None, "user", "first"), (1, 1, None, "second"), (2, 0, "user", "first"), (2, 5, "", "second"), (2, 5, "", "second"),
        (3, 2, "b", None), (3, 2, "a", "tie"), (None, 0, "user", "left out"), (7, 0, None, None),
    ]
    conversations = {
        1: [("user", "first"), ("", "second")], 2: [("user", "first"), ("", "second"), ("", "second")],
        3: [("a", "tie"), ("b", "")], 7: [("", "")], 8: [], -4: [],
    }
    assert tree_of(spark, rows, [8, -4, 1]) == brute_force(conversations)
    assert tree_of(spark, []) == set()
    assert tree_of(spark, [(5, 0, "user", "alone")]) == brute_force({5: [("user", "alone")]})


def test_one_conversation_of_very_many_turns(spark):
    """Only the shared turns take steps; the others are done at once."""
    long = [("user", f"turn {i}") for i in range(3000)]
    conversations = {1: long, 2: [*long[:2], ("user", "x" * 100_000)]}
    rows = [(c, n, role, text) for c, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    assert tree_of(spark, rows) == brute_force(conversations)
