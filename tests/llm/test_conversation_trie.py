"""The prefix trie against plain lists of prefixes.  The conversations are made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from gridtrail.llm.conversation_trie import id_digests, prefix_trie

TURNS = "conv_id long, turn int, role string, text string, node int"


def plain_trie(paths):
    """Rows of the trie over ``paths`` (conversation to its turns), by brute force."""
    members = defaultdict(list)
    for c in sorted(paths):
        for depth in range(len(paths[c]) + 1):
            members[paths[c][:depth]].append(c)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, of in members.items():
        words = len(node[-1][1].split()) if node else 0
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += node not in children
            saved[node[:depth]] += (len(of) - 1) * words
    return sorted(
        (of[0], len(node), members[node[:-1]][0] if node else -1, len(of), children.get(node, 0), leaves[node], saved[node])
        for node, of in members.items()
    )


@pytest.mark.parametrize("block", [1, 3, 4])
def test_trie_equals_plain_prefixes(spark, block):
    rng = random.Random(block)
    say = [("user", "a b c"), ("user", "b"), ("assistant", "b"), ("", "x  y"), ("user", "")]
    start = tuple(rng.choice(say) for _ in range(9))  # one conversation that many others share to some depth
    paths = {c: start[: rng.randint(1, 9)] + tuple(rng.choice(say) for _ in range(rng.choice([0, 0, 2, 5]))) for c in range(300)}
    paths |= {c: start for c in range(1000, 1150)}
    rows = [(c, i * 3, r or None, t or None, 0) for c, path in paths.items() for i, (r, t) in enumerate(path)]
    rng.shuffle(rows)
    paths |= {2000: (), 2001: ()}
    ids = spark.createDataFrame([(c,) for c in paths], "conv_id long")
    nodes, ends = prefix_trie(spark.createDataFrame(rows, TURNS), ids, block=block)
    got = [
        (r.conv_id, r.depth, -1 if r.parent_conv_id is None else r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens)
        for r in nodes.collect()
    ]
    assert sorted(got) == plain_trie(paths)
    assert {r.conv_id: r.node.depth for r in ends.collect()} == {c: len(path) for c, path in paths.items()}


def test_no_conversations(spark):
    none = spark.createDataFrame([], TURNS)
    nodes, ends = prefix_trie(none)
    assert nodes.count() == 0 and ends.count() == 0
    nodes, _ = prefix_trie(none, spark.createDataFrame([(5,)], "conv_id long"))
    assert [tuple(r)[1:] for r in nodes.collect()] == [(5, 0, None, 1, 0, 1, 0)]


def test_digests_stream_over_long_lists(spark):
    lists = {"a": list(range(-5000, 9000, 3)), "b": [7], None: [1, 2]}
    rows = [(k, n) for k, numbers in lists.items() for n in numbers]
    random.Random(0).shuffle(rows)
    got = id_digests(spark.createDataFrame(rows, "k string, n long"), "k", "n").collect()
    assert {r.k: r.sha256 for r in got} == {k: hashlib.sha256(",".join(map(str, v)).encode()).hexdigest() for k, v in lists.items()}
