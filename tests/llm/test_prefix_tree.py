"""The prefix tree against one that is built from all beginnings."""

import hashlib
import random
from collections import defaultdict

import pytest

from critiq.llm import prefix_tree


def plain_tree(paths):
    """Rows of the tree of ``paths``, a dict of conversation ids to lists of (role, text)."""
    members, children, ends = defaultdict(list), defaultdict(set), defaultdict(list)
    for conv_id, path in sorted(paths.items()):
        for depth in range(len(path) + 1):
            members[tuple(path[:depth])].append(conv_id)
            if depth:
                children[tuple(path[: depth - 1])].add(tuple(path[:depth]))
        ends[tuple(path)].append(conv_id)
    leaves, saved, rows = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        below = children.get(node, ())
        leaves[node] = sum(leaves[n] for n in below) or 1
        saved[node] = (len(members[node]) - 1) * (len(node[-1][1].encode()) if node else 0) + sum(saved[n] for n in below)
        parent = members[node[:-1]][0] if node else None
        digest = hashlib.sha256(",".join(map(str, ends.get(node, []))).encode()).hexdigest()
        rows.append((members[node][0], len(node), parent, len(members[node]), len(below), leaves[node], saved[node], digest))
    return sorted(rows, key=str)


@pytest.mark.parametrize("conversations, turns", [(2048, 65_536), (3, 65_536), (2048, 10)])
def test_equals_all_beginnings(spark, monkeypatch, conversations, turns):
    monkeypatch.setattr(prefix_tree, "SHARD_CONVERSATIONS", conversations)
    monkeypatch.setattr(prefix_tree, "SHARD_TURNS", turns)
    pick, texts = random.Random(3), [None, "", "é", "yes", "no" * 50]  # made-up turns
    rows = []
    for conv_id in range(-20, 60):
        shared = random.Random(conv_id % 3)
        rows += [(conv_id, None if t == 0 else t, "user" if t % 2 else None, shared.choice(texts)) for t in range(pick.randrange(6))]
        rows += [(conv_id, 10 + t, "user", pick.choice(texts)) for t in range(pick.randrange(3))]
    rows += [(70, t, "user", "same") for t in range(400)]
    table = spark.createDataFrame([(*r, 0) for r in [*rows, (None, 1, "user", "lost")]], "conv_id long, turn int, role string, text string, depth int")
    every = spark.createDataFrame([(i,) for i in range(-20, 80)] * 2 + [(None,)], "conv_id long")
    found = prefix_tree.prefix_tree(table.repartition(5), every).collect()
    paths = {i: [] for i in range(-20, 80)}
    for conv_id, _, role, text in rows:
        paths[conv_id].append((role or "", text or ""))
    assert sorted(map(tuple, found), key=str) == plain_tree(paths)


def test_repeated_turns_stay_and_no_turns_give_no_tree(spark):
    table = spark.createDataFrame([(1, 1, "user", "a")] * 3, "conv_id long, turn int, role string, text string")
    assert [r.depth for r in prefix_tree.prefix_tree(table).orderBy("depth").collect()] == [0, 1, 2, 3]
    assert prefix_tree.prefix_tree(table.where("turn = 0")).collect() == []
