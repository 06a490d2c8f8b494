"""The prefix tree of conversations against a plain recount.  All turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from quarry.llm import prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def recount(conversations: dict[int, tuple]) -> set[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        ends[turns].append(conv_id)
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    rows = set()
    for node, ids in members.items():
        below = [other for other in members if other[: len(node)] == node]
        children = sum(len(other) == len(node) + 1 for other in below)
        leaves = sum(not any(longer[:-1] == other for longer in members if longer) for other in below)
        saved = sum((len(members[other]) - 1) * len(other[-1][1]) for other in below if other)
        digest = hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()
        parent = min(members[node[:-1]]) if node else None
        rows.add((min(ids), len(node), parent, len(ids), children, leaves, saved, digest))
    return rows


def random_turns(n: int, seed: int) -> dict[int, tuple]:
    rng = random.Random(seed)
    ids = rng.sample(range(10 * n), n)
    return {i: tuple((rng.choice("ua"), rng.choice(["", "é", "long text"])) for _ in range(rng.choice([1, 2, 2, 3, 6]))) for i in ids}


@pytest.mark.parametrize("bits, n", [(2, 60), (15, 200)])
def test_tree_matches_plain_recount(spark, monkeypatch, bits, n):
    monkeypatch.setattr(prefix_tree, "CHUNK_BITS", 1)
    conversations = random_turns(n, bits)
    rows = [(i, turn, role, text, "clash") for i, turns in conversations.items() for turn, (role, text) in enumerate(turns)]
    gathered = prefix_tree.gather_turns(spark.createDataFrame(rows, SCHEMA))
    found = [tuple(row) for row in prefix_tree.prefix_tree(gathered, bits).collect()]
    assert len(found) == len(set(found)) and set(found) == recount(conversations)


def test_null_turns_come_first_and_null_fields_are_empty(spark):
    rows = [(1, 0, "u", "b", None), (1, None, None, None, None), (2, 5, "", "", None), (2, 6, "u", "b", None), (None, 1, "u", "b", None)]
    found = prefix_tree.prefix_tree(prefix_tree.gather_turns(spark.createDataFrame(rows, SCHEMA))).collect()
    assert sorted((r.conv_id, r.depth, r.n_convs) for r in found) == [(1, 0, 2), (1, 1, 2), (1, 2, 2)]


def test_conversations_without_turns_and_empty_tables(spark):
    schema = "conv_id long, turns array<struct<digest: binary, size: long>>"
    (root,) = prefix_tree.prefix_tree(spark.createDataFrame([(3, []), (10, [])], schema)).collect()
    assert tuple(root) == (3, 0, None, 2, 0, 1, 0, hashlib.sha256(b"3,10").hexdigest())
    assert prefix_tree.prefix_tree(spark.createDataFrame([], schema)).count() == 0
