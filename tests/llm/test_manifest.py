"""The corpus manifest against a plain recomputation on rows made up for the test."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from quarry.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, root string"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climb(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root over ``nodes`` and every node's siblings."""
    siblings, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for way, place in zip(siblings, places):
            way += nodes[place ^ 1 : (place ^ 1) + 1]
        places = [place // 2 for place in places]
        nodes = [sha(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], siblings


def expected(rows: list[tuple]) -> dict[int, tuple]:
    framed = lambda value: "-" if value is None else f"{len(str(value).encode())}:{value}"
    langs = sorted({row[2] for row in rows}, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = []
    for lang in langs:
        docs = sorted(row for row in rows if row[2] == lang)
        leaves = [sha(*map(framed, row[:5])) for row in docs]
        trees.append(([row[0] for row in docs], leaves, *climb(leaves)))
    root, above = climb([tree[2] for tree in trees])
    return {
        doc_id: (leaf, subroot, root, sha(*way, *up))
        for (ids, leaves, subroot, ways), up in zip(trees, above)
        for doc_id, leaf, way in zip(ids, leaves, ways)
    }


@pytest.mark.parametrize("height", [2, 10])
def test_manifest_matches_plain_trees(spark, height):
    rows = [(i, f"s{i % 3}", ("de", "en", "en", "en", "é")[i % 5], i, "ä" * i, "x") for i in range(41)]
    rows += [(90, None, None, None, None, "x"), (91, "", None, 0, "", "x"), (92, "a", "zh", 1, "b", "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    changed = F.col("n_chars") + F.when(F.col("doc_id") % 4 == 0, 1).otherwise(0)
    found = manifest.audit(docs, manifest.leaf_digest(n_chars=changed), height).collect()
    assert {r.doc_id: (r.leaf, r.subroot, r.root, r.proof_sha256) for r in found} == expected(rows)
    assert {r.doc_id for r in found if not r.verified} == {i for i in range(41) if i % 4 == 0} | {92}
    assert all((r.folded_root == r.root) == r.verified for r in found)


def test_addresses_keep_subtrees_together():
    at = manifest.addresses(4)
    assert sorted(at) == list(range(15))
    assert list(at[:3]) == [0, 1, 2]
    assert [int(at[i]) for i in (3, 7, 8)] == [3, 4, 5]  # a lower subtree: its root and both leaves


def test_repeated_ids_single_rows_and_empty_tables(spark):
    row = (1, "a", "en", 1, "t", "x")
    found = manifest.audit(spark.createDataFrame([row, row], SCHEMA)).collect()
    assert len(found) == 2 and all(r.verified for r in found)
    only = manifest.audit(spark.createDataFrame([row], SCHEMA)).first()
    assert only.leaf == only.subroot == only.root and only.proof_sha256 == sha()
    assert manifest.audit(spark.createDataFrame([], SCHEMA)).count() == 0
