"""Exact copies against brute force, and nearest neighbours where a few rows are much longer."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from quarry.llm import exact_dedup, neighbours


def test_copies_across_the_history_match_brute_force(spark):
    rng = random.Random(4)
    # Few texts for many ids: copies lie before the mean id, after it, and on both sides.
    rows = [(i, rng.choice(["Same", "sAME", "", None, *(f"text {rng.randrange(150)}" for _ in range(8))])) for i in range(600)]
    rows += [(None, "text 1"), (None, "only without an id"), (10**15, "far away"), (-5, "Far Away")]
    groups = defaultdict(list)
    for i, text in rows:
        groups[hashlib.sha256((text or "").lower().encode()).hexdigest()].append(i)
    expected = []
    for digest, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        expected += [(i, keep, len(ids), keep is None or i == keep, digest) for i in ids]
    found = exact_dedup.find_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(repr, expected)) == sorted(
        repr((r.doc_id, r.keep_id, r.group_size, r.kept, r.text_sha256)) for r in found
    )


def test_history_decides_by_lookup(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "b"), (8, "a"), (9, "c"), (10, "c")], "doc_id long, text string")
    found = {r.doc_id: r.in_registry for r in exact_dedup.find_copies(docs).collect()}
    assert found == {1: True, 2: True, 8: True, 9: False, 10: False}


def test_few_long_rows_are_found(spark):
    rng = np.random.default_rng(11)
    rows = rng.normal(size=(12_000, 24))
    rows /= np.linalg.norm(rows, axis=1)[:, None]
    rows[rng.choice(len(rows), 30, replace=False)] *= 10
    rows[5] = rows[6] = rows[7]  # ties go to the smaller id
    table = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(rows)], "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, F.col("vec_id") % 100 == 0, k=20, sample_rows=300).collect()
    lists = defaultdict(list)
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        lists[r.query_id].append((r.vec_id, r.score))
    hits = 0
    for query in range(0, len(rows), 100):
        scores = rows @ rows[query]
        scores[query] = -np.inf
        best = set(np.lexsort((np.arange(len(rows)), -scores))[:20].tolist())
        assert len(lists[query]) == 20
        assert np.allclose([s for _, s in lists[query]], [scores[i] for i, _ in lists[query]])
        assert lists[query] == sorted(lists[query], key=lambda x: (-x[1], x[0]))
        hits += len(best & {i for i, _ in lists[query]})
    assert hits >= 0.9 * 20 * len(lists)
