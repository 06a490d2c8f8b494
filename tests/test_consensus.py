"""Consensus labels against expectation maximisation in plain Python."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import pytest

from quarry.plans import votes

SCHEMA = "assignment_id string, worker_id string, item_text string, answer_supports boolean, answer_opposes boolean, answer_neutral boolean"


def plain_labels(rows, rounds: int = 20) -> dict[str, tuple[str, float, int]]:
    answers = []
    for row in {row.assignment_id: row for row in rows}.values():
        chosen = [s for s in range(3) if row[f"answer_{votes.STANCES[s]}"]]
        if len(chosen) == 1:
            answers.append((row.item_text, row.worker_id, chosen[0]))
    sizes = Counter(post for post, _, _ in answers)
    chances = {post: [sum(a[0] == post and a[2] == s for a in answers) / n for s in range(3)] for post, n in sizes.items()}
    for _ in range(rounds):
        prior = [sum(p[s] for p in chances.values()) / len(chances) for s in range(3)]
        sums = defaultdict(float)
        for post, worker, k in answers:
            for s in range(3):
                sums[worker, s, k] += chances[post][s]
        scores = {post: [math.log(p) if p else -math.inf for p in prior] for post in chances}
        for post, worker, k in answers:
            for s in range(3):
                scores[post][s] += math.log((0.1 + sums[worker, s, k]) / (0.3 + sum(sums[worker, s, j] for j in range(3))))
        for post, logs in scores.items():
            weights = [math.exp(x - max(logs)) for x in logs]
            chances[post] = [w / sum(weights) for w in weights]
    best = {post: max(range(3), key=lambda s: (p[s], -s)) for post, p in chances.items()}
    return {post: (votes.STANCES[s], chances[post][s], sizes[post]) for post, s in best.items()}


def assert_labels(found, expected) -> None:
    assert {r.item_text: (r.label, r.n_answers) for r in found} == {post: (label, n) for post, (label, _, n) in expected.items()}
    for row in found:
        assert row.confidence == pytest.approx(expected[row.item_text][1], rel=1e-6)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_labels_match_plain_python(spark, data_root, dataset):
    base = os.path.join(data_root, dataset)
    rows = spark.read.parquet(f"{base}/crowd_votes.parquet").fillna("", ["worker_id"]).collect()
    found = votes.run_votes_consensus_labels(spark, base).collect()
    assert len(found) == len({r.item_text for r in found})
    assert_labels(found, plain_labels([r for r in rows if r.item_text is not None]))


def test_unreliable_workers_are_outvoted(spark):
    """On posts 0 to 19 worker a is right and b and c answer anything; d confirms a on most."""
    rows = []
    for post in range(20):
        true = post % 2
        for worker, stance in (("a", true), ("d", true), ("b", post // 2 % 3), ("c", post // 3 % 3)):
            if worker != "d" or post != 3:
                rows.append((f"{post}{worker}", worker, f"post {post}", stance == 0, stance == 1, None if stance < 2 else True))
    table = spark.createDataFrame(rows + rows[:5], SCHEMA)
    found = votes.consensus_labels(table).collect()
    assert_labels(found, plain_labels(table.collect()))
    assert {r.item_text: r.label for r in found} == {f"post {i}": votes.STANCES[i % 2] for i in range(20)}


def test_rounds_broadcast_nothing(spark, monkeypatch, capsys):
    """Answers are made up for the test."""
    measured = votes.cut_lineage_measured

    def explained(df, **measures):
        df.explain()
        return measured(df, **measures)

    monkeypatch.setattr(votes, "cut_lineage_measured", explained)
    rows = [(f"{i}", f"w{i % 3}", f"post {i // 3}", i % 2 == 0, i % 2 == 1, None) for i in range(12)]
    votes.consensus_labels(spark.createDataFrame(rows, SCHEMA), rounds=2).explain()
    plans = capsys.readouterr().out
    assert "SortMergeJoin" in plans and "Broadcast" not in plans


def test_no_usable_answers(spark):
    rows = [("1", "a", "post", True, True, False), ("2", "a", "post", None, None, None)]
    assert votes.consensus_labels(spark.createDataFrame(rows, SCHEMA)).count() == 0
