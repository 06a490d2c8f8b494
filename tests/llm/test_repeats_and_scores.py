"""Removal of repeated passages and language-model scores, on texts made up for the test."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from quarry.llm import base, repeats, scoring

SCHEMA = "doc_id long, text string, block string"


def letters(n: int, seed: int) -> str:
    return "".join(np.random.default_rng(seed).choice(list("abcdefgh é"), n))


def by_brute_force(texts: list[str | None]) -> list[tuple[int, int]]:
    """Bytes removed and runs of each text."""
    data = [(t or "").encode() for t in texts]
    width = repeats.LENGTH
    seen = Counter(t[i : i + width] for t in data for i in range(len(t) - width + 1))
    found = []
    for t in data:
        gone = bytearray(len(t))
        for i in range(len(t) - width + 1):
            if seen[t[i : i + width]] > 1:
                gone[i : i + width] = b"\1" * width
        found.append((sum(gone), len([run for run in bytes(gone).split(b"\0") if run])))
    return found


def test_repeated_passages_match_brute_force(spark):
    shared, line = letters(700, 1), letters(150, 2)
    texts = [
        letters(400, 3) + shared + letters(300, 4),
        shared[100:500] + letters(250, 5) + shared[350:],
        letters(90, 6) + shared[:199] + letters(90, 7),
        *[letters(120, 10 + i) + line + letters(120, 30 + i) for i in range(8)],
        letters(130, 50) + line + letters(60, 51),
        letters(130, 50)[60:] + line + letters(60, 51),
        "a" * 450, "ab" * 150, None, "", "short", letters(600, 8), letters(600, 8),
    ]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    found = {r.doc_id: (r.n_removed, r.n_spans) for r in repeats.remove_repeats(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [found[i] for i in range(len(texts))] == by_brute_force(texts)


def test_repeats_across_blocks_are_found_and_little_is_written(spark, monkeypatch, scratch):
    """Passages come back with other neighbours, so most stretches are taken apart."""
    passages = [letters(400, seed) for seed in range(40)]
    rng = np.random.default_rng(3)
    texts = ["".join(letters(150, 1000 + 3 * i + j) + passages[rng.integers(40)][: rng.integers(150, 400)] for j in range(3)) for i in range(60)]
    monkeypatch.setattr(repeats, "BLOCK_BYTES", sum(map(len, texts)) // 4)
    monkeypatch.setattr(base, "work_path", lambda spark, name: f"{scratch}/{name}-{len(list(Path(scratch).iterdir()))}")
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA).coalesce(1)
    found = {r.doc_id: (r.n_removed, r.n_spans) for r in repeats.remove_repeats(table).collect()}
    assert [found[i] for i in range(len(texts))] == by_brute_force(texts)
    assert sum(f.stat().st_size for f in Path(scratch).rglob("*.parquet")) < 2 * sum(map(len, texts))


def test_parts_of_long_texts_join_up(spark, monkeypatch):
    monkeypatch.setattr(repeats, "PART", 100)
    repeats.powers.cache_clear()
    text = letters(900, 9)
    parts = list(repeats.stretches(text.encode()))
    assert sum(int((end - start).sum()) for _, start, end, *_ in parts) == len(text.encode()) - repeats.LENGTH + 1
    repeats.powers.cache_clear()


@pytest.mark.parametrize("order", [1, 2, 3])
def test_chances_after_a_context_add_up_to_one(spark, order):
    rng = np.random.default_rng(3)
    texts = [" ".join(rng.choice(list("abcdefghij"), 12, p=np.arange(1, 11) / 55)) for _ in range(40)]
    blocks = scoring.in_blocks(spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA))
    model = scoring.fit_backoff(scoring.count_grams(blocks, order), order)
    rows = model.entries.toPandas()
    gram = rows["gram"].to_numpy().view(np.uint64)
    has_p = rows["log_p"].notna().to_numpy()
    seen = scoring.Entries(gram[has_p], rows["log_p"].to_numpy()[has_p])
    backoff = scoring.Entries(gram[~has_p], rows["log_backoff"].to_numpy(dtype=float)[~has_p])

    def chance(text: str) -> float:
        return scoring.log_chance(scoring.gram_numbers(text.encode(), order), seen, backoff, model.log_unseen)

    # The last word of "a b x" is isolated by taking the texts' grams without the end mark.
    total = 0.0
    for word in [*"abcdefghij", "unseen", None]:
        grams = scoring.gram_numbers(b"a b" if word is None else f"a b {word}".encode(), order)
        stop = len(grams[0]) if word is None else len(grams[0]) - 1
        last = [g[stop - order : stop] for g in grams]
        total += 10 ** scoring.log_chance(last, seen, backoff, model.log_unseen)
    assert total == pytest.approx(1)
    assert math.isfinite(chance("a unseen b"))


def test_base_score_and_counts(spark):
    texts = {1: "a b A", 2: "b c", 3: None, 4: "z a", None: "a q"}
    rows = [(i, t, "x") for i, t in texts.items()]
    found = {r.doc_id: r for r in scoring.score_held_out(spark.createDataFrame(rows, SCHEMA)).collect()}
    words = {i: (t or "").lower().split() + ["</end>"] for i, t in texts.items()}
    counts = Counter(w for i, ws in words.items() if not found[i].held_out for w in ws)
    n, v = sum(counts.values()), len(counts)
    for i, ws in words.items():
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(ws), sum(w in counts for w in ws), n)
        assert found[i].base_score == pytest.approx(sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in ws))


def test_many_blocks_score_alike_and_write_less_than_the_texts(spark, monkeypatch, scratch):
    """Nearly every pair of words in these texts is new."""
    rng = np.random.default_rng(5)
    texts = [" ".join(f"word{n}" for n in rng.integers(0, 20_000, 200)) for _ in range(1500)]
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA).coalesce(1)
    one = {r.doc_id: r.score for r in scoring.score_held_out(table).collect()}
    monkeypatch.setattr(scoring, "BLOCK_BYTES", sum(map(len, texts)) // 4)
    monkeypatch.setattr(base, "work_path", lambda spark, name: f"{scratch}/{name}-{len(list(Path(scratch).iterdir()))}")
    assert {r.doc_id: r.score for r in scoring.score_held_out(table).collect()} == pytest.approx(one)
    assert sum(f.stat().st_size for f in Path(scratch).rglob("*.parquet")) < sum(map(len, texts))


def test_blocks_are_exchanged_once_for_contexts_and_scores(spark):
    scored = scoring.score_held_out(spark.createDataFrame([(i, f"some words {i % 7}", "x") for i in range(50)], SCHEMA))
    assert len(scored.collect()) == 50
    assert "ReusedExchange" in scored._jdf.queryExecution().executedPlan().toString()


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert repeats.remove_repeats(empty).count() == 0
    assert scoring.score_held_out(empty).count() == 0
