"""Quality rules and host verdicts against plain Python, on rows made up for the test."""

from __future__ import annotations

import random
import re

import pytest

from quarry.llm import host_rules

SCHEMA = "doc_id long, text string, source string, host_rate string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def recount(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(3)}
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_counts_match_plain_python(spark):
    rng = random.Random(5)
    texts = ["", None, " \t\n", "a", "a a a a", "x y z", "\n\nsame\nsame\n same\nsame\r", "😀 é|é é|é é|é é|é", "a b c a b c a b"]
    texts += ["".join(rng.choice(["a ", "b ", "c\n", "dd\x0b", "#", " "]) for _ in range(rng.randrange(300))) for _ in range(40)]
    rows = [(i, text, "x", "clash") for i, text in enumerate(texts)]
    found = {r.doc_id: r for r in host_rules.judge(spark.createDataFrame(rows, SCHEMA)).collect()}
    for i, text in enumerate(texts):
        r, counts = found[i], recount(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts, text
        assert r.base_failed == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0])


def test_bad_hosts_lose_their_good_documents(spark):
    good = " ".join(f"word{i}" for i in range(60))
    rows = [(i, good if i % 10 == 0 else "short", "bad", None) for i in range(100)]
    rows += [(100 + i, good, f"host{i % 5}", None) for i in range(100)]
    rows += [(200, "short", "new", None), (201, good, "new", None), (202, good, None, None), (203, None, None, None)]
    found = {r.doc_id: r for r in host_rules.judge(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(found) == len(rows)
    assert not any(found[i].kept for i in range(100)) and not found[0].base_failed
    assert all(found[i].kept for i in range(100, 200))
    assert found[201].kept and found[201].host_rate < 0.5 and not found[200].kept
    assert found[202].kept and found[202].host_rate is None and not found[203].kept


def test_prior_follows_the_spread_of_hosts(spark):
    alike = spark.createDataFrame([(h, 100, 20) for h in range(50)], "host long, n_docs long, n_failed long")
    apart = spark.createDataFrame([(h, 1000, 100 + 100 * (h % 5)) for h in range(50)], alike.schema)
    assert host_rules.fit_prior(alike).weight == 5000
    prior = host_rules.fit_prior(apart)  # rates of 0.1 to 0.5: mean 0.3, variance 0.02
    assert prior.mean == pytest.approx(0.3) and prior.weight == pytest.approx(0.21 / 0.02 - 1, rel=0.05)


def test_empty_table(spark):
    assert host_rules.judge(spark.createDataFrame([], SCHEMA)).count() == 0
