"""Queries that SQL cannot state, checked against plain-Python recomputation over the
same tables (stemming, HTML, worker agreement) or against exact answers within the
promised tolerance (approximate counts and quantiles)."""

from __future__ import annotations

import html as std_html
import math
import os
import re
from collections import Counter, defaultdict

import duckdb
import pyarrow.parquet as pq
import pytest
import regex

from quarry.functions import porter
from quarry.plans import hotels, retail, text, votes, web

WORD = regex.compile(r"(?<![\p{L}\p{N}_])[a-zA-Z]{4,}(?![\p{L}\p{N}_])")


def _lines(base, table):
    return [r for r in pq.read_table(os.path.join(base, f"{table}.parquet")).column("line").to_pylist()]


@pytest.fixture(params=["sf0.01", "odd"])
def base(request, data_root):
    return os.path.join(data_root, request.param)


def test_stem_jobs_match_python(spark, base):
    lines = _lines(base, "bill_lines")
    vocab = Counter()
    by_group = Counter()
    for line in lines:
        f = line.split("\t")
        if len(f) >= 3:
            for w in WORD.findall(f[2]):
                vocab[w] += 1
                if len(f) >= 5:
                    by_group[(f[4], porter.stem(w.lower()))] += 1
    got = {r.word: (r.stem, r.n) for r in text.run_stem_vocabulary(spark, base).collect()}
    assert got == {w: (porter.stem(w.lower()), n) for w, n in vocab.items()}
    got_g = {(r.congress, r.stem): r.n for r in text.run_stem_counts_by_group(spark, base).collect()}
    assert got_g == dict(by_group)
    per_stem = Counter()
    for w, n in vocab.items():
        per_stem[porter.stem(w.lower())] += n
    best = {}
    for s, n in per_stem.items():
        cur = best.get(len(s))
        if cur is None or n > cur[1] or (n == cur[1] and s < cur[0]):
            best[len(s)] = (s, n)
    got_t = {r.length: (r.stem, r.n) for r in text.run_top_stem_per_length(spark, base).collect()}
    assert got_t == best


def test_distinct_estimates_within_tolerance(spark, base):
    grams = defaultdict(set)
    for line in _lines(base, "ngram_lines"):
        f = line.split("\t")
        if len(f) == 4 and all(re.fullmatch(r"[+-]?[0-9]+", x) for x in f[1:]):
            grams[int(f[1])].add(f[0])
    got = {r.year: r.approx_grams for r in text.run_ngram_distinct_grams_approx(spark, base).collect()}
    assert set(got) == set(grams)
    for y, s in grams.items():
        assert abs(got[y] - len(s)) <= 0.05 * len(s)
    rv = pq.read_table(os.path.join(base, "hotel_reviews.parquet")).to_pylist()
    authors = defaultdict(set)
    for r in rv:
        authors[r["offering_id"]]
        if r["author_id"] is not None:
            authors[r["offering_id"]].add(r["author_id"])
    est = {r.offering_id: r.approx_authors for r in hotels.run_hotel_authors_approx_distinct(spark, base).collect()}
    assert set(est) == set(authors)
    for k, s in authors.items():
        assert abs(est[k] - len(s)) <= 0.05 * len(s)


def _rank_ok(values, v, q):
    """A returned quantile is acceptable when its rank range in the sorted values
    overlaps [q*n - 0.01*n, q*n + 0.01*n]."""
    n = len(values)
    lo = sum(1 for x in values if x < v)
    hi = sum(1 for x in values if x <= v)
    return lo <= q * n + 0.01 * n and hi >= q * n - 0.01 * n


def test_approx_segments_edges(spark, base):
    exact = {(r.customer_id, r.country): r for r in retail.run_customer_segments(spark, base).collect()}
    approx = {(r.customer_id, r.country): r for r in retail.run_customer_segments_approx(spark, base).collect()}
    assert set(exact) == set(approx)
    revenues = sorted(r.revenue for r in exact.values())
    n = len(revenues)
    order = {"Q1": 1, "Q2": 2, "Q3": 3, "Q4": 4, "Q5": 5}
    for key, e in exact.items():
        a = approx[key]
        assert a.revenue == e.revenue
        if a.segment != e.segment:
            # Only customers ranked near an edge may move, and only to a neighbour.
            rank = revenues.index(e.revenue)
            assert e.segment is not None and a.segment is not None
            i = min(order[a.segment], order[e.segment])
            assert abs(order[a.segment] - order[e.segment]) == 1
            assert abs(rank - i * n / 5) <= 0.01 * n + 1


def test_worker_agreement_matches_python(spark, base):
    rows = pq.read_table(os.path.join(base, "crowd_votes.parquet")).to_pylist()
    labels = ["supports", "opposes", "neutral"]
    posts = defaultdict(list)
    for r in {r["assignment_id"]: r for r in rows}.values():
        posts[r["item_text"]].append(r)
    stats = defaultdict(lambda: [0, 0, 0])
    for answers in posts.values():
        for r in answers:
            others = [x for x in answers if x["worker_id"] != r["worker_id"]]
            s = stats[r["worker_id"]]
            s[0] += 1
            if others:
                s[1] += 1
                for lab in labels:
                    chosen = sum(bool(x[f"answer_{lab}"]) for x in others) * 2 > len(others)
                    s[2] += bool(r[f"answer_{lab}"]) == chosen
    got = {r.worker_id: r for r in votes.run_votes_worker_agreement(spark, base).collect()}
    assert set(got) == set(stats)
    for w, (n, c, a) in stats.items():
        assert got[w].n_answers == n and got[w].n_compared == c
        if c == 0:
            assert got[w].agreement_rate is None
        else:
            assert math.isclose(got[w].agreement_rate, a / (3 * c))


def test_titles_and_links_on_pages(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    pages = pq.read_table(os.path.join(base, "pages.parquet")).to_pylist()
    titles = {r.page_id: r.title for r in web.run_html_titles(spark, base).collect()}
    links = {r.page_id: r.n_links for r in web.run_html_link_counts(spark, base).collect()}
    pat = re.compile(r"<title[^>]*>(.*?)</title", re.I | re.S)
    for p in pages:
        m = pat.search(p["html"] or "")
        assert titles[p["page_id"]] == (std_html.unescape(m.group(1)) if m else None)
        assert links[p["page_id"]] == 0
    other = web.html_link_counts(spark.read.parquet(os.path.join(base, "pages.parquet")), "^/[a-z]").collect()
    assert sum(r.n_links for r in other) > 0


def test_review_lateness_matches_duckdb(spark, base):
    path = os.path.join(base, "hotel_reviews.parquet")
    sql = f"""
    WITH r AS (
        SELECT date, max(date) OVER (ORDER BY file_row_number ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
        FROM read_parquet('{path}', file_row_number = true)
    ),
    d AS (SELECT CASE WHEN date < newest THEN (epoch_us(newest) - epoch_us(date)) / 86400e6 END AS late FROM r)
    SELECT CASE WHEN late IS NULL THEN 'on_time' WHEN late <= 1 THEN 'up_to_1_day' WHEN late <= 7 THEN 'up_to_7_days'
                WHEN late <= 30 THEN 'up_to_30_days' WHEN late <= 365 THEN 'up_to_365_days' ELSE 'over_365_days' END AS b,
           count(*) AS n, max(late) AS m
    FROM d GROUP BY 1"""
    expected = {b: (n, m) for b, n, m in duckdb.sql(sql).fetchall()}
    reviews = spark.read.parquet(path)
    # Small chunks so the scan crosses many chunk borders.
    for chunk in (37, 100_000):
        got = hotels.review_lateness(reviews, chunk_rows=chunk).collect()
        assert [r.lateness_bucket for r in got][0] == "on_time" and len(got) == 6
        for r in got:
            n, m = expected.get(r.lateness_bucket, (0, None))
            assert r.n_reviews == n
            assert (r.max_late_days is None and m is None) or math.isclose(r.max_late_days, m, rel_tol=1e-12)


def test_worker_is_not_compared_with_own_second_answer(spark):
    """Answers made up for the test: ann answers twice, bob once, and one answer is repeated."""
    columns = "assignment_id string, worker_id string, item_text string, answer_supports boolean, answer_opposes boolean, answer_neutral boolean, answer_targeted_yes boolean"
    rows = [("1", "ann", "p", True, False, False, False), ("2", "ann", "p", True, False, False, False), ("3", "bob", "p", False, True, False, False)]
    got = {r.worker_id: r for r in votes.worker_agreement(spark.createDataFrame([*rows, rows[2]], columns)).collect()}
    assert (got["ann"].n_answers, got["bob"].n_answers) == (2, 1)
    assert math.isclose(got["ann"].agreement_rate, 1 / 3) and math.isclose(got["bob"].agreement_rate, 1 / 3)
