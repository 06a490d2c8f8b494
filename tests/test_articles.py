"""Articles, their links and their ranks, on pages made up for the test and on the test tables."""

from __future__ import annotations

import os
import re
from html import unescape

import numpy as np
import pytest

from quarry.operators.graph import link_rank
from quarry.plans import web


def solve(n: int, links: set[tuple[int, int]], damping: float = 0.85) -> np.ndarray:
    """Ranks of nodes 0 to n - 1 from the dense system of equations."""
    step = np.full((n, n), 1.0 / n)
    for source in {source for source, _ in links}:
        targets = [t for s, t in links if s == source]
        step[:, source] = 0
        step[targets, source] = 1 / len(targets)
    return np.linalg.solve(np.eye(n) - damping * step, np.full(n, (1 - damping) / n))


@pytest.mark.parametrize("damping", [0.85, 0.5])
def test_link_rank_matches_dense_solution(spark, damping):
    rng = np.random.default_rng(1)
    pairs = {(int(a), int(b)) for a, b in zip(rng.integers(0, 40, 150), rng.integers(0, 50, 150) ** 2 // 50) if a != b}
    nodes = spark.range(52)  # the last ones have no links out, some none at all
    found = {r.id: r for r in link_rank(nodes, spark.createDataFrame(sorted(pairs), "source long, target long"), damping).collect()}
    assert [found[i].rank for i in range(52)] == pytest.approx(solve(52, pairs, damping), rel=1e-3)
    assert sum(r.rank for r in found.values()) == pytest.approx(1)
    assert all(found[i].n_in == sum(t == i for _, t in pairs) for i in range(52))


def test_link_rank_without_links_or_nodes(spark):
    links = spark.createDataFrame([], "source long, target long")
    assert [r.rank for r in link_rank(spark.range(4), links).collect()] == pytest.approx([0.25] * 4)
    assert link_rank(spark.range(0), links).count() == 0


def page(i: int, name: str, html: str | None) -> tuple:
    return (i, f"{web.WIKI}/wiki/{name}", html)


def test_links_between_pages(spark, scratch):
    rows = [
        page(1, "A", '<title>A &amp; Co</title><a href="/wiki/B">b</a><a href="/wiki/B#x">b</a><a href="/wiki/B?y#z">b</a>'),
        page(2, "B", '<a href="/wiki/B#top">self</a><a href="/wiki/a">case</a><a href="/wiki/C&amp;D">c</a><a href="/wiki/E">e</a>'),
        page(3, "C&D", '<a href="https://wiki.example.org/wiki/A">whole url</a><a name="A">no link</a><a href="">empty</a>'),
        page(4, "E", None),
    ]
    articles = web.ingest_articles(spark.createDataFrame(rows, "page_id long, url string, html string"), scratch)
    assert {(r.page_id, r.title, r.n_links) for r in articles.collect()} == {(1, "A & Co", 1), (2, None, 2), (3, None, 0)}
    links = {tuple(r) for r in spark.read.parquet(f"{scratch}/links").collect()}
    assert links == {(1, 2), (2, 3), (2, 4)}
    assert [r.page_id for r in spark.read.parquet(f"{scratch}/without_html").collect()] == [4]


def test_articles_follow_the_single_page_jobs(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    articles = {r.page_id: r for r in web.run_articles_ingest(spark, base).collect()}
    pages = spark.read.parquet(f"{base}/wiki_pages.parquet").where("html is not null")
    rows = pages.collect()
    by_url = {r.url: r.page_id for r in spark.read.parquet(f"{base}/wiki_pages.parquet").collect()}
    assert set(articles) == {r.page_id for r in rows}
    for row in rows:
        hrefs = (unescape(h) for h in re.findall(r'<a [^>]*href="([^"]*)"', row.html))
        linked = {by_url.get(web.WIKI + re.split("[#?]", href)[0]) for href in hrefs} - {None, row.page_id}
        assert articles[row.page_id].n_links == len(linked)
    singles = {
        "title": web.html_titles(pages), "headings": web.html_headings(pages),
        "facts": web.html_key_values(pages).withColumnRenamed("pairs", "facts"),
        "native_name": web.html_infobox_field(pages).withColumnRenamed("value", "native_name"),
    }
    for name, single in singles.items():
        assert {r.page_id: r[name] for r in single.collect()} == {i: r[name] for i, r in articles.items()}


def test_article_ranks_match_dense_solution(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    ranks = web.run_articles_link_rank(spark, base).collect()
    pages = spark.read.parquet(f"{base}/wiki_pages.parquet")
    place = {r.page_id: i for i, r in enumerate(pages.select("page_id").collect())}
    hrefs = pages.where("html is not null").select("page_id", web._hrefs("html").alias("hrefs"))
    links = {(place[r.source], place[r.target]) for r in web.resolve_links(hrefs, pages).collect()}
    expected = solve(len(place), links)
    assert [r.rank for r in ranks] == pytest.approx([expected[place[r.page_id]] for r in ranks], rel=1e-3)
    assert [r.rank for r in ranks] == sorted((r.rank for r in ranks), reverse=True)
