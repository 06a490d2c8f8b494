"""Table operators on small made-up frames, checked against pandas or brute force."""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quarry.operators import clean, rank, relate


def test_filters_and_nulls(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "k int, v string")
    assert {r.k for r in clean.filter_isin(df, "v", ["a"], negate=True).collect()} == {2, 3}
    assert {r.k for r in clean.filter_isin(df, "v", ["a"]).collect()} == {1}
    assert {r.k for r in clean.filter_vs_global(df, "k", "<", "avg").collect()} == {1}
    masked = clean.mask_cells(df, ["k"], lambda c: c > 1).orderBy("v").collect()
    assert [r.k for r in masked] == [3, None, 2]
    assert clean.drop_nulls(df).count() == 2
    assert clean.fill_nulls(df, "z").where("v = 'z'").count() == 1


def test_dedupe_first_keeps_earliest(spark):
    df = spark.createDataFrame([("x", 2, "late"), ("x", 1, "early"), ("y", 5, "only")], "k string, t int, v string")
    out = {r.k: r.v for r in clean.dedupe_first(df, ["k"], ["t"]).collect()}
    assert out == {"x": "early", "y": "only"}


def test_sample_n_is_repeatable_and_exact(spark):
    df = spark.range(100).withColumnRenamed("id", "k")
    a = [r.k for r in clean.sample_n(df, 10, "k", "7").collect()]
    b = [r.k for r in clean.sample_n(df, 10, "k", "7").collect()]
    assert a == b and len(set(a)) == 10
    assert clean.sample_n(df, 1000, "k").count() == 100


def test_head_tail_and_slice(spark):
    df = spark.createDataFrame([(i,) for i in [5, 3, 9, 1, 7]], "x int")
    assert [r.x for r in rank.head_tail(df, 2, ["x"]).collect()] == [1, 3]
    assert [r.x for r in rank.head_tail(df, 2, ["x"], from_end=True).collect()] == [7, 9]
    assert [r.x for r in rank.slice_rows(df, 1, -1, ["x"]).collect()] == [3, 5, 7]


def test_argmax_and_group_stats(spark):
    df = spark.createDataFrame([("a", 3, "p"), ("a", 3, "o"), ("a", 1, "z"), ("b", None, "q"), (None, 2, "n")], "g string, s int, name string")
    best = {r.g: (r.name, r.s) for r in rank.argmax_one(df.where("s is not null"), ["g"], "s", ["name"], ["name", "s"]).collect()}
    assert best == {"a": ("o", 3), None: ("n", 2)}
    ties = sorted(r.name for r in rank.argmax_ties(df, ["g"], "s").collect())
    assert ties == ["n", "o", "p"]
    with_n = {r.name: r.n for r in rank.with_group_stat(df, ["g"], {"n": F.count("*")}).collect()}
    assert with_n == {"p": 3, "o": 3, "z": 3, "q": 1, "n": 1}


def test_pairs_match_brute_force(spark):
    groups = {"m1": ["a", "b", "c", "a"], "m2": ["b", "c"], "m3": ["d"], "m4": []}
    long = spark.createDataFrame([(g, m) for g, ms in groups.items() for m in ms], "g string, m string")
    got = sorted((r.g, r.a, r.b) for r in relate.cooccurring_pairs(long, "g", "m").collect())
    expected = sorted((g, a, b) for g, ms in groups.items() for a, b in itertools.combinations(sorted(set(ms)), 2))
    assert got == expected
    arr = spark.createDataFrame([(g, ms) for g, ms in groups.items()], "g string, ms array<string>")
    got2 = sorted((r.g, r.p.a, r.p.b) for r in arr.select("g", F.explode(relate.array_pairs("ms")).alias("p")).collect())
    assert got2 == expected


def test_opposing_pairs(spark):
    df = spark.createDataFrame(
        [("m", "r", "1", "9", 5), ("m", "r", "0", "10", 1), ("m", "r", "1", "8", 2), ("m", "s", "0", "7", 0)],
        "match string, role string, side string, p string, score int",
    )
    got = sorted((r.p_1, r.p_2) for r in relate.opposing_pairs(df, ["match", "role"], "side", "p", ["score"]).collect())
    # Text order: "9" > "8" > "10".
    assert got == [("8", "10"), ("9", "10")]


def test_joins_and_groups(spark):
    left = spark.createDataFrame([(1, "a"), (2, "b"), (None, "n")], "k int, lv string")
    right = spark.createDataFrame([(1, "x"), (3, "y"), (None, "m")], "k int, rv string")
    assert relate.join_inner(left, right, "k").count() == 1
    assert relate.join_inner(left, right, "k", null_safe=True).count() == 2
    assert relate.join_left(left, right, "k").count() == 3
    assert relate.join_right(left, right, "k").count() == 3
    assert relate.join_full(left, right, "k").count() == 5
    passing = relate.filter_groups(left.unionByName(left), ["k"], F.count("*") >= 2)
    assert passing.count() == 4


@pytest.mark.parametrize("block_size", [1, 7, 1000])
def test_pairs_of_large_groups_meet_once(spark, block_size):
    rows = [("big", f"m{i:03}") for i in range(60)] + [("small", "x"), ("small", "y"), ("small", "y"), ("small", None), (None, "x"), (None, "y")]
    got = [tuple(r) for r in relate.cooccurring_pairs(spark.createDataFrame(rows, "g string, m string"), "g", "m", block_size).collect()]
    expected = {("big", f"m{i:03}", f"m{j:03}") for i in range(60) for j in range(i + 1, 60)} | {("small", "x", "y")}
    assert len(got) == len(expected) and set(got) == expected


def test_one_invoice_with_very_many_items(spark):
    """An invoice of 10,000 items, made up for the test: all 49,995,000 pairs, no task with more than a few blocks."""
    members = spark.range(10_000).select(F.lit("i").alias("g"), F.format_string("%05d", "id").alias("m"))
    pairs = relate.cooccurring_pairs(members, "g", "m")
    per_task = [r["count"] for r in pairs.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(per_task) == 10_000 * 9_999 // 2 and max(per_task) < 0.6 * sum(per_task)


def test_row_numbers_slices_and_rows_side_by_side(spark):
    # Made-up rows in no order, a third of them tied, over several ranges.
    df = spark.range(3000).select((F.col("id") * 7919 % 3001).alias("x"), F.col("id").alias("n")).withColumn("x", F.greatest("x", F.lit(1000)))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered = rank.with_row_numbers(df, [F.desc("x")])
        rows = sorted(numbered.collect(), key=lambda r: r.row_no)
        assert numbered.select(F.spark_partition_id()).distinct().count() > 1
        assert [r.row_no for r in rows] == list(range(3000)) and len({r.n for r in rows}) == 3000
        assert [r.x for r in rows] == sorted((r.x for r in rows), reverse=True)
        values = sorted(r.x for r in rows)
        for start, stop in ((0, 5), (1500, 1600), (2990, None), (-10, None), (100, -2800), (2999, 9999), (5, 5)):
            assert [r.x for r in rank.slice_rows(df, start, stop, ["x"]).collect()] == values[start:stop]
        other = spark.range(10, 13).select((-F.col("id")).alias("m"))
        beside = relate.concat_columns(df.where("n < 5"), other, order_by=(["n"], ["m"]))
        assert {(r.n, r.m) for r in beside.collect()} == {(0, -12), (1, -11), (2, -10), (3, None), (4, None)}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
