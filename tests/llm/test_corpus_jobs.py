"""Corpus jobs on small rows made up for the test, against brute force."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quarry.llm import exact_dedup, near_dedup, neighbours, packing, surrogates

SCHEMA = "doc_id long, text string, digest string"


def words(n: int, seed: int) -> list[str]:
    return [f"w{x}" for x in np.random.default_rng(seed).integers(0, 10_000, n)]


def test_exact_copies_ignore_ascii_case_only(spark):
    rows = [(1, "Abc", "x"), (2, "aBC", "x"), (3, "É", "x"), (4, "é", "x"), (5, None, "x"), (6, "", "x")]
    found = {r.doc_id: r for r in exact_dedup.find_copies(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {i: r.keep_id for i, r in found.items()} == {1: 2, 2: 2, 3: 3, 4: 4, 5: 6, 6: 6}
    assert found[1].text_sha256 == hashlib.sha256(b"abc").hexdigest()
    assert exact_dedup.drop_copies(spark.createDataFrame(rows, SCHEMA)).count() == 4


def test_near_copies_link_through_others(spark):
    base = words(200, 1)
    first, second = base.copy(), base.copy()
    first[20] = first[60] = "changed"
    second[120] = second[160] = second[190] = "changed"
    rows = [(1, " ".join(first)), (2, " ".join(base)), (3, " ".join(second)), (4, " ".join(words(200, 2))), (5, None), (6, "one two")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    found = {r.doc_id: r.component_id for r in near_dedup.find_near_copies(docs).collect()}
    assert found == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6}


def test_pipeline_drops_copies_with_an_added_block_only(spark):
    base = [f"w{i}" for i in range(1200)]
    scattered = [f"v{i}" for i in range(1000)]
    edited = ["changed" if i % 40 == 0 else word for i, word in enumerate(scattered)]
    rows = [" ".join(x) for x in (base[:1000], base, scattered, edited)]
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(rows)], SCHEMA)
    assert {r.doc_id for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()} == {0, 2, 3}
    assert {r.component_id for r in near_dedup.find_near_copies(docs.where("doc_id < 2")).collect()} == {0, 1}


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.find_copies(empty).count() == 0
    assert near_dedup.find_near_copies(empty).count() == 0
    assert surrogates.with_surrogates(empty, "key").count() == 0


def test_neighbours_match_brute_force(spark):
    rows = np.random.default_rng(3).normal(size=(300, 16))
    table = spark.createDataFrame([(i, [float(x) for x in row]) for i, row in enumerate(rows)], "vec_id long, embedding array<double>")
    odd = spark.createDataFrame([(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16)], table.schema)
    found = neighbours.nearest(table.union(odd), F.col("vec_id") % 20 == 0, k=5).collect()
    right = 0
    for query in range(0, 300, 20):
        near = [int(i) for i in np.argsort(-(rows @ rows[query])) if i != query][:5]
        right += len({r.vec_id for r in found if r.query_id == query} & set(near))
    assert len(found) == 75 and right >= 0.9 * 75


@pytest.mark.parametrize("value", ["4041894974608795", "4041-8949-7460-8795"])
def test_card_surrogates_keep_format(value):
    changed, n = surrogates.replace_all(f"x {value} y {value}", b"key")
    one, other = changed[2 : 2 + len(value)], changed[-len(value) :]
    assert n == 2 and one == other != value
    assert surrogates.luhn(one) == surrogates.luhn(value)


def test_surrogates_stay_distinct():
    values = [f"42.14.{a}.{b}" for a in range(100, 200) for b in range(10, 30)]
    assert len({surrogates.surrogate("address", v, b"key") for v in values}) == len(values)


def test_plan_places_every_piece_once():
    counts = np.zeros(101, dtype=np.int64)
    counts[[100, 70, 30, 55, 50, 45, 7]] = [3, 4, 5, 2, 3, 1, 40]
    bins = packing.plan(counts, 100)
    placed = np.zeros(101, dtype=np.int64)
    for each in bins:
        assert sum(each.lengths) <= 100
        for length in each.lengths:
            placed[length] += each.copies
    assert (placed == counts).all()


# All values are made up for the test or are the published examples of their format.
@pytest.mark.parametrize(
    ("kind", "value"),
    [
        ("phone", "555-123-4567"), ("phone", "+49 30 1234567"), ("phone", "+1 (555) 123-4567"), ("phone", "01 23 45 67 89"),
        ("card", "378282246310005"), ("card", "3056 930902 5904"), ("iban", "DE89 3704 0044 0532 0130 00"),
        ("iban", "GB82WEST12345698765432"), ("social_security", "219-09-9999"), ("insurance", "AB 12 34 56 C"),
        ("identity", "12345678Z"), ("identity", "X1234567L"), ("register", "2 55 08 14 168 025 38"), ("tax", "86095742719"),
        ("address6", "2001:db8:85a3::8a2e:370:7334"), ("access_key", "ghp_madeup0madeup0madeup0madeup0made"),
    ],
)
def test_values_of_every_kind_are_replaced_by_valid_ones(kind, value):
    changed, n = surrogates.replace_all(f"see {value}, please", b"key")
    assert n == 1 and value not in changed and changed.startswith("see ") and changed.endswith(", please")
    assert [(k, changed[a:b]) for k, a, b in surrogates.find_values(changed)] == [(kind, changed[4:-8])]


# The secrets are made up for the test.
@pytest.mark.parametrize("before", ['token="', "api_key=", "password: ", '{"client_secret": "', "password="])
def test_secrets_are_replaced_after_their_names(before):
    changed, n = surrogates.replace_all(f'{before}madeup12345" end', b"key")
    assert n == 1 and changed.startswith(before) and "madeup12345" not in changed


@pytest.mark.parametrize("text", ["at 12:30:45 on 2024-01-02", "01.02.2024", "std::sort a::b", "1700000000000", "DE88370400440532013000"])
def test_other_numbers_stay(text):
    assert surrogates.replace_all(text, b"key")[0] == text
