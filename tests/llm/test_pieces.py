"""Encoding into pieces: the ids of the SentencePiece library and exact round trips."""

from __future__ import annotations

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from quarry.llm import pieces
from quarry.sources import read_table

# Texts made up for the test.
TEXTS = [
    "the cat sat", "", None, " ", "  two  spaces\n\ttab ", " été 猫 \U0001f600", "the cat sat", "<s> </s> <0x0A> <unk>",
    "https://www.example.com/international/organization?id=straightforward#ational", "a two",
    "今天天气很好，我们去公园散步。ゼロから学ぶ日本語", "def f(x):\n        return {'IllegalArgument': x}\r\n\x00​",
    *("x" * n for n in (15, 63, 64, 65, 100, 5000)), *(" " * n for n in (10, 11, 15, 16, 17, 31, 70)), "=" * 300 + "-" * 130,
]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=pieces.default_vocabulary())


def test_ids_are_those_of_the_library_and_come_back(spark, library):
    rng = random.Random(5)
    mixed = ["".join(rng.choice(["a", "e", "in", "th", "er", " ", "  ", "s", "ation", "."]) for _ in range(200)) for _ in range(60)]
    texts = [*TEXTS, *mixed]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    path = pieces.default_vocabulary()
    encoded = pieces.written(pieces.encode(docs, path), "encoded")
    assert {r.doc_id: r.ids for r in encoded.collect()} == {i: library.encode(t or "") for i, t in enumerate(texts)}
    assert {r.doc_id: r.text for r in pieces.decode(encoded, path).collect()} == {i: t or "" for i, t in enumerate(texts)}


def test_the_mark_for_spaces_reads_as_a_space(spark, library):
    docs = spark.createDataFrame([(1, "a▁b ▁"), (None, "▁")], "doc_id long, text string")
    path = pieces.default_vocabulary()
    encoded = pieces.encode(docs, path)
    assert {r.doc_id: r.ids for r in encoded.collect()} == {1: library.encode("a▁b ▁"), None: library.encode("▁")}
    assert {r.doc_id: r.text for r in pieces.decode(encoded, path).collect()} == {1: "a b  ", None: " "}


def test_whole_documents(spark, library, data_root):
    docs = read_table(spark, os.path.join(data_root, "sf0.001"), "documents").select("doc_id", "text")
    texts = {r.doc_id: r.text for r in docs.collect()}
    found = {r.doc_id: r.ids for r in pieces.encode(docs, pieces.default_vocabulary()).collect()}
    assert found == {i: library.encode(t or "") for i, t in texts.items()}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pieces.encode(docs, pieces.default_vocabulary()).count() == 0


def test_texts_are_encoded_where_they_are_read(spark):
    docs = spark.createDataFrame([(1, "a text of the test")], "doc_id long, text string")
    encoded = pieces.encode(docs, pieces.default_vocabulary())
    plan = encoded._jdf.queryExecution().executedPlan().toString()
    assert not any(step in plan for step in ("Exchange", "Scan parquet", "CoGroups"))
