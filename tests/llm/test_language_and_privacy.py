"""Languages, surrogates and licence names.  All texts and personal data are made up for the test."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from quarry.llm import language, licences, surrogates

SCHEMA = "doc_id long, text string, lang string"
WORDS = {"en": "the house and garden with water they think about", "de": "das haus und der garten mit wasser sie denken über"}


def sentences(n: int) -> list[tuple]:
    rng = random.Random(3)
    langs = [("en", "de")[i % 2] for i in range(n)]
    return [(i, " ".join(rng.choices(WORDS[lang].split(), k=30)), lang) for i, lang in enumerate(langs)]


def test_languages_of_held_out_and_mixed_texts(spark):
    rows = sentences(60)
    both = f"{WORDS['en']} " * 12 + f"{WORDS['de']} " * 12
    odd = [(100, None, None), (101, "", "en"), (102, "½ ² 12 ___", None), (103, both, None), (104, "word" * 50_000, None)]
    found = {r.doc_id: r for r in language.identify_held_out(spark.createDataFrame(rows + odd, SCHEMA)).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in rows)
    assert {found[i].lang_pred for i in (100, 101, 102)} == {"und"} and found[102].score == 0
    assert set(found[103].languages) == {"en", "de"} and found[103].score == pytest.approx(0.5, abs=0.1)
    assert all(0 <= r.score <= 1 for r in found.values())


def test_unlabelled_corpora_stay(spark):
    rows = [(i, text, None) for i, text, _ in sentences(20)] + [(50, "12 ½", None), (51, None, None)]
    assert language.keep_identified(spark.createDataFrame(rows, SCHEMA)).count() == 20
    assert language.keep_identified(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("secret", ["密码密码密码", "пароль9", "éèüß1", "x", "٣٤٥", "ab", "Ωμέγα7"])
def test_no_value_stays_and_none_collide(secret):
    for key in (b"a", b"b", b"c"):
        changed = surrogates.permuted(secret, key)
        assert changed != secret and len(changed) == len(secret)
        assert [c.isupper() for c in changed] == [c.isupper() for c in secret]
    two = [a + b for a in "abcdefghij" for b in "0123456789"]
    assert len({surrogates.permuted(v, b"k") for v in two}) == 100 and not any(surrogates.permuted(v, b"k") == v for v in two)


def test_long_secrets_are_replaced_whole():
    value = "s3cret" * 2000
    body = "\n".join("MIIEabc123" * 6 for _ in range(400))
    text = f"password={value} and -----BEGIN PRIVATE KEY-----\n{body}\n-----END PRIVATE KEY----- end"
    changed, n = surrogates.replace_all(text, b"key")
    assert n == 2 and len(changed) == len(text) and changed.endswith(" end")
    assert "s3cret" not in changed and "MIIEabc123" not in changed


def test_surnames_alone_follow_the_full_name():
    changed, n = surrogates.replace_all("James Smith wrote. Smith agreed with Smithson.", b"key")
    given, family = changed.split(" ")[:2]
    assert n == 2 and given != "James" and changed == f"{given} {family} wrote. {family} agreed with Smithson."


def test_surrogates_need_a_key_and_keep_one_count_column(spark):
    docs = spark.createDataFrame([(1, "mail a.b@example.com", "en")], SCHEMA).selectExpr("*", "'x' as n_replaced")
    assert surrogates.with_surrogates(docs, "key", "n_replaced").first().n_replaced == 1
    with pytest.raises(ValueError):
        surrogates.with_surrogates(docs, "")


def test_licence_names_need_licensing_words():
    scanner = licences.Scanner(licences.all_templates())
    for text in ("She taught at Stanford or the MIT for years", "work done under MIT engineers", "students under the MIT roof"):
        assert not scanner.scan(text.encode())
    for text in ("This code is licensed under MIT.", "released under the MIT license", "SPDX-License-Identifier: MIT"):
        assert [x[0] for x in scanner.scan(text.encode())] == ["MIT"], text


def test_whole_pipeline(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    rows = sentences(40)
    rows += [(50, rows[0][1].upper(), "en"), (51, "  12 34 ", None), (52, None, None), (53, "write to a.b@example.com", "en")]
    docs = spark.createDataFrame(rows, SCHEMA)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.columns == ["doc_id", "text", "lang"]
    kept = {r.doc_id: r.text for r in docs.collect()}
    assert set(kept) == set(range(1, 40)) | {50, 53} and "a.b@example.com" not in kept[53]
    assert {r.doc_id for r in corpus_pipeline.pack(spark, docs, "").collect()} == set(kept)
