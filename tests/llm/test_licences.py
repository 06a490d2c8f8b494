"""Licence notices in texts made up for the test."""

from __future__ import annotations

from pathlib import Path

import pytest

from quarry.llm import licences


def test_alignment_goes_through_gaps():
    text, template = "x a b c b d y".split(), "a b c b d".split()
    assert licences.align(text, template) == [(1, 0), (2, 1), (3, 2), (4, 3), (5, 4)]
    assert licences.align("c a b".split(), "a b c".split()) == [(1, 0), (2, 1)]
    assert licences.align([], template) == [] == licences.align(text, [])


def test_notices_are_found_wherever_they_are(spark):
    filler = "the work under review is public and general " * 30
    texts = [
        "Released under the MIT License.",
        filler + "Licensed under the Apache\nLicense, Version 2.0. " + filler + "Licensed under CC BY-NC 4.0.",
        "under the MIT License. under the MIT License.",
        filler, "Released under the Example License.", "", None,
    ]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, notices string")
    found = {r.doc_id: r.notices for r in licences.find_licences(docs).collect()}
    names = {i: {n.licence for n in notices} for i, notices in found.items()}
    assert names == {0: {"MIT"}, 1: {"Apache-2.0", "CC-BY-NC-4.0"}, 2: {"MIT"}, 3: set(), 4: set(), 5: set(), 6: set()}
    notice = found[0][0]
    assert texts[0][notice.start : notice.end] == "under the MIT License"
    assert licences.find_licences(docs.limit(0)).count() == 0


@pytest.mark.parametrize(
    ("text", "names"),
    [
        ("Licensed under the MIT License or under the Apache License, Version 2.0", ["Apache-2.0", "MIT"]),
        ("Released under the Apache License 2.0.", ["Apache-2.0"]),
        (licences.GNU_HEADER.format("This tool", "", "3"), ["GPL-3.0"]),
        (licences.GNU_HEADER.format("This program", "Lesser ", "2.1"), ["LGPL-2.1"]),
        (licences.GNU_HEADER.format("This program", "Affero ", "3"), ["AGPL-3.0"]),
        ("This work is licensed under CC BY-SA 4.0.", ["CC-BY-SA-4.0"]),
        ("SPDX-License-Identifier: ISC", ["ISC"]),
    ],
)
def test_common_notices(text, names):
    assert [n for n, *_ in licences.Scanner(licences.all_templates()).scan(text.encode())] == names


def test_full_texts_are_told_apart():
    scanner = licences.Scanner(licences.all_templates())
    for path in (Path(licences.__file__).parent / "licence_texts").glob("*.txt"):
        assert path.stem in {n for n, share, *_ in scanner.scan(path.read_bytes()) if share == 1}, path.stem
