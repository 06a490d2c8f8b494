"""Licence notices in texts, found by patience alignment with templates.

Words that occur once in both the text and the template are anchors; the longest run of anchors
in the same order is kept, and the gaps between them are aligned in the same way.  The share of
the template's words that find a partner is its coverage.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.base import per_batch
from quarry.sources import read_table

WORD = re.compile(rb"[a-z0-9]+")
#: Share of a template's words that a notice must hold, and of the notice's words that must be in
#: the template; short templates must match in full.
COVERAGE = 0.9

#: Wording that names or grants a licence, by SPDX identifier.
TEMPLATES = [
    ("Apache-2.0", "under the Apache License, Version 2.0"),
    ("BSD-3-Clause", "under the BSD 3-Clause License"),
    ("CC-BY-4.0", "under CC BY 4.0"),
    ("CC-BY-NC-4.0", "under CC BY-NC 4.0"),
    ("GPL-3.0", "under the GNU General Public License, version 3"),
    ("MIT", "under the MIT License"),
    # The bare name also stands for the institute, so it needs a word of licensing before it.
    *(("MIT", f"{verb} under MIT") for verb in ("licensed", "licenced", "released", "distributed", "available")),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the \"Software\"), to deal in the Software without restriction",
    ),
    ("MPL-2.0", "subject to the terms of the Mozilla Public License, v. 2.0"),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    (
        "Zlib",
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held "
        "liable for any damages arising from the use of this software",
    ),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
]
#: Names of licences as they stand after "under the".
NAMES = {
    "AGPL-3.0": ("GNU Affero General Public License, version 3", "GNU AGPL v3", "AGPL-3.0", "AGPLv3"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache-2.0", "Apache License v2.0"),
    "BSD-2-Clause": ("BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License", "BSD-2-Clause"),
    "BSD-3-Clause": ("BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License", "BSD-3-Clause"),
    "BSL-1.0": ("Boost Software License, Version 1.0", "Boost Software License 1.0", "BSL-1.0"),
    "CC0-1.0": ("CC0 1.0", "CC0 1.0 Universal"),
    "EPL-2.0": ("Eclipse Public License 2.0", "Eclipse Public License v2.0", "Eclipse Public License, Version 2.0", "EPL-2.0"),
    "GPL-2.0": ("GNU General Public License, version 2", "GNU GPL v2", "GNU GPLv2", "GPL-2.0", "GPLv2"),
    "GPL-3.0": ("GNU General Public License, version 3", "GNU General Public License v3.0", "GNU GPL v3", "GNU GPLv3", "GPL-3.0", "GPLv3"),
    "ISC": ("ISC License",),
    "LGPL-2.1": ("GNU Lesser General Public License, version 2.1", "GNU LGPL v2.1", "LGPL-2.1", "LGPLv2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3", "GNU LGPL v3", "LGPL-3.0", "LGPLv3"),
    "MIT": ("MIT License", "MIT licence"),
    "MPL-2.0": ("Mozilla Public License 2.0", "Mozilla Public License, Version 2.0", "MPL-2.0", "MPL 2.0"),
    "Unlicense": ("Unlicense",),
    "Zlib": ("zlib License",),
}
#: Creative Commons licences by what their names add to "BY".
CREATIVE = {"": "", "-SA": "-ShareAlike", "-ND": "-NoDerivatives", "-NC": "-NonCommercial", "-NC-SA": "-NonCommercial-ShareAlike",
            "-NC-ND": "-NonCommercial-NoDerivatives"}
for _short, _long in CREATIVE.items():
    for _version, _port in (("4.0", "International"), ("3.0", "Unported")):
        _name = f"Creative Commons Attribution{_long} {_version}"
        NAMES[f"CC-BY{_short}-{_version}"] = (f"CC BY{_short} {_version}", _name, f"{_name} {_port} License")
#: The GNU licences' header for source files.
GNU_HEADER = (
    "{0} is free software: you can redistribute it and/or modify it under the terms of the GNU {1}General Public License as "
    "published by the Free Software Foundation, either version {2} of the License, or (at your option) any later version"
)
GNU = {"GPL-2.0": ("", "2"), "GPL-3.0": ("", "3"), "LGPL-2.1": ("Lesser ", "2.1"), "LGPL-3.0": ("Lesser ", "3"), "AGPL-3.0": ("Affero ", "3")}


def all_templates() -> list[tuple[str, str]]:
    """Short wordings, headers and the full texts up to the end of their terms."""
    found = dict.fromkeys(TEMPLATES)
    for licence, names in NAMES.items():
        found |= dict.fromkeys((licence, f"{lead} {name}") for name in names for lead in ("under the", "under", "under a", "or the"))
        found[licence, f"SPDX-License-Identifier: {licence}"] = None
    for licence, (kind, version) in GNU.items():
        found |= dict.fromkeys((licence, GNU_HEADER.format(what, kind, version)) for what in ("This program", "This library"))
    for path in sorted((Path(__file__).parent / "licence_texts").glob("*.txt")):
        found[path.stem, path.read_text().split("END OF TERMS AND CONDITIONS")[0]] = None
    return list(found)


def in_turn(text: list, template: list) -> list[tuple[int, int]]:
    """Each word of the template with the next equal one of the text."""
    pairs, i = [], 0
    for j, word in enumerate(template):
        if word in text[i:]:
            i = text.index(word, i) + 1
            pairs.append((i - 1, j))
    return pairs


def align(text: list, template: list, backwards: bool = False) -> list[tuple[int, int]]:
    """Pairs of places (in the text, in the template) with equal words, both ascending.  Where no
    word is an anchor, words take the equal ones nearest to the next anchor, or after the last
    anchor to that."""
    in_text, in_template = Counter(text), Counter(template)
    place = {word: j for j, word in enumerate(template)}
    anchors = [(i, place[w]) for i, w in enumerate(text) if in_text[w] == 1 and in_template[w] == 1]
    if not anchors and backwards:
        return [(len(text) - 1 - i, len(template) - 1 - j) for i, j in reversed(in_turn(text[::-1], template[::-1]))]
    if not anchors:
        return in_turn(text, template)
    ends, last, before = [], [], []
    for k, (_, j) in enumerate(anchors):
        at = bisect_left(ends, j)
        before.append(last[at - 1] if at else None)
        ends[at : at + 1], last[at : at + 1] = [j], [k]
    chain, k = [], last[-1]
    while k is not None:
        chain.append(anchors[k])
        k = before[k]
    pairs, i, j = [], 0, 0
    for a, b in [*reversed(chain), (len(text), len(template))]:
        if i < a and j < b:
            pairs += [(i + x, j + y) for x, y in align(text[i:a], template[j:b], backwards or a < len(text))]
        if a < len(text):
            pairs.append((a, b))
        i, j = a + 1, b + 1
    return pairs


class Scanner:
    """Templates prepared for scanning texts of any length."""

    def __init__(self, templates: list[tuple[str, str]], coverage: float = COVERAGE):
        self.coverage = coverage
        self.templates = [(name, WORD.findall(text.lower().encode())) for name, text in templates]
        self.ids = {word: i + 1 for i, word in enumerate(sorted({w for _, words in self.templates for w in words}))}
        self.members = [np.isin(np.arange(len(self.ids) + 1), [self.ids[w] for w in words]) for _, words in self.templates]
        self.counts = np.zeros((len(self.ids) + 1, len(self.templates)), dtype=np.int32)
        for column, (_, words) in zip(self.counts.T, self.templates):
            np.add.at(column, [self.ids[w] for w in words], 1)
        self.least = np.array([coverage * len(words) for _, words in self.templates]) - 1e-3

    def scan(self, text: bytes | None) -> list[tuple[str, float, int, int]]:
        """(licence, coverage, first byte, end byte) of every notice.  Windows twice as long as a
        template overlap by half, so a notice without insertions lies whole in one of them.  Of
        notices that overlap, the one with the most words in common counts, less those that differ."""
        text = (text or b"").lower()
        words = WORD.findall(text)
        ids = np.fromiter((self.ids.get(w, 0) for w in words), dtype=np.int32, count=len(words))
        found, spans = [], None
        for k in np.flatnonzero(self.counts[np.unique(ids)].sum(axis=0) >= self.least):
            (name, template), member = self.templates[k], self.members[k]
            size = len(template)
            held = np.concatenate([[0], np.cumsum(member[ids])])
            starts = np.arange(0, max(len(words), 1), size)
            full = held[np.minimum(starts + 2 * size, len(words))] - held[starts.clip(max=len(words))] >= self.coverage * size
            for start in starts[full].tolist():
                pairs = align(words[start : start + 2 * size], template)
                if pairs and len(pairs) >= self.coverage * max(size, pairs[-1][0] - pairs[0][0] + 1):
                    spans = spans or [m.span() for m in WORD.finditer(text)]
                    first, last = start + pairs[0][0], start + pairs[-1][0]
                    differ = size + last - first + 1 - 2 * len(pairs)
                    found.append((len(pairs) - differ, name, len(pairs) / size, spans[first][0], spans[last][1]))
        kept = []
        for _, name, share, a, b in sorted(found, key=lambda x: (-x[0], x[3], x[1])):
            if all(b <= start or end <= a for _, _, start, end in kept):
                kept.append((name, share, a, b))
        return sorted(kept)


def find_licences(docs: DataFrame, templates: list[tuple[str, str]] | None = None) -> DataFrame:
    """One row per document with its licence notices: name, coverage and place in bytes.  A NULL
    or empty text has none."""
    scanner = Scanner(templates or all_templates())

    def run(columns: list[list]) -> dict[str, list]:
        names = ("licence", "coverage", "start", "end")
        return {"doc_id": columns[0], "notices": [[dict(zip(names, x)) for x in scanner.scan(text)] for text in columns[1]]}

    named = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    notice = "struct<licence:string,coverage:double,start:long,end:long>"
    return per_batch(named, ["doc_id", "text"], run, f"doc_id long, notices array<{notice}>")


def run_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in all documents of ``folder``."""
    return find_licences(read_table(spark, folder, "documents"))
