"""The per-word stemmer, the HTML extractor and the column functions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarry.functions import html as H
from quarry.functions import porter
from quarry.functions.scalars import (
    epoch_to_ntz,
    first_digit_run,
    int_numeral,
    parse_ntz,
    parse_number,
    parse_ratio,
    round_half_even_2,
)

# Final stems of the published algorithm for words from its examples.
PORTER_CASES = {
    "caresses": "caress", "ponies": "poni", "ties": "ti", "caress": "caress", "cats": "cat",
    "feed": "feed", "agreed": "agre", "plastered": "plaster", "bled": "bled", "motoring": "motor",
    "sing": "sing", "conflated": "conflat", "troubled": "troubl", "sized": "size", "hopping": "hop",
    "tanned": "tan", "falling": "fall", "hissing": "hiss", "fizzed": "fizz", "failing": "fail",
    "filing": "file", "happy": "happi", "sky": "sky", "relational": "relat", "conditional": "condit",
    "rational": "ration", "valenci": "valenc", "digitizer": "digit", "radicalli": "radic",
    "differentli": "differ", "vileli": "vile", "analogousli": "analog", "vietnamization": "vietnam",
    "predication": "predic", "operator": "oper", "feudalism": "feudal", "decisiveness": "decis",
    "hopefulness": "hope", "callousness": "callous", "formaliti": "formal", "sensitiviti": "sensit",
    "sensibiliti": "sensibl", "triplicate": "triplic", "formative": "form", "formalize": "formal",
    "electriciti": "electr", "electrical": "electr", "hopeful": "hope", "goodness": "good",
    "revival": "reviv", "allowance": "allow", "inference": "infer", "airliner": "airlin",
    "gyroscopic": "gyroscop", "adjustable": "adjust", "defensible": "defens", "irritant": "irrit",
    "replacement": "replac", "adjustment": "adjust", "dependent": "depend", "adoption": "adopt",
    "homologou": "homolog", "communism": "commun", "activate": "activ", "angulariti": "angular",
    "homologous": "homolog", "effective": "effect", "bowdlerize": "bowdler", "probate": "probat",
    "rate": "rate", "cease": "ceas", "controll": "control", "roll": "roll",
    "generalizations": "gener", "oscillators": "oscil",
}


@pytest.mark.parametrize("word,expected", sorted(PORTER_CASES.items()))
def test_porter_stem(word, expected):
    assert porter.stem(word) == expected


def test_porter_udf_matches_python(spark):
    from quarry.plans.text import porter_stem

    words = sorted(PORTER_CASES) + ["amendments", "authorization", "bills", "a", None]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    got = {r["w"]: r["s"] for r in df.select("w", porter_stem("w").alias("s")).collect()}
    assert got == {w: (porter.stem(w) if w is not None else None) for w in words}


# A made-up page with the messy markup the extractor must survive: an unclosed cell
# and row, spans, entities, a duplicate key and markup inside a script.
PAGE = """<html><head><TITLE>Fish &amp; Chips </title>
<script>var s = "<a href='/wiki/Hidden'>x</a></table>";</script></head>
<body><h2>Intro <span>First &lt;one&gt;</span><span>ignored</span></h2><h2>No span</h2>
<h2><b><span> Second</span></b></h2>
<a href="/wiki/A">a</a> <a href="https://x.org/wiki/B">b</a> <a name="n">c</a> <a href="/wiki/C&amp;D">d</a>
<table class="infobox vcard"><tr><th>Name</th></tr><tr><td>Born <i>Somewhere</i> <i>Else</i></td></tr></table>
<table class="toccolours"><tr><th>Key</th><th>Value</th></tr>
<tr><td>a</td><td>1  </td></tr><tr><td>b<b>c</b></td><td>2</td></tr><tr><td>a</td><td>3 </td></tr>
<tr><td>only one</td></tr></table>
<table><tr><th rowspan="2">R</th><th colspan="2">C</th><tr><td>x<td>y</table>
</body></html>"""


def test_html_extractors():
    root = H.parse(PAGE)
    assert H.title(root) == "Fish & Chips "
    assert H.hrefs(root) == ["/wiki/A", "https://x.org/wiki/B", "/wiki/C&D"]
    assert H.headings(root) == ["First <one>", " Second"]
    assert H.infobox_field(root) == "Somewhere"
    assert dict(H.key_values(root)) == {"a": "3", "bc": "2"}
    cells = [c for c in H.table_cells(root) if c[0] == 2]
    assert cells == [
        (2, 0, 0, True, "R"), (2, 1, 0, True, "R"), (2, 0, 1, True, "C"), (2, 0, 2, True, "C"),
        (2, 1, 1, False, "x"), (2, 1, 2, False, "y"),
    ]


def test_html_missing_parts():
    root = H.parse("<p>no title")
    assert H.title(root) is None
    assert H.infobox_field(root) is None
    assert H.key_values(root) == []
    assert H.headings(root) == []
    assert H.table_cells(root) == []


def test_web_jobs_on_pages(spark):
    from quarry.plans import web

    pages = spark.createDataFrame([(1, "u", PAGE), (2, "v", "<p>plain"), (3, "w", None)], "page_id long, url string, html string")
    titles = {r[0]: r[1] for r in web.html_titles(pages).collect()}
    assert titles == {1: "Fish & Chips ", 2: None, 3: None}
    links = {r[0]: r[1] for r in web.html_link_counts(pages).collect()}
    assert links == {1: 2, 2: 0, 3: 0}
    kv = {r[0]: r[1] for r in web.html_key_values(pages).collect()}
    assert kv[1] == {"a": "3", "bc": "2"} and kv[2] == {}
    assert web.html_tables(pages).where("page_id = 1").count() == len(H.table_cells(H.parse(PAGE)))


def test_scalars(spark):
    rows = [("12", "2.675", "1/4", "ab12345cd678901", 1404036548718, "1,234.5", "2020-02-03 09:26:51+00:00"),
            ("NA", "0.125", "3/0", "POST", 0, "x", "2020-02-30 09:26:51+00:00"),
            ("", "2.665", "a/b", None, -1500, None, "garbage"),
            ("-7", "1.005", None, "00001", 86399999, "-3", None)]
    df = spark.createDataFrame(rows, "n string, r string, h string, c string, ms long, money string, t string")
    num, den = parse_ratio("h")
    out = df.select(
        int_numeral("n").alias("n"),
        round_half_even_2(F.col("r").cast("double")).alias("r"),
        num.alias("a"), den.alias("b"),
        first_digit_run("c").alias("core"),
        epoch_to_ntz("ms", "ms").alias("ts"),
        parse_number("money").alias("money"),
        parse_ntz("t", r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\+00:00$").alias("t"),
    ).collect()
    assert [r["n"] for r in out] == [12, None, None, -7]
    # Rounding follows the exact binary value, like printf('%.2f').
    assert [r["r"] for r in out] == [float("%.2f" % float(x[1])) for x in rows]
    assert [(r["a"], r["b"]) for r in out] == [(1, 4), (3, 0), (None, None), (None, None)]
    assert [r["core"] for r in out] == ["12345", None, None, "00001"]
    assert out[0]["ts"] == dt.datetime(2014, 6, 29, 10, 9, 8, 718000)
    assert out[1]["ts"] == dt.datetime(1970, 1, 1)
    assert out[2]["ts"] == dt.datetime(1969, 12, 31, 23, 59, 58, 500000)
    assert out[3]["ts"] == dt.datetime(1970, 1, 1, 23, 59, 59, 999000)
    assert [r["money"] for r in out] == [1234.5, None, None, -3.0]
    assert [r["t"] for r in out] == [dt.datetime(2020, 2, 3, 9, 26, 51), None, None, None]
