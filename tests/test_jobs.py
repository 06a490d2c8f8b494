"""Batch jobs end to end: inputs written in their raw formats (JSON Lines, CSV, JSON
documents, text lines) into a fresh folder, outputs read back and compared with the
DataFrame analyses, plus round trips through every sink."""

from __future__ import annotations

import json
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from quarry.jobs.__main__ import build_parser, run
from quarry.plans import hotels, retail, retail_sql, text
from quarry.sources import readers
from tests.compare import assert_same, duck


def _tables(data_root):
    return os.path.join(data_root, "odd")


def test_text_jobs(spark, data_root, scratch):
    base = _tables(data_root)
    for table, job, fn in (
        ("bill_lines", text.stem_counts_job, text.run_stem_counts_by_group),
        ("bill_lines", text.top_stem_job, text.run_top_stem_per_length),
        ("post_lines", text.tag_average_job, text.run_tag_daily_average),
        ("ngram_lines", text.word_length_job, text.run_ngram_word_length),
    ):
        src = f"{scratch}/{table}.txt"
        readers.read_table(spark, base, table).select(F.col("line").alias("value")).write.mode("overwrite").text(src)
        out = f"{scratch}/{job.__name__}"
        job(spark, src, out)
        got = spark.read.text(out).count()
        assert got == fn(spark, base).count(), job.__name__
    years = open(f"{scratch}/word_length_job", encoding="utf-8").read().splitlines()
    first = text.run_ngram_word_length(spark, base).first()
    assert years[0].startswith(f"({first.year}, ")


def test_retail_documents_and_validation(spark, data_root, scratch):
    base = _tables(data_root)
    paths = {}
    for t in ("invoices", "invoice_lines", "stock_items"):
        # One JSON document per file: an array of records.
        recs = pq.read_table(os.path.join(base, f"{t}.parquet")).to_pylist()
        paths[t] = f"{scratch}/{t}.json"
        with open(paths[t], "w", encoding="utf-8") as fh:
            json.dump(recs, fh, default=lambda v: v.isoformat())
    inv, lines, items = retail.read_retail_documents(spark, paths["invoices"], paths["invoice_lines"], paths["stock_items"])
    assert inv.count() == readers.read_table(spark, base, "invoices").count()
    bad = retail.validate_lines_job(spark, inv, lines, items, f"{scratch}/pass", f"{scratch}/bad")
    good = spark.read.parquet(f"{scratch}/pass")
    assert bad.count() + good.count() == lines.count()
    assert bad.count() == retail.run_invoice_lines_validate(spark, base).count()
    args = build_parser().parse_args(["retail-dedupe", "--invoices", paths["invoices"], "--out", f"{scratch}/dedup"])
    deduped = run(args, spark)
    assert_same(deduped, duck(base), retail_sql.INVOICES_DEDUPE)


def test_csv_dates(spark, scratch):
    path = f"{scratch}/dates.csv"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("id,at\n1,2024-03-05 07:30\n2,not a date\n3,\n")
    df = readers.scan_csv(spark, path, dates={"at": "yyyy-MM-dd HH:mm"})
    got = {r.id: r.at for r in df.collect()}
    import datetime as dt

    assert got == {"1": dt.datetime(2024, 3, 5, 7, 30), "2": None, "3": None}
    assert dict(df.dtypes)["at"] == "timestamp_ntz"
