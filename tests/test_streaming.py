"""Streaming jobs: results after all input has arrived equal the batch answers, and a
restart from the checkpoint after more files land neither loses nor double counts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from quarry.plans import hotels, text
from quarry.sources import readers
from quarry.streaming import jobs, keyed_table
from tests.compare import assert_same, duck


def _split(df, key, n, folder):
    """Write ``df`` as ``n`` files under ``folder`` (rows split on ``key``)."""
    paths = []
    for i in range(n):
        p = f"{folder}/part{i}"
        df.where(F.pmod(F.xxhash64(key), F.lit(n)) == i).coalesce(1).write.mode("overwrite").parquet(p)
        paths.append(p)
    return paths


def _land(spark, parts, source, upto):
    """Move the first ``upto`` prepared files into the watched source folder."""
    os.makedirs(source, exist_ok=True)
    for i, p in enumerate(parts[:upto]):
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                dst = f"{source}/file{i}.parquet"
                if not os.path.exists(dst):
                    os.link(f"{p}/{f}", dst)


def test_hotel_rating_stream_resumes(spark, data_root, scratch):
    base = os.path.join(data_root, "odd")
    reviews = readers.read_table(spark, base, "hotel_reviews")
    parts = _split(reviews, "id", 3, f"{scratch}/prepared")
    source = f"{scratch}/source"
    _land(spark, parts, source, 2)
    first = jobs.hotel_rating_stream(spark, source, f"{scratch}/t", f"{scratch}/ck", max_files_per_trigger=1)
    assert first.count() > 0
    _land(spark, parts, source, 3)
    final = jobs.hotel_rating_stream(spark, source, f"{scratch}/t", f"{scratch}/ck", max_files_per_trigger=1)
    sql = """SELECT offering_id, count(*) AS n_reviews, count(ratings_overall) AS n_rated, avg(ratings_overall) AS avg_rating
             FROM (SELECT DISTINCT * FROM hotel_reviews) GROUP BY 1"""
    assert_same(final, duck(base), sql)
    # Repeated ids arriving in a later file are not counted again.
    again = jobs.hotel_rating_stream(spark, source, f"{scratch}/t", f"{scratch}/ck")
    assert_same(again, duck(base), sql)


def test_review_upsert_batches(spark, data_root, scratch):
    base = os.path.join(data_root, "odd")
    reviews = readers.read_table(spark, base, "hotel_reviews")
    # Split on review date so copies of one id can land in different batches.
    parts = _split(reviews, "date", 4, f"{scratch}/prepared")
    source = f"{scratch}/source"
    _land(spark, parts, source, 1)
    jobs.review_upsert(spark, source, f"{scratch}/t", f"{scratch}/ck", max_files_per_trigger=1)
    _land(spark, parts, source, 4)
    out = jobs.review_upsert(spark, source, f"{scratch}/t", f"{scratch}/ck", max_files_per_trigger=1)
    assert_same(out, duck(base), "SELECT DISTINCT * FROM hotel_reviews")


def test_keyed_table_replay_is_idempotent(spark, scratch):
    a = spark.createDataFrame([(1, "x"), (2, "y")], "k int, v string")
    b = spark.createDataFrame([(2, "z"), (3, "w")], "k int, v string")
    keyed_table.write_batch(a, f"{scratch}/kt", 0)
    keyed_table.write_batch(b, f"{scratch}/kt", 1)
    keyed_table.write_batch(b, f"{scratch}/kt", 1)
    got = sorted(tuple(r) for r in keyed_table.read(spark, f"{scratch}/kt", ["k"]).collect())
    assert got == [(1, "x"), (2, "z"), (3, "w")]
    compacted = keyed_table.compact(spark, f"{scratch}/kt", ["k"], f"{scratch}/kt2")
    assert sorted(tuple(r) for r in compacted.collect()) == got


def test_tag_stream_counts_every_arrival(spark, data_root, scratch):
    base = os.path.join(data_root, "odd")
    lines = readers.read_table(spark, base, "post_lines")
    parts = _split(lines, "line", 2, f"{scratch}/prepared")
    source = f"{scratch}/source"
    _land(spark, parts, source, 2)
    # The same file landing twice under another name is counted twice.
    for f in os.listdir(parts[0]):
        if f.endswith(".parquet"):
            os.link(f"{parts[0]}/{f}", f"{source}/again.parquet")
    out = jobs.tag_daily_average_stream(spark, source, f"{scratch}/t", f"{scratch}/ck", max_files_per_trigger=1)
    doubled = lines.unionByName(spark.read.parquet(parts[0]))
    expected = text.tag_daily_average(doubled)
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, expected.collect()))


def test_windowed_stream_matches_batch(spark, data_root, scratch):
    base = os.path.join(data_root, "odd")
    out = jobs.run_hotel_rating_windowed_stream(spark, base)
    sql = """SELECT offering_id, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS n_reviews,
                    count(ratings_overall) AS n_rated, avg(ratings_overall) AS avg_rating
             FROM (SELECT DISTINCT * FROM hotel_reviews) GROUP BY 1, 2"""
    assert_same(out, duck(base), sql)


def test_streams_over_an_empty_folder(spark, scratch):
    source = f"{scratch}/empty"
    os.makedirs(source)
    out = jobs.hotel_rating_stream(spark, source, f"{scratch}/t", f"{scratch}/ck")
    assert out.count() == 0 and out.columns == ["offering_id", "n_reviews", "n_rated", "avg_rating"]


def test_state_partitions_leave_session_settings_alone(spark, data_root, scratch):
    base = os.path.join(data_root, "odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    out = jobs.hotel_rating_stream(spark, f"{base}/hotel_reviews.parquet", f"{scratch}/t", f"{scratch}/ck", state_partitions=2)
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    sql = """SELECT offering_id, count(*) AS n_reviews, count(ratings_overall) AS n_rated, avg(ratings_overall) AS avg_rating
             FROM (SELECT DISTINCT * FROM hotel_reviews) GROUP BY 1"""
    assert_same(out, duck(base), sql)
    assert jobs.state_partitions_for(spark, f"{base}/hotel_reviews.parquet") == 1
