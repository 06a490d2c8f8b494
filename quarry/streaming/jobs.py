"""Structured Streaming jobs: running per-hotel ratings, per-hotel monthly ratings with
late data, per-player match totals, per-(date, tag) upvote means, and an idempotent
review upsert.

Every job reads its source as a file stream with a declared schema, keeps its
per-key state in Spark's state store (restored from the checkpoint on restart), and
writes the changed keys of each micro-batch into a keyed table
(:mod:`quarry.streaming.keyed_table`) whose batch writes are replay-safe.  A restart
from the same checkpoint therefore resumes where it stopped without double counting.
``trigger`` defaults to ``availableNow`` (process what has arrived, then stop); pass
``{"processingTime": "1 minute"}`` for a continuously running job.

State size: de-duplication keeps one entry per key ever seen (review ids, player and
match pairs); for large inputs run with the RocksDB state store provider.
"""

from __future__ import annotations

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.scalars import match_score, round_half_even_2
from quarry.plans.text import post_tags
from quarry.sources import schemas
from quarry.streaming import keyed_table


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def read_stream(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """A file stream over a folder (new files are picked up as they land) or over one
    file.  ``max_files_per_trigger`` bounds the size of each micro-batch.

    ``state_partitions`` sets how many partitions the query's state is split into (it
    is fixed in the checkpoint when the query first starts).  It is applied in a child
    session (``newSession``, carrying over the caller's other settings) that shares the
    cluster, so the caller's own session is left as it is; without it the session's
    ``spark.sql.shuffle.partitions`` is used.
    """
    if state_partitions:
        parent = spark
        spark = parent.newSession()
        for key, value in parent.conf.getAll.items():
            if parent.conf.isModifiable(key):
                spark.conf.set(key, value)
        spark.conf.set("spark.sql.shuffle.partitions", str(int(state_partitions)))
    if _is_file(spark, path):
        path = posixpath.join(posixpath.dirname(path), "{" + posixpath.basename(path) + "}")
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def run_into_keyed_table(
    updates: DataFrame,
    keys: Sequence[str],
    table_path: str,
    checkpoint_path: str,
    output_mode: str = "update",
    trigger: dict | None = None,
    name: str | None = None,
):
    """Start a streaming query writing each micro-batch's changed rows into the keyed
    table; with the default ``availableNow`` trigger it waits for completion."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        keyed_table.write_batch(batch, table_path, batch_id)

    writer = updates.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint_path).foreachBatch(apply)
    if name:
        writer = writer.queryName(name)
    trigger = trigger or {"availableNow": True}
    query = writer.trigger(**trigger).start()
    if trigger.get("availableNow") or trigger.get("once"):
        query.awaitTermination()
    return query


# ---------------------------------------------------------------- hotels


def hotel_rating_updates(reviews: DataFrame) -> DataFrame:
    """Per hotel: distinct reviews, rated reviews and their mean rating, over a stream
    de-duplicated by review id."""
    d = reviews.dropDuplicates(["id"])
    return d.groupBy("offering_id").agg(
        F.count("*").alias("n_reviews"),
        F.count("ratings_overall").alias("n_rated"),
        F.avg("ratings_overall").alias("avg_rating"),
    )


def hotel_rating_stream(
    spark: SparkSession, source: str, table_path: str, checkpoint_path: str, trigger: dict | None = None, max_files_per_trigger: int | None = None, state_partitions: int | None = None
) -> DataFrame:
    reviews = read_stream(spark, source, schemas.HOTEL_REVIEWS, max_files_per_trigger=max_files_per_trigger, state_partitions=state_partitions)
    updates = hotel_rating_updates(reviews)
    run_into_keyed_table(updates, ["offering_id"], table_path, checkpoint_path, trigger=trigger)
    return keyed_table.read(spark, table_path, ["offering_id"], updates.schema)


def hotel_monthly_updates(reviews: DataFrame) -> DataFrame:
    """Per hotel and calendar month: distinct reviews, rated reviews and mean rating.
    A review counts however late it arrives, so the state keeps every review id."""
    # The month's first midnight as an instant, built from the day number so the session
    # time zone plays no part.
    first_day = F.make_date(F.year("date"), F.month("date"), F.lit(1))
    r = reviews.withColumn("month", F.timestamp_seconds(F.unix_date(first_day).cast("bigint") * F.lit(86400)))
    r = r.dropDuplicates(["id"])
    return r.groupBy("offering_id", "month").agg(
        F.count("*").alias("n_reviews"),
        F.count("ratings_overall").alias("n_rated"),
        F.avg("ratings_overall").alias("avg_rating"),
    )


def hotel_rating_windowed_stream(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint_path: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Columns: ``offering_id, month (date of the month's first day), n_reviews, n_rated, avg_rating``."""
    reviews = read_stream(spark, source, schemas.HOTEL_REVIEWS, max_files_per_trigger=max_files_per_trigger, state_partitions=state_partitions)
    updates = hotel_monthly_updates(reviews)
    run_into_keyed_table(updates, ["offering_id", "month"], table_path, checkpoint_path, trigger=trigger)
    out = keyed_table.read(spark, table_path, ["offering_id", "month"], updates.schema)
    return out.withColumn("month", F.date_from_unix_date(F.floor(F.unix_seconds("month") / F.lit(86400)).cast("int")))


def review_upsert(
    spark: SparkSession, source: str, table_path: str, checkpoint_path: str, trigger: dict | None = None, max_files_per_trigger: int | None = None, state_partitions: int | None = None
) -> DataFrame:
    """Merge arriving review batches into a table keyed by review id: a new id is
    inserted, a known id replaced by the incoming row.  Progress lives in the
    checkpoint and batch writes are idempotent, so reruns and restarts converge on the
    same table."""
    reviews = read_stream(spark, source, schemas.HOTEL_REVIEWS, max_files_per_trigger=max_files_per_trigger, state_partitions=state_partitions)

    def one_per_id(batch: DataFrame) -> DataFrame:
        cols = [c for c in batch.columns if c != "id"]
        return batch.groupBy("id").agg(F.max(F.struct(*cols)).alias("_r")).select("id", "_r.*")

    def apply(batch: DataFrame, batch_id: int) -> None:
        keyed_table.write_batch(one_per_id(batch), table_path, batch_id)

    q = reviews.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(apply)
    trigger = trigger or {"availableNow": True}
    query = q.trigger(**trigger).start()
    if trigger.get("availableNow"):
        query.awaitTermination()
    columns = [f.name for f in schemas.HOTEL_REVIEWS.fields]
    return keyed_table.read(spark, table_path, ["id"], schemas.HOTEL_REVIEWS).select(*columns)


# ---------------------------------------------------------------- matches


def player_total_updates(matches: DataFrame) -> DataFrame:
    """Per player over distinct (player, match) pairs: matches, wins, scored matches
    and total score."""
    d = matches.dropDuplicates(["summoner_id", "match_id"]).withColumn("score", match_score("kill", "death", "assist"))
    return d.groupBy("summoner_id").agg(
        F.count("*").alias("matches"),
        F.count_if(F.col("winner") == "1").alias("wins"),
        F.count("score").alias("scored"),
        F.coalesce(F.sum("score"), F.lit(0)).cast("bigint").alias("total_score"),
    )


def match_player_stream_totals(
    spark: SparkSession, source: str, table_path: str, checkpoint_path: str, trigger: dict | None = None, max_files_per_trigger: int | None = None, state_partitions: int | None = None
) -> DataFrame:
    matches = read_stream(spark, source, schemas.MATCH_PLAYERS, max_files_per_trigger=max_files_per_trigger, state_partitions=state_partitions)
    updates = player_total_updates(matches)
    run_into_keyed_table(updates, ["summoner_id"], table_path, checkpoint_path, trigger=trigger)
    return keyed_table.read(spark, table_path, ["summoner_id"], updates.schema)


# ---------------------------------------------------------------- posts


def tag_sum_updates(lines: DataFrame) -> DataFrame:
    """Running upvote sum and count per (date, tag); every arriving line counts."""
    t = post_tags(lines)
    return t.groupBy("post_date", "tag").agg(F.sum("upvotes").alias("upvote_sum"), F.count("*").alias("n"))


def tag_daily_average_stream(
    spark: SparkSession, source: str, table_path: str, checkpoint_path: str, trigger: dict | None = None, max_files_per_trigger: int | None = None, state_partitions: int | None = None
) -> DataFrame:
    """The per-(date, tag) two-decimal mean upvotes, kept current as lines arrive."""
    lines = read_stream(spark, source, schemas.LINES, max_files_per_trigger=max_files_per_trigger, state_partitions=state_partitions)
    updates = tag_sum_updates(lines)
    run_into_keyed_table(updates, ["post_date", "tag"], table_path, checkpoint_path, trigger=trigger)
    sums = keyed_table.read(spark, table_path, ["post_date", "tag"], updates.schema)
    mean = F.col("upvote_sum").cast("double") / F.col("n").cast("double")
    return sums.select("post_date", "tag", round_half_even_2(mean).alias("avg_upvotes"))


# ---------------------------------------------------------------- table runners
# Each runs its stream over the Parquet table in ``base`` until everything present has
# been processed, keeping state and results in a fresh folder below the session's
# shared checkpoint folder.


def state_partitions_for(spark: SparkSession, path: str, bytes_per_partition: int = 64 * 1024 * 1024, most: int = 4096) -> int:
    """State partitions for a stream over ``path``: one per ``bytes_per_partition`` of
    input already on disk (at least 1, at most ``most``)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    size = p.getFileSystem(conf).getContentSummary(p).getLength()
    return max(1, min(most, -(-int(size) // bytes_per_partition)))


def _run(spark: SparkSession, base: str, table: str, job, name: str) -> DataFrame:
    from quarry.session import work_path

    work = work_path(spark, name)
    source = posixpath.join(base, f"{table}.parquet")
    parts = state_partitions_for(spark, source)
    return job(spark, source, f"{work}/table", f"{work}/checkpoint", state_partitions=parts)


def run_hotel_rating_stream(spark, base):
    return _run(spark, base, "hotel_reviews", hotel_rating_stream, "hotel-rating-stream")


def run_hotel_rating_windowed_stream(spark, base):
    return _run(spark, base, "hotel_reviews", hotel_rating_windowed_stream, "hotel-monthly-stream")


def run_hotel_reviews_upsert(spark, base):
    return _run(spark, base, "hotel_reviews", review_upsert, "review-upsert")


def run_match_player_stream_totals(spark, base):
    return _run(spark, base, "match_players", match_player_stream_totals, "player-totals-stream")


def run_tag_daily_average_stream(spark, base):
    return _run(spark, base, "post_lines", tag_daily_average_stream, "tag-average-stream")
