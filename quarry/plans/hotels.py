"""Hotel catalogue and reviews: rankings by rating, locality summaries, ingestion with
quarantine, reconciliation, daily counts, sampling, export and duplicate checks.

Reviews of hotels with a class are the input of the three rankings; joining reviews
to hotels on ``offering_id = id`` and requiring a class turns the catalogue's outer
join into an inner one, so Catalyst can push the class filter to the hotel scan.
One hotel can hold a large share of all reviews: every per-hotel figure is a
map-side-combined aggregate, and joins of reviews to the catalogue leave adaptive
execution free to broadcast the (measured) catalogue or split the hot hotel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.clean import sample_n
from quarry.operators.rank import head_tail
from quarry.sources import schemas
from quarry.sources.readers import read_table, scan_jsonl
from quarry.sources.sinks import sink_csv, sink_json, sink_table

REVIEW_COLUMNS = [f.name for f in schemas.HOTEL_REVIEWS.fields]


def distinct_reviews(reviews: DataFrame) -> DataFrame:
    """One row per review id (rows sharing an id are copies)."""
    return reviews.dropDuplicates(["id"])


def classed_reviews(hotels: DataFrame, reviews: DataFrame) -> DataFrame:
    """Review rows joined to their hotel, hotels without a class left out; the hotel's
    ``id`` is renamed ``offering_id`` so the two id columns cannot be confused."""
    h = hotels.where(F.col("hotel_class").isNotNull()).select(
        F.col("id").alias("offering_id"), "hotel_class", "locality", "name", "region_id"
    )
    r = reviews.select("offering_id", "ratings_overall", "num_helpful_votes", "author_num_helpful_votes")
    return r.join(h, "offering_id", "inner")


def hotels_by_rating(hotels: DataFrame, reviews: DataFrame) -> DataFrame:
    """Mean overall rating per reviewed hotel with a class, best first, then by id.
    Ratings are averaged per hotel before the catalogue join, so the join sees one
    row per hotel."""
    h = hotels.where(F.col("hotel_class").isNotNull()).select(
        F.col("id").alias("offering_id"), "hotel_class", "locality", "name", "region_id"
    )
    per_hotel = reviews.groupBy("offering_id").agg(F.avg("ratings_overall").alias("avg_rating"))
    out = per_hotel.join(h, "offering_id", "inner")
    return out.select("offering_id", "avg_rating", "hotel_class", "locality", "name", "region_id").orderBy(
        F.desc_nulls_last("avg_rating"), F.asc("offering_id")
    )


def hotels_upscale_localities(hotels: DataFrame, reviews: DataFrame, min_class: float = 4.0) -> DataFrame:
    """Review count and mean rating per locality text over hotels of at least
    ``min_class``; busiest first."""
    h = hotels.where(F.col("hotel_class") >= F.lit(min_class)).select(F.col("id").alias("offering_id"), "locality")
    per_hotel = reviews.groupBy("offering_id").agg(
        F.count("*").alias("cnt"), F.sum("ratings_overall").alias("s"), F.count("ratings_overall").alias("n")
    )
    j = per_hotel.join(h, "offering_id", "inner")
    out = j.groupBy("locality").agg(
        F.sum("cnt").cast("bigint").alias("cnt"), F.try_divide(F.sum("s"), F.sum("n")).alias("avg_rating")
    )
    return out.orderBy(F.desc("cnt"), F.asc("locality"))


def hotels_helpful_ratings(hotels: DataFrame, reviews: DataFrame, min_votes: int = 2, min_author_votes: int = 10) -> DataFrame:
    """Mean rating per (locality, class) over reviews with at least ``min_votes`` helpful
    votes by authors with more than ``min_author_votes``; localities ordered by their
    own mean over all kept reviews, then class descending."""
    r = reviews.where(
        (F.col("num_helpful_votes") >= F.lit(min_votes)) & (F.col("author_num_helpful_votes") > F.lit(min_author_votes))
    )
    j = classed_reviews(hotels, r)
    cells = j.groupBy("locality", "hotel_class").agg(
        F.sum("ratings_overall").alias("s"), F.count("ratings_overall").alias("n")
    )
    loc = cells.groupBy("locality").agg(F.try_divide(F.sum("s"), F.sum("n")).alias("loc_avg"))
    out = cells.join(loc, "locality", "inner").select(
        "locality", "hotel_class", F.try_divide(F.col("s"), F.col("n")).alias("avg_rating"), "loc_avg"
    )
    return out.orderBy(F.desc_nulls_last("loc_avg"), F.desc("hotel_class"), F.asc("locality")).drop("loc_avg")


# ---------------------------------------------------------------- ingestion


def split_valid_reviews(hotels: DataFrame, reviews: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct reviews split into valid rows and quarantined rows with a reason:
    ``unknown_hotel`` when no catalogue id matches, else ``bad_rating`` when the
    overall rating is NULL or outside 1..5."""
    known = hotels.select(F.col("id").alias("offering_id")).distinct().withColumn("_known", F.lit(True))
    flagged = distinct_reviews(reviews).join(known, "offering_id", "left")
    rating = F.col("ratings_overall")
    reason = F.when(F.col("_known").isNull(), F.lit("unknown_hotel")).when(
        ~F.coalesce(rating.between(1, 5), F.lit(False)), F.lit("bad_rating")
    )
    flagged = flagged.withColumn("reason", reason)
    good = flagged.where(F.col("reason").isNull()).select(*REVIEW_COLUMNS)
    bad = flagged.where(F.col("reason").isNotNull()).select(*REVIEW_COLUMNS, "reason")
    return good, bad


def ingest_reviews_job(spark: SparkSession, hotels_path: str, reviews_path: str, clean_path: str, quarantine_path: str) -> DataFrame:
    """Read JSON Lines inputs with declared schemas, drop repeated reviews, write the
    valid rows as a table and the rest, with their reason, as a quarantine table.
    Returns the clean table as written."""
    hotels = scan_jsonl(spark, hotels_path, schemas.HOTELS)
    reviews = scan_jsonl(spark, reviews_path, schemas.HOTEL_REVIEWS)
    good, bad = split_valid_reviews(hotels, reviews)
    sink_table(bad, quarantine_path)
    return sink_table(good, clean_path)


# ---------------------------------------------------------------- batch jobs


def ranking_job(
    spark: SparkSession, hotels_path: str, reviews_path: str, output_path: str, which: str = "by_rating", single_file: bool = True
) -> str:
    """Batch job: read hotels and reviews as JSON Lines with declared schemas and write
    one ranking as a single tab-separated file with a header, in ranking order (or,
    with ``single_file=False``, as ordered part files written in parallel)."""
    hotels = scan_jsonl(spark, hotels_path, schemas.HOTELS)
    reviews = scan_jsonl(spark, reviews_path, schemas.HOTEL_REVIEWS)
    build = {
        "by_rating": hotels_by_rating,
        "upscale_localities": hotels_upscale_localities,
        "helpful_ratings": hotels_helpful_ratings,
    }[which]
    return sink_csv(build(hotels, reviews), output_path, sep="\t", header=True, single_file=single_file)


# ---------------------------------------------------------------- reconciliation and counts


def review_coverage(hotels: DataFrame, reviews: DataFrame) -> DataFrame:
    """Every hotel id in the catalogue or in the reviews, whether it is catalogued,
    its distinct review count and its class (a full outer join of two per-id tables)."""
    per_hotel = reviews.groupBy("offering_id").agg(F.count_distinct("id").alias("n_reviews"))
    cat = hotels.select(F.col("id").alias("hotel_id"), "hotel_class", F.lit(True).alias("_in"))
    j = cat.join(per_hotel, cat["hotel_id"] == per_hotel["offering_id"], "full")
    return j.select(
        F.coalesce(F.col("hotel_id"), F.col("offering_id")).alias("hotel_id"),
        F.coalesce(F.col("_in"), F.lit(False)).alias("in_catalogue"),
        F.coalesce(F.col("n_reviews"), F.lit(0)).cast("bigint").alias("n_reviews"),
        F.col("hotel_class"),
    )


def daily_review_counts(reviews: DataFrame) -> DataFrame:
    """Distinct reviews per calendar day on a gap-free spine from the first to the last
    review day; the spine is generated by ``sequence`` from the two bounds and left
    joined to the (at most one row per day) counts."""
    per_day = (
        reviews.select(F.to_date("date").alias("review_day"), "id")
        .groupBy("review_day")
        .agg(F.count_distinct("id").alias("n_reviews"))
    )
    bounds = per_day.agg(F.min("review_day").alias("lo"), F.max("review_day").alias("hi"))
    spine = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("review_day"))
    return spine.join(per_day, "review_day", "left").select(
        "review_day", F.coalesce("n_reviews", F.lit(0)).cast("bigint").alias("n_reviews")
    )


def authors_approx_distinct(reviews: DataFrame, rsd: float | None = None) -> DataFrame:
    """Distinct authors per hotel.

    By default the count is exact: Spark plans it as a two-phase aggregate that first
    removes repeated (hotel, author) pairs map-side and shuffles on both columns, so a
    hot hotel is spread over many tasks.  With ``rsd`` it is a HyperLogLog++ estimate
    (fixed-size sketches, less shuffle); note that for hotels with a few dozen authors
    one register collision already moves the estimate by more than 5 %."""
    n = F.count_distinct("author_id") if rsd is None else F.approx_count_distinct("author_id", rsd)
    return reviews.groupBy("offering_id").agg(n.cast("double").alias("approx_authors"))


def duplicate_count(reviews: DataFrame) -> DataFrame:
    return reviews.agg(F.count("*").alias("n_rows"), F.count_distinct("id").alias("n_ids")).select(
        "n_rows", "n_ids", (F.col("n_rows") - F.col("n_ids")).alias("duplicate_rows")
    )


def export_by_year(reviews: DataFrame, path: str) -> DataFrame:
    """Write distinct reviews as JSON Lines folders partitioned by review year,
    replacing earlier output, and report the rows written per year (read back from
    the written folders, so the report describes what is on disk)."""
    d = distinct_reviews(reviews).withColumn("year", F.year("date"))
    sink_json(d, path, partition_by=["year"])
    written = reviews.sparkSession.read.schema(schemas.HOTEL_REVIEWS).json(path)
    return written.groupBy(F.col("year").cast("int").alias("year")).agg(F.count("*").alias("n_reviews"))


def read_year_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an export written by :func:`export_by_year` back as review rows."""
    return spark.read.schema(schemas.HOTEL_REVIEWS).json(path).select(*REVIEW_COLUMNS)


def reviews_sample(reviews: DataFrame, n: int = 1000, seed: str = "42") -> DataFrame:
    d = distinct_reviews(reviews).select("id", "offering_id", "ratings_overall")
    return sample_n(d, n, "id", seed)


def reviews_head_tail(reviews: DataFrame, n: int = 5) -> DataFrame:
    d = distinct_reviews(reviews).select("id", "date")
    head = head_tail(d, n, ["date", "id"]).select(F.lit("head").alias("end"), "id", "date")
    tail = head_tail(d, n, ["date", "id"], from_end=True).select(F.lit("tail").alias("end"), "id", "date")
    return head.unionByName(tail)


# ---------------------------------------------------------------- table runners


def _hr(spark, base):
    return read_table(spark, base, "hotels"), read_table(spark, base, "hotel_reviews")


def run_hotels_by_rating(spark, base):
    return hotels_by_rating(*_hr(spark, base))


def run_hotels_upscale_localities(spark, base):
    return hotels_upscale_localities(*_hr(spark, base))


def run_hotels_helpful_ratings(spark, base):
    return hotels_helpful_ratings(*_hr(spark, base))


def run_hotel_reviews_ingest(spark, base):
    """Validate the review table, writing the clean and quarantine tables to a fresh
    work folder; returns the clean table as written."""
    from quarry.session import work_path

    work = work_path(spark, "review-ingest")
    good, bad = split_valid_reviews(*_hr(spark, base))
    sink_table(bad, f"{work}/quarantine")
    return sink_table(good, f"{work}/clean")


def run_hotel_review_coverage(spark, base):
    return review_coverage(*_hr(spark, base))


def run_hotel_daily_review_counts(spark, base):
    return daily_review_counts(read_table(spark, base, "hotel_reviews"))


def run_hotel_authors_approx_distinct(spark, base):
    return authors_approx_distinct(read_table(spark, base, "hotel_reviews"))


def run_hotel_reviews_duplicate_count(spark, base):
    return duplicate_count(read_table(spark, base, "hotel_reviews"))


def run_hotel_reviews_export_by_year(spark, base):
    from quarry.session import work_path

    return export_by_year(read_table(spark, base, "hotel_reviews"), work_path(spark, "reviews-by-year"))


def run_hotel_reviews_sample(spark, base):
    return reviews_sample(read_table(spark, base, "hotel_reviews"))


def run_hotel_reviews_head_tail(spark, base):
    return reviews_head_tail(read_table(spark, base, "hotel_reviews"))


def upscale_localities_normalized(hotels: DataFrame, reviews: DataFrame, min_class: float = 4.0) -> DataFrame:
    """The upscale-locality report with spelling variants of a city merged: locality
    text is trimmed of white space and case-folded before grouping.  Columns:
    ``locality_key, spellings, cnt, avg_rating`` (the number of raw spellings merged),
    busiest first."""
    key = F.lower(F.regexp_replace("locality", r"^\s+|\s+$", ""))
    h = hotels.where(F.col("hotel_class") >= F.lit(min_class)).select(
        F.col("id").alias("offering_id"), key.alias("locality_key"), "locality"
    )
    per_hotel = reviews.groupBy("offering_id").agg(
        F.count("*").alias("cnt"), F.sum("ratings_overall").alias("s"), F.count("ratings_overall").alias("n")
    )
    j = per_hotel.join(h, "offering_id", "inner")
    out = j.groupBy("locality_key").agg(
        F.count_distinct("locality").alias("spellings"),
        F.sum("cnt").cast("bigint").alias("cnt"),
        F.try_divide(F.sum("s"), F.sum("n")).alias("avg_rating"),
    )
    return out.orderBy(F.desc("cnt"), F.asc("locality_key"))


def run_hotels_upscale_localities_normalized(spark, base):
    return upscale_localities_normalized(*_hr(spark, base))


# Lateness buckets of a review behind the newest review that arrived before it:
# (label, upper bound in days, inclusive); a review not behind anything is on time.
LATENESS_BUCKETS = [
    ("up_to_1_day", 1),
    ("up_to_7_days", 7),
    ("up_to_30_days", 30),
    ("up_to_365_days", 365),
    ("over_365_days", None),
]


def review_lateness(reviews: DataFrame, chunk_rows: int = 100_000) -> DataFrame:
    """How late reviews arrive: each review's lag behind the newest review date that
    arrived before it, bucketed, to choose a stream's lateness horizon.  Arrival order
    is the scan order of the files (path, then row position), so ``reviews`` must come
    straight from a Parquet scan (which exposes each row's position).  Columns: ``lateness_bucket, n_reviews, max_late_days``
    (``on_time`` first, every bucket listed).

    The running maximum over arrival order is a distributed prefix scan: rows are cut
    into chunks of ``chunk_rows`` consecutive positions; each chunk's maximum is an
    aggregate, the maxima of earlier chunks come from a window over the chunk table
    (one row per chunk), and the maximum of earlier rows in the same chunk from a
    window inside the chunk, so no task holds more than one chunk of rows.
    """
    from pyspark.sql import Window

    r = reviews.select(
        "date",
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("pos"),
    ).withColumn("chunk", F.floor(F.col("pos") / F.lit(chunk_rows)))
    chunks = r.groupBy("file", "chunk").agg(F.max("date").alias("chunk_max"))
    earlier_chunks = Window.orderBy("file", "chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.select("file", "chunk", F.max("chunk_max").over(earlier_chunks).alias("before_chunk"))
    earlier_rows = Window.partitionBy("file", "chunk").orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    rows = r.withColumn("before_row", F.max("date").over(earlier_rows)).join(chunks, ["file", "chunk"])
    newest = F.greatest("before_chunk", "before_row")
    late_days = F.when(F.col("date") < newest, F.timestamp_diff("MICROSECOND", F.col("date"), newest) / F.lit(86400e6))
    bucket = F.when(late_days.isNull(), F.lit("on_time"))
    for label, days in LATENESS_BUCKETS:
        bucket = bucket.when(late_days <= F.lit(days), F.lit(label)) if days is not None else bucket.otherwise(F.lit(label))
    counted = rows.select(bucket.alias("lateness_bucket"), late_days.alias("late_days")).groupBy("lateness_bucket").agg(
        F.count("*").alias("n_reviews"), F.max("late_days").alias("max_late_days")
    )
    order = ["on_time"] + [label for label, _ in LATENESS_BUCKETS]
    spine = reviews.sparkSession.createDataFrame([(i, b) for i, b in enumerate(order)], "ord int, lateness_bucket string")
    out = spine.join(counted, "lateness_bucket", "left").orderBy("ord")
    return out.select("lateness_bucket", F.coalesce("n_reviews", F.lit(0)).alias("n_reviews"), "max_late_days")


def run_hotel_review_lateness(spark, base):
    return review_lateness(read_table(spark, base, "hotel_reviews"))
