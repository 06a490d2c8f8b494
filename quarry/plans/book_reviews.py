"""Book reviews: mean score and active/inactive review counts per author and category
among helpful reviews, and typed landing of the raw reviews.

Authors and categories are comma-separated lists.  Every (author, category) pair of
a review is emitted inside the row with two built-in explodes, so the fan-out is the
product of the two list lengths of that review and no join is involved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.scalars import epoch_to_ntz, parse_ratio, round_half_even_2
from quarry.sources import schemas
from quarry.sources.readers import read_table, scan_jsonl
from quarry.sources.sinks import sink_table, sink_text

UNKNOWN = "Unknown"


def list_pieces(c: Column) -> Column:
    """Pieces of a comma list, white space trimmed, empty pieces skipped."""
    parts = F.transform(F.split(c, ",", -1), lambda p: F.regexp_replace(p, r"^\s+|\s+$", ""))
    return F.filter(parts, lambda p: p != "")


def helpful(reviews: DataFrame, min_helpful: float = 0.25) -> DataFrame:
    """Reviews without a summary, or whose helpfulness ``a/b`` has ``b != 0`` and
    ``a/b >= min_helpful``."""
    a, b = parse_ratio("review_helpfulness")
    ratio_ok = F.coalesce((b != 0) & (a.cast("double") / b.cast("double") >= F.lit(min_helpful)), F.lit(False))
    return reviews.where(F.col("review_summary").isNull() | ratio_ok)


def author_category_pairs(reviews: DataFrame) -> DataFrame:
    """One row per (author, category) piece pair of each review, with ``Unknown``
    standing in for a NULL list; when either list is an empty string, or both are
    NULL, the review yields one (Unknown, Unknown) row."""
    authors, cats = F.col("authors"), F.col("categories")
    a_ok = authors.isNotNull() & (authors != "")
    c_ok = cats.isNotNull() & (cats != "")
    unknown = F.array(F.lit(UNKNOWN))
    a_list = F.when(a_ok & (c_ok | cats.isNull()), list_pieces(authors)).when(
        authors.isNull() & c_ok, unknown
    ).otherwise(unknown)
    c_list = F.when(c_ok & (a_ok | authors.isNull()), list_pieces(cats)).when(
        cats.isNull() & a_ok, unknown
    ).otherwise(unknown)
    return reviews.select(
        F.explode(a_list).alias("author"),
        c_list.alias("_c"),
        "review_score",
        "user_id",
    ).select("author", F.explode("_c").alias("category"), "review_score", "user_id")


def by_author_category(reviews: DataFrame, min_helpful: float = 0.25) -> DataFrame:
    """Per (author, category) among helpful reviews: mean score (two decimals, as
    ``printf('%.2f')``), total pairs, pairs by active reviewers (non-empty user id)
    and the rest.  Ordered by author, total descending, category."""
    pairs = author_category_pairs(helpful(reviews, min_helpful))
    active = F.col("user_id").isNotNull() & (F.col("user_id") != "")
    out = pairs.groupBy("author", "category").agg(
        F.avg("review_score").alias("m"),
        F.count("*").alias("total"),
        F.count_if(active).alias("active"),
    )
    return out.select(
        "author",
        "category",
        round_half_even_2("m").alias("avg_score"),
        "total",
        "active",
        (F.col("total") - F.col("active")).alias("inactive"),
    ).orderBy(F.asc("author"), F.desc("total"), F.asc("category"))


def typed_reviews(reviews: DataFrame) -> DataFrame:
    """Distinct reviews with helpfulness split into integer votes, review time as UTC
    wall time and an activity flag."""
    a, b = parse_ratio("review_helpfulness")
    d = reviews.distinct()
    return d.select(
        "book_id",
        "title",
        "price",
        "user_id",
        "profile_name",
        a.alias("helpful_votes"),
        b.alias("total_votes"),
        "review_score",
        epoch_to_ntz("review_time", "s").alias("review_at"),
        "review_summary",
        "review_text",
        "authors",
        "categories",
        (F.col("user_id").isNotNull() & (F.col("user_id") != "")).alias("is_active"),
    )


def report_job(
    spark: SparkSession, input_path: str, output_path: str, min_helpful: float = 0.25, single_file: bool = True
) -> str:
    """Batch job: JSON Lines reviews in (declared schema), tab-separated lines
    ``author, category, mean, total, active, inactive`` out, in report order, as one
    file (one writing task) or, with ``single_file=False``, as ordered part files
    written in parallel."""
    out = by_author_category(scan_jsonl(spark, input_path, schemas.BOOK_REVIEWS), min_helpful)
    cols = ["author", "category", F.format_string("%.2f", "avg_score"), "total", "active", "inactive"]
    return sink_text(out, output_path, cols, single_file=single_file)


def ingest_job(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Land raw JSON Lines reviews as a typed table without repeated rows."""
    return sink_table(typed_reviews(scan_jsonl(spark, input_path, schemas.BOOK_REVIEWS)), output_path)


def run_reviews_by_author_category(spark, base):
    return by_author_category(read_table(spark, base, "book_reviews"))


def run_book_reviews_ingest(spark, base):
    """Land the review table as a typed table in a fresh work folder; returns it."""
    from quarry.session import work_path

    return sink_table(typed_reviews(read_table(spark, base, "book_reviews")), work_path(spark, "book-review-ingest"))
