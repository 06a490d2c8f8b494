"""Batch jobs from the command line, for ``spark-submit`` or ``python -m quarry.jobs``.

Each job takes input and output paths; the session (master, executors, shuffle
partitions, ``spark.checkpoint.dir``) comes from the submitting environment.

Examples::

    python -m quarry.jobs hotel-ranking --hotels h.jsonl --reviews r.jsonl --out ranked.tsv --which by_rating
    python -m quarry.jobs match-report --input matches.csv --out scores.tsv --which scores
    python -m quarry.jobs stem-counts --input bills/ --out counts/
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from quarry.plans import book_reviews, hotels, matches, movies, retail, text, votes


def build_parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="quarry.jobs", description=__doc__.splitlines()[0])
    sub = p.add_subparsers(dest="job", required=True)

    s = sub.add_parser("hotel-ranking", help="hotel rankings from JSON Lines hotels and reviews")
    s.add_argument("--hotels", required=True)
    s.add_argument("--reviews", required=True)
    s.add_argument("--out", required=True)
    s.add_argument("--which", default="by_rating", choices=["by_rating", "upscale_localities", "helpful_ratings"])
    s.add_argument("--parts", action="store_true", help="write ordered part files in parallel instead of one file")

    s = sub.add_parser("hotel-ingest", help="validate reviews into a clean table and a quarantine table")
    s.add_argument("--hotels", required=True)
    s.add_argument("--reviews", required=True)
    s.add_argument("--clean", required=True)
    s.add_argument("--quarantine", required=True)

    s = sub.add_parser("match-report", help="match scores, normalised scores or role gaps from the match CSV")
    s.add_argument("--input", required=True)
    s.add_argument("--out", required=True)
    s.add_argument("--which", default="scores", choices=["scores", "normalized", "role_gap"])
    s.add_argument("--min-matches", type=int, default=10)
    s.add_argument("--parts", action="store_true", help="write ordered part files in parallel instead of one file")

    s = sub.add_parser("match-ingest", help="type and validate the match CSV")
    s.add_argument("--input", required=True)
    s.add_argument("--clean", required=True)
    s.add_argument("--quarantine", required=True)

    s = sub.add_parser("book-review-report", help="mean score and counts per author and category")
    s.add_argument("--input", required=True)
    s.add_argument("--out", required=True)
    s.add_argument("--min-helpful", type=float, default=0.25)
    s.add_argument("--parts", action="store_true", help="write ordered part files in parallel instead of one file")

    s = sub.add_parser("book-review-ingest", help="land raw book reviews as a typed table")
    s.add_argument("--input", required=True)
    s.add_argument("--out", required=True)

    s = sub.add_parser("movies-normalize", help="movie table and genre, actor and director link tables")
    s.add_argument("--input", required=True)
    s.add_argument("--out", required=True)

    s = sub.add_parser("votes-ingest", help="land the crowd CSV export as a typed table")
    s.add_argument("--input", required=True)
    s.add_argument("--out", required=True)

    s = sub.add_parser("votes-agreement", help="per-stance agreement shares as text lines")
    s.add_argument("--input", required=True)
    s.add_argument("--out", required=True)

    s = sub.add_parser("retail-dedupe", help="one header per invoice number from JSON-document invoice files")
    s.add_argument("--invoices", required=True)
    s.add_argument("--out", required=True)

    s = sub.add_parser("retail-validate", help="quarantine invoice lines pointing at no invoice or stock code")
    s.add_argument("--invoices", required=True)
    s.add_argument("--lines", required=True)
    s.add_argument("--items", required=True)
    s.add_argument("--passing", required=True)
    s.add_argument("--quarantine", required=True)

    for name, help_ in (
        ("stem-counts", "congress, stem, count lines from raw bill lines"),
        ("top-stems", "length, stem, count lines from raw bill lines"),
        ("tag-averages", "date, tag, mean lines from raw post lines"),
        ("word-lengths", "(year, mean) lines from raw one-gram lines"),
    ):
        s = sub.add_parser(name, help=help_)
        s.add_argument("--input", required=True)
        s.add_argument("--out", required=True)
    return p


def run(args: argparse.Namespace, spark: SparkSession):
    j = args.job
    if j == "hotel-ranking":
        return hotels.ranking_job(spark, args.hotels, args.reviews, args.out, args.which, not args.parts)
    if j == "hotel-ingest":
        return hotels.ingest_reviews_job(spark, args.hotels, args.reviews, args.clean, args.quarantine)
    if j == "match-report":
        return matches.report_job(spark, args.input, args.out, args.which, args.min_matches, not args.parts)
    if j == "match-ingest":
        return matches.ingest_job(spark, args.input, args.clean, args.quarantine)
    if j == "book-review-report":
        return book_reviews.report_job(spark, args.input, args.out, args.min_helpful, not args.parts)
    if j == "book-review-ingest":
        return book_reviews.ingest_job(spark, args.input, args.out)
    if j == "movies-normalize":
        return movies.normalize_job(spark, args.input, args.out)
    if j == "votes-ingest":
        return votes.ingest_job(spark, args.input, args.out)
    if j == "votes-agreement":
        return votes.agreement_report_job(spark, args.input, args.out)
    if j == "retail-dedupe":
        return retail.dedupe_job(spark, args.invoices, args.out)
    if j == "retail-validate":
        inv, lines, items = retail.read_retail_documents(spark, args.invoices, args.lines, args.items)
        return retail.validate_lines_job(spark, inv, lines, items, args.passing, args.quarantine)
    if j == "stem-counts":
        return text.stem_counts_job(spark, args.input, args.out)
    if j == "top-stems":
        return text.top_stem_job(spark, args.input, args.out)
    if j == "tag-averages":
        return text.tag_average_job(spark, args.input, args.out)
    if j == "word-lengths":
        return text.word_length_job(spark, args.input, args.out)
    raise ValueError(j)


def main(argv: list[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"quarry-{args.job}").getOrCreate()
    run(args, spark)


if __name__ == "__main__":
    main()
