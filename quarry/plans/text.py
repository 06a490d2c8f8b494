"""Jobs over raw text lines: stemmed word counts over bill titles, mean upvotes per
date and tag of product posts, occurrence-weighted word length of one-gram counts,
distinct-gram estimates and a malformed-line report.

Lines are split and typed with built-in expressions (malformed lines are skipped, not
fatal).  Words are counted before they are stemmed, so the Python stemmer runs once
per distinct (group, word) pair of each task's batch instead of once per occurrence.
"""

from __future__ import annotations

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import porter
from quarry.functions.scalars import INT_NUMERAL, int_numeral, round_half_even_2, strip_ws, tokenize, trimmed_int_numeral
from quarry.operators.rank import argmax_one
from quarry.sources.readers import read_table, scan_text_lines
from quarry.sources.sinks import sink_text

cloudpickle.register_pickle_by_value(porter)

TAB = "\t"


def _fields(line: str = "line") -> Column:
    return F.split(F.col(line), TAB, -1)


def porter_stem(words: Column | str) -> Column:
    """Porter stem of each (lower-case) word, through a vectorised UDF; each distinct
    word of an Arrow batch is stemmed once.  The batch function and the stemmer are
    shipped to the workers by value, so they need not have this package installed."""

    def stem_batch(batch: pd.Series) -> pd.Series:
        uniq = {w: porter.stem(w) for w in batch.dropna().unique()}
        return batch.map(uniq)

    return F.pandas_udf(stem_batch, "string")(words)


# ---------------------------------------------------------------- bill titles


def title_words(lines: DataFrame, min_fields: int = 3, group_field: int | None = None) -> DataFrame:
    """One row per word occurrence in the title field (field 2) of lines with at least
    ``min_fields`` tab-separated fields, with the group field when asked."""
    f = _fields()
    cols = [F.explode(tokenize(f[2], 4)).alias("word")]
    if group_field is not None:
        cols.insert(0, f[group_field].alias("group"))
    return lines.where(F.size(f) >= min_fields).select(*cols)


def stem_vocabulary(lines: DataFrame) -> DataFrame:
    """Distinct title words as written, their stem and their occurrence count."""
    counts = title_words(lines).groupBy("word").agg(F.count("*").alias("n"))
    return counts.select("word", porter_stem(F.lower("word")).alias("stem"), "n")


def stem_counts(lines: DataFrame) -> DataFrame:
    """Occurrences per stem over all titles."""
    return stem_vocabulary(lines).groupBy("stem").agg(F.sum("n").cast("bigint").alias("n"))


def stem_counts_by_group(lines: DataFrame, group_field: int = 4, min_fields: int = 5) -> DataFrame:
    """Occurrences per (congress, stem): words are counted per group first, stemmed,
    and summed again per stem."""
    words = title_words(lines, min_fields, group_field)
    per_word = words.groupBy("group", "word").agg(F.count("*").alias("n"))
    stemmed = per_word.select(F.col("group").alias("congress"), porter_stem(F.lower("word")).alias("stem"), "n")
    return stemmed.groupBy("congress", "stem").agg(F.sum("n").cast("bigint").alias("n"))


def top_stem_per_length(lines: DataFrame) -> DataFrame:
    """The most frequent stem of each stem length (ties to the smallest stem)."""
    per_stem = stem_counts(lines).withColumn("length", F.char_length("stem").cast("int"))
    return argmax_one(per_stem, ["length"], "n", ["stem"], ["stem", "n"])


# ---------------------------------------------------------------- posts


def post_tags(lines: DataFrame) -> DataFrame:
    """``(post_date, tag, upvotes)`` per kept tag occurrence: lines with at least three
    fields and an integer last field; tags are field 1 split on commas, blank ones
    dropped, the rest trimmed and stripped of single quotes."""
    f = _fields()
    up = trimmed_int_numeral(F.element_at(f, -1), "bigint")
    kept = lines.where((F.size(f) >= 3) & up.isNotNull()).select(
        f[0].alias("post_date"), F.split(f[1], ",", -1).alias("tags"), up.alias("upvotes")
    )
    tags = kept.select("post_date", F.explode("tags").alias("raw"), "upvotes")
    tags = tags.where(F.regexp_replace("raw", r"\s+$", "") != "")
    return tags.select("post_date", F.regexp_replace(strip_ws("raw"), "'", "").alias("tag"), "upvotes")


def tag_daily_average(lines: DataFrame) -> DataFrame:
    """Mean upvotes per (date, tag), rounded to two decimals like ``printf('%.2f')``."""
    t = post_tags(lines)
    out = t.groupBy("post_date", "tag").agg(F.avg("upvotes").alias("m"))
    return out.select("post_date", "tag", round_half_even_2("m").alias("avg_upvotes"))


# ---------------------------------------------------------------- n-grams


def ngram_rows(lines: DataFrame) -> DataFrame:
    """``(gram, year, occurrences, volumes)`` from lines of exactly four tab-separated
    fields whose last three are integers."""
    f = _fields()
    ok = (F.size(f) == 4) & f[1].rlike(INT_NUMERAL) & f[2].rlike(INT_NUMERAL) & f[3].rlike(INT_NUMERAL)
    rows = lines.where(ok).select(
        f[0].alias("gram"),
        int_numeral(f[1], "int").alias("year"),
        int_numeral(f[2], "bigint").alias("occurrences"),
        int_numeral(f[3], "bigint").alias("volumes"),
    )
    return rows.where(F.col("year").isNotNull() & F.col("occurrences").isNotNull() & F.col("volumes").isNotNull())


def ngram_word_length(lines: DataFrame) -> DataFrame:
    """Occurrence-weighted mean gram length (in code points) per year, in year order;
    NULL where a year's occurrences sum to 0."""
    r = ngram_rows(lines)
    w = F.char_length("gram").cast("double") * F.col("occurrences").cast("double")
    out = r.groupBy("year").agg(
        F.try_divide(F.sum(w), F.sum(F.col("occurrences").cast("double"))).alias("avg_length")
    )
    return out.orderBy("year")


def distinct_grams_approx(lines: DataFrame, rsd: float | None = None) -> DataFrame:
    """Distinct gram texts per year.  Exact by default (a two-phase aggregate that
    drops repeated (year, gram) pairs map-side); with ``rsd`` a HyperLogLog++ estimate
    from fixed-size mergeable sketches.  For a year with only a dozen grams one
    register collision moves the estimate by more than 5 %, so the estimate suits
    large per-year counts."""
    r = ngram_rows(lines)
    n = F.count_distinct("gram") if rsd is None else F.approx_count_distinct("gram", rsd)
    return r.groupBy("year").agg(n.cast("double").alias("approx_grams"))


# ---------------------------------------------------------------- gate


def malformed_report(bills: DataFrame, posts: DataFrame, ngrams: DataFrame) -> DataFrame:
    """Well-formed and malformed line counts and distinct line texts per source."""
    f = _fields()
    post_ok = (F.size(f) >= 3) & trimmed_int_numeral(F.element_at(f, -1)).isNotNull()
    gram_ok = (F.size(f) == 4) & f[1].rlike(INT_NUMERAL) & f[2].rlike(INT_NUMERAL) & f[3].rlike(INT_NUMERAL)
    parts = []
    for name, df, ok in (
        ("bill_lines", bills, F.size(f) >= 5),
        ("post_lines", posts, post_ok),
        ("ngram_lines", ngrams, gram_ok),
    ):
        parts.append(
            df.agg(
                F.lit(name).alias("source"),
                F.count("*").alias("lines"),
                F.count_if(F.coalesce(ok, F.lit(False))).alias("good"),
                F.count_distinct("line").alias("distinct_lines"),
            )
        )
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("source", "lines", "good", (F.col("lines") - F.col("good")).alias("bad"), "distinct_lines")


# ---------------------------------------------------------------- batch jobs


def stem_counts_job(spark: SparkSession, input_path: str, output_path: str) -> str:
    """Raw bill lines in, ``congress<TAB>stem<TAB>count`` lines out."""
    out = stem_counts_by_group(scan_text_lines(spark, input_path))
    return sink_text(out, output_path, ["congress", "stem", "n"])


def top_stem_job(spark: SparkSession, input_path: str, output_path: str) -> str:
    """Raw bill lines in, ``length<TAB>stem<TAB>count`` lines out, by length."""
    out = top_stem_per_length(scan_text_lines(spark, input_path))
    return sink_text(out, output_path, ["length", "stem", "n"], single_file=True, order_by=["length"])


def tag_average_job(spark: SparkSession, input_path: str, output_path: str) -> str:
    """Raw post lines in, ``date<TAB>tag<TAB>mean`` lines out (mean with two decimals)."""
    out = tag_daily_average(scan_text_lines(spark, input_path))
    return sink_text(
        out, output_path, [F.col("post_date"), F.col("tag"), F.format_string("%.2f", "avg_upvotes")]
    )


def word_length_job(spark: SparkSession, input_path: str, output_path: str) -> str:
    """Raw one-gram lines in, ``(year, mean)`` lines out in year order."""
    out = ngram_word_length(scan_text_lines(spark, input_path))
    line = F.format_string("(%d, %s)", F.col("year"), F.coalesce(F.col("avg_length").cast("string"), F.lit("None")))
    return sink_text(out, output_path, [line], single_file=True, order_by=["year"])


# ---------------------------------------------------------------- table runners


def run_stem_vocabulary(spark, base):
    return stem_vocabulary(read_table(spark, base, "bill_lines"))


def run_stem_counts_by_group(spark, base):
    return stem_counts_by_group(read_table(spark, base, "bill_lines"))


def run_top_stem_per_length(spark, base):
    return top_stem_per_length(read_table(spark, base, "bill_lines"))


def run_tag_daily_average(spark, base):
    return tag_daily_average(read_table(spark, base, "post_lines"))


def run_ngram_word_length(spark, base):
    return ngram_word_length(read_table(spark, base, "ngram_lines"))


def run_ngram_distinct_grams_approx(spark, base):
    return distinct_grams_approx(read_table(spark, base, "ngram_lines"))


def run_text_lines_malformed_report(spark, base):
    return malformed_report(
        read_table(spark, base, "bill_lines"), read_table(spark, base, "post_lines"), read_table(spark, base, "ngram_lines")
    )
