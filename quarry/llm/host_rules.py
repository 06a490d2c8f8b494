"""Quality rules for documents, with a verdict on the hosts they come from.

Each document is counted and held against a few rules.  How many of a host's documents fail
is then compared across hosts: a beta prior fitted to all of them pulls the rates of hosts
with few documents towards the overall rate.  A host whose rate stays high loses all its
documents, also those that pass by themselves.  Everything runs in built-in functions.
"""

from __future__ import annotations

from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.base import written
from quarry.sources import read_table

SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]"
SYMBOL = r"[#*$%&|<>]"
#: Share of a host's documents that may fail before all of them are dropped.
MAX_HOST_RATE = 0.75


class Prior(NamedTuple):
    """Beta distribution of failure rates over hosts: its mean, and how many documents it weighs."""

    mean: float
    weight: float


def count_features(docs: DataFrame, host: str = "source") -> DataFrame:
    """Per document: words and their characters, symbols, lines, lines that repeat an earlier
    one, and words in runs of three that occur twice or more.  NULL counts as no text."""
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, SPACE), lambda word: word != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    split = docs.select("doc_id", F.col(host).alias("host"), words.alias("words"), lines.alias("lines"), F.regexp_count(text, F.lit(SYMBOL)).alias("n_symbols"))

    third = F.slice("words", F.lit(3), F.greatest(F.size("words") - 2, F.lit(0)))
    hashes = F.transform(third, lambda word, i: F.xxhash64(F.get("words", i), F.get("words", i + 1), word))
    hashed = split.withColumn("hashes", hashes)
    # Only texts in which a hash comes twice have their runs sorted.
    repeats = F.size(F.array_distinct("hashes")) < F.size("hashes")
    in_order = F.sort_array(F.transform("hashes", lambda run, i: F.struct(run.alias("run"), i.alias("at"))))
    in_order = hashed.withColumn("runs", F.when(repeats, in_order)).drop("hashes")

    def same_words(a: Column, b: Column) -> Column:
        pairs = (F.get("words", a["at"] + i) == F.get("words", b["at"] + i) for i in range(3))
        return reduce(and_, pairs, a.run == b.run)

    following = F.slice("runs", F.lit(2), F.size("runs"))
    equal = F.zip_with("runs", following, lambda a, b: F.when(same_words(a, b), F.array(a["at"], b["at"])))
    places = F.flatten(F.filter(equal, lambda pair: pair.isNotNull()))
    repeated = F.array_distinct(F.flatten(F.transform(places, lambda at: F.array(at, at + 1, at + 2))))
    return in_order.select(
        "doc_id",
        "host",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.col("n_symbols").cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(F.when(F.col("runs").isNotNull(), F.size(repeated)), F.lit(0)).cast("long").alias("n_repeat_words"),
    )


def base_failed() -> Column:
    """Fewer than 50 words, or more than half of them in repeated runs."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def any_failed() -> Column:
    """The base rules; more than a symbol for ten words; more than three in ten lines repeated;
    words of fewer than 3 or more than 10 characters on average."""
    n_words = F.col("n_words")
    return (
        base_failed()
        | (10 * F.col("n_symbols") > n_words)
        | (10 * F.col("n_dup_lines") > 3 * F.col("n_lines"))
        | ~F.col("word_chars").between(3 * n_words, 10 * n_words)
    )


def fit_prior(hosts: DataFrame) -> Prior:
    """The prior by moments: how much more the hosts' rates differ than chance would make them.

    ``hosts`` has n_docs and n_failed.  Where rates differ no more than by chance, the prior
    outweighs every host; with fewer than two hosts it weighs one document."""
    n, failed = F.col("n_docs").cast("double"), F.col("n_failed")
    sums = hosts.agg(
        F.count("*").alias("hosts"), F.sum(n).alias("n"), F.sum(n * n).alias("n2"), F.sum(failed).alias("failed"), F.sum(failed * failed / n).alias("spread")
    ).first()
    mean = sums.failed / sums.n if sums.n else 0.0
    chance = mean * (1 - mean)
    if sums.hosts < 2 or not chance:
        return Prior(mean, 1.0)
    between = sums.spread - sums.n * mean**2 - (sums.hosts - 1) * chance
    alike = between / (chance * (sums.n - sums.n2 / sums.n - (sums.hosts - 1)) or 1.0)
    return Prior(mean, (1 - alike) / alike if 0 < alike < 1 else 1e-9 if alike >= 1 else sums.n)


def judge(docs: DataFrame, host: str = "source", max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """One row per document with its counts, ``base_failed``, its host's shrunken failure rate,
    and ``kept``: false if the base rules fail or the host's rate is above ``max_rate``.

    Documents without a host are judged by the base rules alone, and have no rate.  Rows that
    repeat an id are judged each for itself."""
    counts = written(count_features(docs, host), "features")
    hosts = counts.where("host is not null").groupBy("host").agg(F.count("*").alias("n_docs"), F.count_if(any_failed()).alias("n_failed"))
    hosts = written(hosts, "hosts")
    prior = fit_prior(hosts)
    rate = (F.col("n_failed") + prior.mean * prior.weight) / (F.col("n_docs") + prior.weight)
    return counts.join(hosts.select("host", rate.alias("host_rate")), "host", "left").select(
        *(name for name in counts.columns if name not in ("host", "n_lines")),
        base_failed().alias("base_failed"),
        (~base_failed() & (F.coalesce("host_rate", F.lit(0.0)) <= max_rate)).alias("kept"),
        "host_rate",
    )


def run_host_rules(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of ``folder`` judged, by their sources."""
    return judge(read_table(spark, folder, "documents"))
