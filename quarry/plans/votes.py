"""Crowd labels: stance votes of several workers on the same posts.

One input row is one worker's answer on one post.  Posts are identified by their text
(the same text can appear under two ids).  A NULL answer flag counts as false, and a
label is a post's *majority* when at least two of its answer rows chose it.  Every
figure is built from per-post tallies (an aggregate combined map-side) joined back
where needed; no pairs of workers are ever formed.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.scalars import month_key, parse_ntz
from quarry.session import cut_lineage, cut_lineage_measured
from quarry.sources import schemas
from quarry.sources.readers import read_table, scan_csv
from quarry.sources.sinks import sink_table, sink_text

STANCES = ["supports", "opposes", "neutral"]
POST = "item_text"
CREATED_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\+00:00$"


def _flag(label: str) -> F.Column:
    return F.coalesce(F.col(f"answer_{label}"), F.lit(False))


def post_tallies(votes: DataFrame) -> DataFrame:
    """Per post: votes for each stance, whether any worker marked it targeted, and the
    number of answer rows (repeats counted)."""
    return votes.groupBy(POST).agg(
        *[F.count_if(_flag(s)).alias(f"v_{s}") for s in STANCES],
        F.bool_or(F.coalesce(F.col("answer_targeted_yes"), F.lit(False))).alias("flagged"),
        F.count("*").alias("n_answers"),
    )


def agreement(votes: DataFrame) -> DataFrame:
    """Per stance, the share of posts with at least one, at least two and exactly three
    votes for it."""
    t = post_tallies(votes)
    aggs = []
    for s in STANCES:
        v = F.col(f"v_{s}")
        aggs += [
            F.avg((v >= 1).cast("double")).alias(f"{s}_1"),
            F.avg((v >= 2).cast("double")).alias(f"{s}_2"),
            F.avg((v == 3).cast("double")).alias(f"{s}_3"),
        ]
    one = t.agg(*aggs)
    rows = ", ".join(f"'{s}', {s}_1, {s}_2, {s}_3" for s in STANCES)
    return one.selectExpr(f"stack({len(STANCES)}, {rows}) as (label, share_1, share_2, share_3)")


def majority_labels(tallies: DataFrame, min_votes: int = 2) -> DataFrame:
    return tallies.select(
        POST,
        "flagged",
        *[(F.col(f"v_{s}") >= F.lit(min_votes)).alias(f"m_{s}") for s in STANCES],
    )


def monthly_majority(votes: DataFrame) -> DataFrame:
    """Per month (the first seven characters of the post time, no zone shift), the share
    of the month's distinct posts whose majority is each stance, and with none."""
    maj = majority_labels(post_tallies(votes))
    post_months = votes.select(POST, month_key("created_time").alias("month")).distinct()
    j = post_months.join(maj, POST, "inner")
    none = ~(F.col("m_supports") | F.col("m_opposes") | F.col("m_neutral"))
    return j.groupBy("month").agg(
        *[F.avg(F.col(f"m_{s}").cast("double")).alias(f"share_{s}") for s in STANCES],
        F.avg(none.cast("double")).alias("share_none"),
    )


def flag_share(votes: DataFrame) -> DataFrame:
    """Per stance, its majority posts and the share of them marked targeted by at least
    one worker (NULL when the stance has no majority post)."""
    maj = majority_labels(post_tallies(votes))
    aggs = []
    for s in STANCES:
        aggs += [
            F.count_if(F.col(f"m_{s}")).alias(f"{s}_n"),
            F.count_if(F.col(f"m_{s}") & F.col("flagged")).alias(f"{s}_f"),
        ]
    one = maj.agg(*aggs)
    rows = ", ".join(f"'{s}', {s}_n, {s}_f" for s in STANCES)
    out = one.selectExpr(f"stack({len(STANCES)}, {rows}) as (label, n_majority, n_flagged)")
    return out.select(
        "label",
        F.col("n_majority").cast("bigint"),
        F.try_divide(F.col("n_flagged").cast("double"), F.col("n_majority").cast("double")).alias("share_flagged"),
    )


def worker_agreement(votes: DataFrame) -> DataFrame:
    """Per worker, how often each of their stance answers agrees with the other workers
    on the same post: for every answer and stance, the worker's flag is compared with
    whether a strict majority of the *other workers'* answers chose that stance.  An
    assignment counts once.  Answers on posts that nobody else answered are not compared.
    Built from per-post tallies minus the worker's own, so no worker pairs are formed.

    Columns: ``worker_id, n_answers, n_compared, agreement_rate`` (the share of
    compared (answer, stance) decisions that agree), lowest agreement first.
    """
    answers = votes.dropDuplicates(["assignment_id"])
    t = post_tallies(answers).select(POST, F.col("n_answers").alias("_all"), *[f"v_{s}" for s in STANCES])
    flags = answers.select("worker_id", POST, *[_flag(s).cast("bigint").alias(f"a_{s}") for s in STANCES])
    own = flags.groupBy("worker_id", POST).agg(
        F.count("*").alias("_own"), *[F.sum(f"a_{s}").alias(f"o_{s}") for s in STANCES]
    )
    rows = flags.join(own, ["worker_id", POST]).join(t, POST)
    others = F.col("_all") - F.col("_own")
    agree_terms = []
    for s in STANCES:
        others_choose = (F.col(f"v_{s}") - F.col(f"o_{s}")) * 2 > others
        agree_terms.append(((F.col(f"a_{s}") == 1) == others_choose).cast("int"))
    agree = agree_terms[0] + agree_terms[1] + agree_terms[2]
    compared = others > 0
    per_worker = rows.groupBy("worker_id").agg(
        F.count("*").alias("n_answers"),
        F.count_if(compared).alias("n_compared"),
        F.sum(F.when(compared, agree)).alias("_agree"),
    )
    return per_worker.select(
        "worker_id",
        "n_answers",
        "n_compared",
        F.try_divide(F.col("_agree").cast("double"), (F.col("n_compared") * len(STANCES)).cast("double")).alias(
            "agreement_rate"
        ),
    ).orderBy(F.asc_nulls_last("agreement_rate"), F.asc("worker_id"))


def stance_answers(votes: DataFrame) -> DataFrame:
    """How often each worker chose each stance (its place in ``STANCES``) on each post, over
    answers with exactly one stance; an assignment counts once.  Posts are named by a digest
    of their text, so the text is not moved with every round of an iteration."""
    flags = [_flag(s).cast("int") for s in STANCES]
    stance = F.when(reduce(add, flags) == 1, flags[1] + 2 * flags[2])
    answers = votes.dropDuplicates(["assignment_id"]).select(F.sha2(POST, 256).alias("post"), POST, "worker_id", stance.alias("stance"))
    return answers.where(F.col("stance").isNotNull() & F.col(POST).isNotNull())


def consensus_labels(votes: DataFrame, rounds: int = 20, smoothing: float = 0.1) -> DataFrame:
    """One stance per post, from all answers weighted by how reliable their workers appear.

    Expectation maximisation between two tables.  Posts hold the probability of each stance, at
    first the share of answers for it.  Workers hold how often they choose a stance where
    another (or the same) one is true, which follows from the posts' probabilities; these follow
    in turn from the workers' figures, multiplied as sums of logarithms.  Both steps are
    aggregates combined map-side, so a very active worker or a much answered post is no hot
    task; adaptive execution splits such a key in the joins.  These are merges, as a broadcast in
    every round would pile up in the driver.

    Columns: ``item_text, label, confidence, n_answers``.  Equal probabilities go to the first
    of ``STANCES``.  Answers without a worker are those of one unknown worker."""
    answers = cut_lineage(stance_answers(votes).fillna("", ["worker_id"]))
    texts = answers.groupBy("post").agg(F.first(POST).alias(POST), F.count("*").alias("n_answers"))
    tallies = cut_lineage(answers.groupBy("post", "worker_id", "stance").agg(F.count("*").alias("n")))
    span = range(len(STANCES))
    shares = {f"p{s}": F.avg((F.col("stance") == s).cast("double")) for s in span}
    means = {f"p{s}": F.avg(f"p{s}") for s in span}
    posts, priors = cut_lineage_measured(answers.groupBy("post").agg(*(c.alias(n) for n, c in shares.items())), **means)

    for _ in range(rounds if priors["p0"] is not None else 0):
        judged = tallies.join(posts.hint("merge"), "post")
        sums = judged.groupBy("worker_id").agg(
            *(F.sum(F.when(F.col("stance") == k, F.col("n") * F.col(f"p{s}")).otherwise(0.0)).alias(f"c{s}{k}") for s in span for k in span)
        )

        def chance(s: int, k: int) -> F.Column:
            """The worker's probability of answering ``k`` where ``s`` is true."""
            return (smoothing + F.col(f"c{s}{k}")) / (len(STANCES) * smoothing + reduce(add, (F.col(f"c{s}{j}") for j in span)))

        logs = sums.select("worker_id", *(F.array(*(F.log(chance(s, k)) for k in span)).alias(f"log{s}") for s in span))
        evidence = tallies.join(logs.hint("merge"), "worker_id").groupBy("post").agg(
            *(F.sum(F.col("n") * F.get(f"log{s}", "stance")).alias(f"e{s}") for s in span)
        )
        # A stance that no post can have any more stays out; its logarithm would not exist.
        possible = [s for s in span if priors[f"p{s}"]]
        scores = {s: F.col(f"e{s}") + math.log(priors[f"p{s}"]) for s in possible}
        largest = F.array_max(F.array(*scores.values()))
        weights = evidence.select("post", *((F.exp(scores[s] - largest) if s in scores else F.lit(0.0)).alias(f"p{s}") for s in span))
        total = reduce(add, (F.col(f"p{s}") for s in span))
        posts, priors = cut_lineage_measured(weights.select("post", *((F.col(f"p{s}") / total).alias(f"p{s}") for s in span)), **means)

    best = F.greatest(*(F.col(f"p{s}") for s in span))
    label = F.coalesce(*(F.when(F.col(f"p{s}") >= best - 1e-12, F.lit(STANCES[s])) for s in span))
    return texts.join(posts.hint("merge"), "post").select(POST, label.alias("label"), best.alias("confidence"), "n_answers")


# ---------------------------------------------------------------- ingestion


def typed_answers(votes: DataFrame) -> DataFrame:
    """One row per assignment with the post time parsed as UTC wall time and its month;
    unparsable times give NULL."""
    created = parse_ntz("created_time", CREATED_RE)
    d = votes.dropDuplicates(["assignment_id"])
    return d.select(
        "assignment_id",
        "item_id",
        "worker_id",
        "item_text",
        created.alias("created_at"),
        F.when(created.isNotNull(), F.substring("created_time", 1, 7)).alias("month"),
        *schemas.VOTE_FLAGS,
    )


def read_crowd_export(spark: SparkSession, csv_path: str) -> DataFrame:
    """The quoted CSV export of crowd answers: doubled quotes, dotted header names, and
    rows shorter than the header kept (missing cells are NULL).  Columns not used by
    the analyses are dropped; answer flags are read as booleans."""
    raw = scan_csv(spark, csv_path, None, multiline=True)
    cols = []
    for src, dst in schemas.CROWD_EXPORT_NAMES.items():
        if src not in raw.columns:
            cols.append(F.lit(None).alias(dst))
            continue
        c = F.col(f"`{src}`")
        if dst in schemas.VOTE_FLAGS:
            c = F.lower(c).try_cast("boolean")
        elif dst == "work_time_in_seconds":
            c = c.try_cast("bigint")
        cols.append(c.alias(dst))
    return raw.select(*cols).select(*[F.col(f.name).cast(f.dataType) for f in schemas.CROWD_VOTES.fields])


def ingest_job(spark: SparkSession, csv_path: str, output_path: str) -> DataFrame:
    """Land the crowd export as a typed table, one row per assignment."""
    return sink_table(typed_answers(read_crowd_export(spark, csv_path)), output_path)


def agreement_report_job(spark: SparkSession, csv_path: str, output_path: str) -> str:
    """Read the crowd export and write the agreement shares as text lines."""
    out = agreement(read_crowd_export(spark, csv_path))
    return sink_text(out, output_path, template="%s\t%.4f\t%.4f\t%.4f", single_file=True, order_by=["label"])


# ---------------------------------------------------------------- table runners


def _v(spark, base):
    return read_table(spark, base, "crowd_votes")


def run_votes_agreement(spark, base):
    return agreement(_v(spark, base))


def run_votes_monthly_majority(spark, base):
    return monthly_majority(_v(spark, base))


def run_votes_flag_share(spark, base):
    return flag_share(_v(spark, base))


def run_votes_worker_agreement(spark, base):
    return worker_agreement(_v(spark, base))


def run_crowd_votes_ingest(spark, base):
    """Land the answers as a typed table in a fresh work folder; returns it."""
    from quarry.session import work_path

    return sink_table(typed_answers(_v(spark, base)), work_path(spark, "crowd-ingest"))


def run_votes_consensus_labels(spark, base):
    return consensus_labels(_v(spark, base))
