"""Exact duplicates, found through a minimal perfect hash over digests seen before.

A registry of known digests is a table of small leaves.  Each leaf has the seed under which
its digests fall on distinct slots with none left empty; a slot holds the full digest, the
document that stays for it and the number of its copies.  A lookup computes one slot and
compares the stored bytes, so a digest that was never registered is always told apart; such
documents are grouped among themselves.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from quarry.llm.base import per_batch, written
from quarry.sources import read_table

#: Digests per leaf on average.  Finding a seed takes about e^n tries for a leaf of n.
LEAF_SIZE = 4
PRIME = 2**31 - 1


class Registry(NamedTuple):
    """``leaves`` has columns leaf, seed and slots, the latter in the order of the hash."""

    leaves: DataFrame
    n_leaves: int


def digest_documents(docs: DataFrame) -> DataFrame:
    """SHA-256 of every text with A-Z lower-cased (NULL as empty), and three numbers cut from
    it that place it in a registry."""

    def digest(columns: list[list]) -> dict[str, list]:
        ids, texts = columns
        digests = [hashlib.sha256((text or b"").lower()).digest() for text in texts]
        words = np.frombuffer(b"".join(digests), dtype="<u4").reshape(-1, 8).astype(np.int64)
        return {
            "doc_id": ids,
            "digest": digests,
            "leaf_key": words[:, 0] << 31 | words[:, 1] >> 1,
            "a": words[:, 2] % PRIME,
            "b": words[:, 3] % (PRIME - 1) + 1,
        }

    named = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return per_batch(named, ["doc_id", "text"], digest, "doc_id long, digest binary, leaf_key long, a long, b long")


def group_digests(digests: DataFrame) -> DataFrame:
    """One row per digest: the largest doc_id stays, and ``group_size`` rows carry it."""
    return digests.groupBy("digest", "leaf_key", "a", "b").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )


@F.pandas_udf(LongType())
def _perfect_seed(a: pd.Series, b: pd.Series) -> pd.Series:
    def search(a: np.ndarray, b: np.ndarray) -> int:
        a, b, n = np.asarray(a), np.asarray(b), len(a)
        if n == 1:
            return 0
        full, first, step = (1 << n) - 1, 0, 256
        while True:
            seeds = np.arange(first, first + step)[:, None]
            hit = np.bitwise_or.reduce(1 << ((a + seeds * b) % PRIME % n), axis=1) == full
            if hit.any():
                return first + int(hit.argmax())
            first, step = first + step, min(step * 2, 1 << 16)

    return pd.Series([search(x, y) for x, y in zip(a, b)])


def _slot(a: Column, b: Column, seed: Column, size: Column) -> Column:
    return ((a + seed * b) % PRIME % size).cast("int")


def build_registry(groups: DataFrame) -> Registry:
    """The minimal perfect hash over distinct digests, as ``group_digests`` gives them."""
    n_leaves = max(1, groups.count() // LEAF_SIZE)
    members = groups.groupBy(F.pmod("leaf_key", F.lit(n_leaves)).alias("leaf")).agg(
        F.collect_list(F.struct("digest", "a", "b", "keep_id", "group_size")).alias("members")
    )
    seeded = members.withColumn("seed", _perfect_seed(F.col("members.a"), F.col("members.b")))
    in_order = F.array_sort(
        F.transform(
            "members",
            lambda m: F.struct(
                _slot(m.a, m.b, F.col("seed"), F.size("members")).alias("slot"), m.digest, m.keep_id, m.group_size
            ),
        )
    )
    return Registry(written(seeded.select("leaf", "seed", in_order.alias("slots")), "digest-registry"), n_leaves)


def match_documents(digests: DataFrame, registry: Registry) -> DataFrame:
    """One row per row of ``digests`` with the document that stays for its text.

    Registered texts take ``keep_id`` and ``group_size`` from their slot.  All others are
    grouped among themselves.  A text whose rows all lack an id has no ``keep_id``; its rows
    are all kept.  Rows that repeat the id of the document that stays are kept with it.
    """
    slot = F.col("slots")[_slot(F.col("a"), F.col("b"), F.col("seed"), F.size("slots"))]
    looked_up = (
        digests.withColumn("leaf", F.pmod("leaf_key", F.lit(registry.n_leaves)))
        .join(registry.leaves, "leaf", "left")
        .select("doc_id", "digest", "leaf_key", "a", "b", slot.alias("slot"))
        .withColumn("known", F.coalesce(F.col("slot.digest") == F.col("digest"), F.lit(False)))
    )
    new = group_digests(looked_up.where(~F.col("known"))).select(
        F.col("digest").alias("new_digest"), F.col("keep_id").alias("new_keep_id"), F.col("group_size").alias("new_size")
    )
    joined = looked_up.join(new, ~F.col("known") & (F.col("digest") == F.col("new_digest")), "left")
    keep_id = F.when(F.col("known"), F.col("slot.keep_id")).otherwise(F.col("new_keep_id"))
    return joined.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.when(F.col("known"), F.col("slot.group_size")).otherwise(F.col("new_size")).alias("group_size"),
        (keep_id.isNull() | F.coalesce(F.col("doc_id") == keep_id, F.lit(False))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
        F.col("known").alias("in_registry"),
    )


def count_in(registry: Registry, digests: DataFrame) -> Registry:
    """``registry`` with the rows of ``digests`` that it knows counted in their slots; a larger
    doc_id among them takes over as the document that stays."""
    groups = group_digests(digests).withColumn("leaf", F.pmod("leaf_key", F.lit(registry.n_leaves)))
    at = _slot(F.col("a"), F.col("b"), F.col("seed"), F.size("slots"))
    known = groups.join(registry.leaves, "leaf").where(F.col("slots")[at].digest == F.col("digest"))
    entry = F.struct(at.alias("slot"), F.struct("keep_id", "group_size"))
    changes = known.groupBy("leaf").agg(F.map_from_entries(F.collect_list(entry)).alias("changes"))

    def merged(slot: Column) -> Column:
        more = F.col("changes")[slot.slot]
        return F.struct(
            slot.slot.alias("slot"),
            slot.digest.alias("digest"),
            F.greatest(slot.keep_id, more.keep_id).alias("keep_id"),
            (slot.group_size + F.coalesce(more.group_size, F.lit(0))).alias("group_size"),
        )

    leaves = registry.leaves.join(changes, "leaf", "left").select("leaf", "seed", F.transform("slots", merged).alias("slots"))
    return Registry(written(leaves, "digest-registry"), registry.n_leaves)


def find_copies(docs: DataFrame) -> DataFrame:
    """Exact copies within one table.

    Documents with ids up to the mean are the history: all their distinct digests are registered.
    Later documents are looked up there and counted in; those whose text is new are grouped among
    themselves.  Where the history ends changes the work, not the result.
    """
    digests = written(digest_documents(docs), "digests")
    middle = digests.agg(F.avg("doc_id")).first()[0]
    old = F.coalesce(F.col("doc_id") <= F.lit(middle).cast("double"), F.lit(False))
    registry = build_registry(group_digests(digests.where(old)))
    return match_documents(digests, count_in(registry, digests.where(~old)))


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` without exact copies; of equal texts the one with the largest doc_id stays.
    Rows without a doc_id stay."""
    dropped = find_copies(docs).where("not kept and doc_id is not null").select("doc_id").distinct()
    return docs.join(written(dropped, "copies").hint("merge"), "doc_id", "left_anti").select(docs.columns)


def run_exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Exact copies among all documents of ``folder``."""
    return find_copies(read_table(spark, folder, "documents"))
