"""Near copies by the share of word shingles that two texts have in common.

MinHash values in bands propose candidates.  Folded into a parity bitmap (an odd sketch), the
same values tell high similarities apart by one XOR and a bit count; what passes is confirmed on
the full shingle sets.  Equal sets are compared once, and a large family of candidates is split
into blocks that are compared pair by pair, so no task holds more than two blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.base import per_batch, raw_list, written
from quarry.llm.components import components
from quarry.sources import read_table


class Rule(NamedTuple):
    """Texts are near copies at 100 * intersection >= percent * union of their shingles of
    ``words`` words.  ``bands`` of ``rows`` MinHash values miss one pair in a million at that
    similarity; ``floor`` is five standard errors of the sketch below it."""

    words: int = 3
    percent: int = 85
    bands: int = 30
    rows: int = 6
    floor: float = 0.70


#: Few changed words count as a near copy.
CLOSE = Rule()
#: Added or cut blocks count as well, edits scattered over the whole text less.
BLOCKWISE = Rule(words=5, percent=80, bands=35, rows=5, floor=0.64)
HASHES = 180
SKETCH_BITS = 1024
BLOCK = 1000
CACHED_WORDS = 1_000_000

_random = np.random.default_rng(20_240_229)
FACTORS = _random.integers(1, 1 << 31, (HASHES, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
OFFSETS = _random.integers(0, 1 << 32, (HASHES, 1), dtype=np.uint32)
MIX = _random.integers(1, 1 << 62, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class WordHashes(dict):
    """Word to a 64-bit number, remembered for repeats."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = number = xxhash.xxh3_64_intdigest(word)
        return number


@cache
def word_hashes() -> WordHashes:
    return WordHashes()


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * MIX[0]
    return (x ^ x >> np.uint64(29)) * MIX[1]


def shingles(text: bytes | None, width: int) -> np.ndarray:
    """The sorted distinct shingles of a text as 64-bit numbers; a text with fewer words than a
    shingle has one, of all its words, and a text without words has none."""
    words = (text or b"").lower().split()
    if not words:
        return np.zeros(0, dtype=np.uint64)
    ids = np.fromiter(map(word_hashes().__getitem__, words), dtype=np.uint64, count=len(words))
    width = min(width, len(ids))
    total = np.full(len(ids) - width + 1, width, dtype=np.uint64)
    for k in range(width):
        total = mixed(total + ids[k : k + len(total)] * MIX[2 + k])
    return np.unique(total)


def min_hashes(shingle_set: np.ndarray, n: int) -> np.ndarray:
    """The smallest value of the set under each of ``n`` hash functions."""
    short = (shingle_set >> np.uint64(32)).astype(np.uint32)
    return (FACTORS[:n] * short + OFFSETS[:n]).min(axis=1)


def band_keys(values: np.ndarray, rule: Rule) -> np.ndarray:
    """One number per text and band, from a text's MinHash values per row."""
    bands = values.reshape(-1, rule.bands, rule.rows).astype(np.uint64)
    return mixed((bands * MIX[8 : 8 + rule.rows]).sum(axis=2) + np.arange(rule.bands, dtype=np.uint64) * MIX[15]).view(np.int64)


def odd_sketches(values: np.ndarray) -> np.ndarray:
    """Bitmaps in which every MinHash value flips one bit."""
    n, k = values.shape
    bit = mixed(values.astype(np.uint64) + np.arange(k, dtype=np.uint64) * MIX[14]) >> np.uint64(64 - 10)
    flips = np.bincount((np.arange(n)[:, None] * SKETCH_BITS + bit.astype(np.int64)).ravel(), minlength=n * SKETCH_BITS)
    return np.packbits((flips & 1).astype(np.uint8).reshape(n, -1), axis=1).view(np.uint64)


def sketch_similarity(sketches: np.ndarray, one: np.ndarray, n: int) -> np.ndarray:
    """Estimated similarity of ``one`` to each of ``sketches`` from the bits that differ, with
    ``n`` values in each."""
    differ = np.bitwise_count(sketches ^ one).sum(axis=1, dtype=np.int64)
    odd = np.minimum(2 * differ / SKETCH_BITS, 1 - 1e-9)
    return 1 + SKETCH_BITS * np.log1p(-odd) / (4 * n)


def link(ids: np.ndarray, sets: list[np.ndarray], rule: Rule) -> list[tuple[int, int]]:
    """Each id with the smallest id that it reaches over links within the group."""
    n, sizes, n_hashes = len(ids), np.array([len(s) for s in sets]), rule.bands * rule.rows
    sketches = odd_sketches(np.stack([min_hashes(s, n_hashes) for s in sets]))
    starts, every = np.concatenate([[0], np.cumsum(sizes)]), np.concatenate(sets)
    group = np.arange(n)
    for i in range(n - 1):
        rest = np.arange(i + 1, n)
        rest = rest[(group[rest] != group[i]) & (100 * np.minimum(sizes[rest], sizes[i]) >= rule.percent * np.maximum(sizes[rest], sizes[i]))]
        rest = rest[sketch_similarity(sketches[rest], sketches[i], n_hashes) >= rule.floor]
        if not len(rest):
            continue
        lengths = sizes[rest]
        ends = np.cumsum(lengths)
        values = every[np.arange(ends[-1]) + np.repeat(starts[rest] - ends + lengths, lengths)]
        at = np.minimum(np.searchsorted(sets[i], values), sizes[i] - 1)
        common = np.add.reduceat((sets[i][at] == values).astype(np.int64), ends - lengths)
        for j in rest[100 * common >= rule.percent * (lengths + sizes[i] - common)]:
            group[group == group[j]] = group[i]
    lowest = np.full(n, np.iinfo(np.int64).max)
    np.minimum.at(lowest, group, ids)
    return [(int(a), int(b)) for a, b in zip(ids, lowest[group]) if a != b]


def signatures(docs: DataFrame, rule: Rule) -> DataFrame:
    """doc_id, the size of the shingle set, a 128-bit digest of the set and its band keys."""

    def run(columns: list[list]) -> dict[str, list]:
        sets = [shingles(text, rule.words) for text in columns[1]]
        values = np.zeros((len(sets), rule.bands * rule.rows), dtype=np.uint32)
        for row, one in zip(values, sets):
            if len(one):
                row[:] = min_hashes(one, len(row))
        return {
            "doc_id": columns[0],
            "n_shingles": [len(s) for s in sets],
            "content": [xxhash.xxh3_128_digest(s.tobytes()) for s in sets],
            "bands": list(band_keys(values, rule)),
        }

    named = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return per_batch(named, ["doc_id", "text"], run, "doc_id long, n_shingles long, content binary, bands array<long>")


def families(distinct: DataFrame) -> DataFrame:
    """(node, component) of the texts that share a band with another, directly or through others."""
    keyed = distinct.select("doc_id", F.explode("bands").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first != last")
    return components(keyed.join(shared, "key").select(F.col("doc_id").alias("a"), F.col("first").alias("b")))


def confirm(docs: DataFrame, family: DataFrame, rule: Rule) -> DataFrame:
    """Links (a, b) between members of a family, enough to connect all that belong together."""
    sizes = family.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    own, other = F.col("own"), F.col("other")
    placed = (
        family.join(sizes, "component")
        .withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .where("blocks = 1 or own != other")
        .select(F.col("node").alias("doc_id"), "component", F.least(own, other).alias("i"), F.greatest(own, other).alias("j"))
    )
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    group = ["component", "i", "j"]
    # Members grow with the corpus, so they are merged with the texts at every size, not broadcast.
    sent = texts.join(placed.hint("merge"), "doc_id").select(*group, "doc_id", "text").repartition(*group).sortWithinPartitions(*group)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, ids, sets = None, [], []

        def linked() -> pa.RecordBatch:
            found = link(np.array(ids, dtype=np.int64), sets, rule) if len(ids) > 1 else []
            return pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], names=["a", "b"])

        for batch in batches:
            for *key, doc_id, text in zip(*(raw_list(c) for c in batch.columns)):
                if key != now:
                    yield linked()
                    now, ids, sets = key, [], []
                if len(one := shingles(text, rule.words)):
                    ids.append(doc_id)
                    sets.append(one)
        yield linked()

    return sent.mapInArrow(run, "a long, b long")


def find_near_copies(docs: DataFrame, rule: Rule = CLOSE) -> DataFrame:
    """One row per document: the size of its shingle set, the smallest doc_id that it reaches
    over links, and whether it is that document.

    Texts without words are linked with nothing.  Rows that repeat a doc_id stand for one
    document; a row without a doc_id is linked with nothing and kept.
    """
    signed = written(signatures(docs, rule), "signatures")
    distinct = written(
        signed.where("n_shingles > 0 and doc_id is not null")
        .groupBy("content")
        .agg(F.min("doc_id").alias("first"), F.first("bands").alias("bands"))
        .withColumnRenamed("first", "doc_id"),
        "distinct-sets",
    )
    joined = components(confirm(docs, families(distinct), rule))
    reached = distinct.select("content", "doc_id").join(joined, F.col("doc_id") == F.col("node"), "left")
    reached = reached.select("content", F.coalesce("component", "doc_id").alias("reached"))
    found = signed.select("doc_id", "n_shingles", "content").join(reached, "content", "left")
    component = F.when(F.col("doc_id").isNull() | (F.col("n_shingles") == 0), F.col("doc_id")).otherwise(F.col("reached"))
    return found.select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")
    )


def drop_near_copies(docs: DataFrame, rule: Rule = CLOSE) -> DataFrame:
    """``docs`` with one document of every group of near copies, the one with the smallest doc_id."""
    dropped = written(find_near_copies(docs, rule).where("not kept").select("doc_id").distinct(), "near-copies")
    return docs.join(dropped.hint("merge"), "doc_id", "left_anti").select(docs.columns)


def run_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Near copies among all documents of ``folder``."""
    return find_near_copies(read_table(spark, folder, "documents"))
