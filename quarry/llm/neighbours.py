"""Nearest neighbours by inner product through a multi-index over learned binary codes.

Vectors get binary codes from rotations learned on a bounded sample.  A code is split into
bytes and each byte is indexed.  Two codes within a Hamming radius must be close in at least
one byte, so probing close byte values finds every code within the radius; the candidates are
then ranked by their real inner products.  The index is built in blocks of rows of similar
length, so a few long rows, which are near to many queries, are not lost among short ones; every
query visits every block.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.base import written
from quarry.sources import read_table

SAMPLE_ROWS = 20_000
BLOCK_ROWS = 4_096
ROTATIONS = 2
#: Rows that a query ranks in every block, for each neighbour wanted; smaller blocks are ranked whole.
RANKED = 10
#: Byte values by their number of set bits.
BY_WEIGHT = [np.flatnonzero(np.bitwise_count(np.arange(256, dtype=np.uint8)) <= w) for w in range(9)]


class Codes(NamedTuple):
    """A learned code.  Rows are lengthened to the norm of the longest row beside them, which
    turns the largest inner product into the smallest angle; ``radius`` held 95 % of true
    neighbours in the sample."""

    centre: np.ndarray
    rotation: np.ndarray
    radius: int = 0

    def encode(self, rows: np.ndarray, norm: np.ndarray | float) -> np.ndarray:
        """Codes of rows lengthened to ``norm``; a query's is its own."""
        bits = (lengthened(rows, norm) - self.centre) @ self.rotation > 0
        return np.packbits(np.pad(bits, ((0, 0), (0, -bits.shape[1] % 64))), axis=1)


def lengthened(rows: np.ndarray, norm: np.ndarray | float) -> np.ndarray:
    """Rows divided by ``norm``, with one more component that brings them to length 1."""
    rows = rows / np.broadcast_to(norm, len(rows))[:, None]
    return np.column_stack([rows, np.sqrt(np.maximum(0, 1 - (rows * rows).sum(axis=1)))])


def differing_bits(codes: np.ndarray, code: np.ndarray) -> np.ndarray:
    return np.bitwise_count(codes.view(np.uint64) ^ code.view(np.uint64)) @ np.ones(codes.shape[1] // 8, dtype=np.int32)


def fit_codes(sample: np.ndarray, longest: float, k: int, seed: int = 7) -> Codes:
    """Rotations that bring the sample close to the corners of a cube, and the search radius.
    Each row is lengthened to the upper end of its band of norms, as in the index."""
    rng, n, wide = np.random.default_rng(seed), len(sample), sample.shape[1] + 1
    norms = np.linalg.norm(sample, axis=1)
    upper = longest * 0.5 ** np.floor(np.maximum(0, np.log2(longest / norms)))
    full = lengthened(sample, upper)
    centre, rotations = full.mean(axis=0), []
    _, _, main = np.linalg.svd((full - centre).T @ (full - centre))
    main = main[: wide - 1].T  # the direction without spread carries nothing
    for _ in range(ROTATIONS):
        turn, _ = np.linalg.qr(rng.normal(size=(wide - 1, wide - 1)))
        for _ in range(30):
            flat = (full - centre) @ main
            left, _, right = np.linalg.svd(flat.T @ np.where(flat @ turn > 0, 1.0, -1.0))
            turn = left @ right
        rotations.append(main @ turn)
    codes = Codes(centre, np.hstack(rotations))
    tried = rng.choice(n, min(n, 200), replace=False)
    near = np.argsort(-(sample[tried] @ full[:, :-1].T), axis=1)[:, : k + 1]
    known = codes.encode(sample, upper)
    apart = [differing_bits(known[rows], code) for rows, code in zip(near, codes.encode(sample[tried], norms[tried]))]
    return codes._replace(radius=int(np.quantile(apart, 0.95)))


class MultiIndex:
    """The codes of one block of rows, indexed by each of their bytes."""

    def __init__(self, codes: np.ndarray):
        self.codes, (n, self.parts) = codes, codes.shape
        keys = codes.astype(np.int64) + 256 * np.arange(self.parts)
        order = np.argsort(keys.T, axis=1, kind="stable")
        self.rows = order.ravel()
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(keys.ravel(), minlength=256 * self.parts))])

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """All rows whose code differs from ``code`` in at most ``radius`` bits."""
        low, more = divmod(min(radius, 8 * self.parts), self.parts)
        probes = np.concatenate(
            [256 * p + (code[p] ^ BY_WEIGHT[low if p <= more else low - 1]) for p in range(self.parts) if low or p <= more]
        )
        starts = self.starts[probes]
        sizes = self.starts[probes + 1] - starts
        at = np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
        found = np.zeros(len(self.codes), dtype=bool)
        found[self.rows[at]] = True
        rows = np.flatnonzero(found)
        return rows[differing_bits(self.codes[rows], code) <= radius]

    def nearest(self, code: np.ndarray, radius: int, least: int) -> np.ndarray:
        """Rows within ``radius``, which is widened until it holds ``least`` rows or all."""
        while len(rows := self.within(code, radius)) < min(least, len(self.codes)):
            radius += max(2, radius // 8)
        return rows


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components and is not zero."""
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.coalesce(F.forall(vector, number) & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The ``k`` rows with the largest inner product for every row that ``is_query`` marks.

    ``vectors`` has columns vec_id and embedding.  Codes are fitted on ``sample_rows`` rows and
    every row is indexed.  Rows without an id, with an unusable vector or with another length
    than most take no part.  Of equal vectors only the ``k + 1`` smallest ids can be among the
    nearest, so the rest is left out of the index.  Fewer than ``k`` rows give all of them.
    """
    clean = vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"), is_query.alias("is_query")
    )
    clean = written(clean, "vectors")
    fields = "query_id long, vec_id long, score double"
    length = clean.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if length is None:
        return clean.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    clean = clean.where(F.size("vector") == length["n"])
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    longest = clean.agg(F.max(norm)).first()[0]
    by_hash = clean.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).select("vector").toPandas()
    codes = clean.sparkSession.sparkContext.broadcast(fit_codes(np.stack(by_hash["vector"]), longest, k))

    # Norms in one band differ by a factor of two at most, so there are a few bands, at most 2,100.
    band = F.floor(F.greatest(F.lit(0.0), F.log2(F.lit(longest) / norm)))
    sizes = clean.groupBy(band.alias("band")).count().orderBy("band").collect()
    shares = [-(-row["count"] // BLOCK_ROWS) for row in sizes]
    first, n_blocks = np.cumsum([0, *shares[:-1]]).tolist(), sum(shares)
    bands = clean.sparkSession.createDataFrame(
        [(row["band"], start, share) for row, start, share in zip(sizes, first, shares)], "band long, start long, share long"
    )
    copies = Window.partitionBy("vector").orderBy("vec_id")
    index = clean.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).withColumn("band", band)
    index = index.join(F.broadcast(bands), "band").select(
        (F.col("start") + F.pmod(F.xxhash64("vec_id"), "share")).alias("block"), F.lit(False).alias("asks"), "vec_id", "vector"
    )
    asked = clean.where("is_query").select(
        F.explode(F.expr(f"sequence(0L, {n_blocks - 1}L)")).alias("block"), F.lit(True).alias("asks"), "vec_id", "vector"
    )
    width = length["n"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = multi = None
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            blocks, asks, ids = (batch.column(c).to_numpy(zero_copy_only=False) for c in range(3))
            rows = batch.column(3).flatten().to_numpy().reshape(-1, width)
            edges = np.flatnonzero(np.diff(blocks * 2 + asks)) + 1
            for low, high in zip([0, *edges], [*edges, len(ids)]):
                if low == high:
                    continue
                if blocks[low] != block:
                    block, multi, held = blocks[low], None, []
                if not asks[low]:
                    held.append((ids[low:high], rows[low:high]))
                elif held:
                    if multi is None:
                        known_ids, known = (np.concatenate(x) for x in zip(*held))
                        multi = MultiIndex(codes.value.encode(known, np.linalg.norm(known, axis=1).max()))
                    yield ranked(multi, known_ids, known, ids[low:high], rows[low:high])

    def ranked(multi: MultiIndex, known_ids: np.ndarray, known: np.ndarray, ids: np.ndarray, rows: np.ndarray) -> pa.RecordBatch:
        out = []
        for query_id, query, code in zip(ids, rows, codes.value.encode(rows, np.linalg.norm(rows, axis=1))):
            near = multi.nearest(code, codes.value.radius, RANKED * (k + 1))
            near = near[known_ids[near] != query_id]
            score = (known[near] * query).sum(axis=1)
            best = np.lexsort((known_ids[near], -score))[:k]
            out.append((np.full(len(best), query_id), known_ids[near][best], score[best]))
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], names=["query_id", "vec_id", "score"])

    by_block = index.union(asked).repartition(n_blocks, "block").sortWithinPartitions("block", "asks")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        by_block.mapInArrow(search, fields)
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def run_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest rows of every twentieth vector of ``folder``."""
    return nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
