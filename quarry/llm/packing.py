"""Packing tokenised documents into training sequences of a fixed length.

Packing needs only how many pieces there are of each length, at most ``capacity`` numbers
whatever the corpus holds.  The plan for these counts is made once: sets of pieces that
provably dominate every alternative are fixed first, and best fit packs the rest.  Pieces
then find their place by their rank among the pieces of equal length.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.base import raw_list, record_batch, to_arrow, written
from quarry.sources import read_table

CAPACITY = 2048
END = (0).to_bytes(4, "little")
#: The vocabulary's split pattern.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Unicode's white space, as the split pattern reads it.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: No token crosses from white space into text other than by one leading space.
CHUNK = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
CACHED = 300_000

PIECES = T.StructType(
    [T.StructField(n, T.LongType()) for n in ("doc_id", "piece", "start", "length", "ids_crc32", "part", "rank")]
)


class ChunkIds(dict):
    """Token ids of a chunk of text as little-endian 32-bit numbers, remembered for repeats."""

    def __init__(self, ranks: bytes):
        import tiktoken

        super().__init__()
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})

    def __missing__(self, chunk: str) -> bytes:
        ids = np.asarray(self.encoding.encode_ordinary(chunk), dtype="<u4").tobytes()
        if len(chunk) <= 40:
            if len(self) >= CACHED:
                self.clear()
            self[chunk] = ids
        return ids

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, CHUNK.findall(text)))


def cut(length: int, capacity: int) -> list[tuple[int, int]]:
    """Start and length of a document's pieces: all full but the first."""
    first = (length - 1) % capacity + 1
    return [(0, first), *((start, capacity) for start in range(first, length, capacity))]


def tokenise(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """The pieces of every document, each with its rank among pieces of its length in its part.

    ``vocabulary`` is a byte-pair rank file read on the driver.  A document is its ids and an
    end id 0; NULL counts as empty.
    """
    with open(vocabulary, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    schema = to_arrow(PIECES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks, seen, part = ChunkIds(ranks.value), defaultdict(int), TaskContext.get().partitionId()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), raw_list(batch.column(1))):
                ids = memoryview(chunks.encode((text or b"").decode()) + END)
                for piece, (start, length) in enumerate(cut(len(ids) // 4, capacity)):
                    rows.append(
                        (doc_id, piece, start, length, zlib.crc32(ids[4 * start : 4 * (start + length)]), part, seen[length])
                    )
                    seen[length] += 1
            yield record_batch(dict(zip(schema.names, zip(*rows))) if rows else {n: [] for n in schema.names}, schema)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECES)


class Bins(NamedTuple):
    """So many equal sequences, each holding pieces of these lengths."""

    copies: int
    lengths: tuple[int, ...]


def reduce_pairs(counts: np.ndarray, capacity: int) -> list[Bins]:
    """Fix sets that dominate every other feasible set with their largest piece, and take them
    out of ``counts``: a full piece, a pair that fills a sequence exactly, a piece that fits
    with no other, and the best pair where no third piece could join any pair."""
    fixed = []
    for length in range(capacity, 0, -1):
        while counts[length]:
            room = capacity - length
            counts[length] -= 1
            partners = np.flatnonzero(counts[1 : room + 1]) + 1
            counts[length] += 1
            if not len(partners):
                copies, lengths = int(counts[length]), (length,)
            else:
                best, least = int(partners[-1]), int(partners[0])
                second = least if counts[least] > 1 + (least == length) else int(partners[1]) if len(partners) > 1 else capacity
                if best != room and least + second <= room:
                    break
                copies = int(counts[length] // 2 if best == length else min(counts[length], counts[best]))
                lengths = (length, best)
            for x in lengths:
                counts[x] -= copies
            fixed.append(Bins(copies, lengths))
    return fixed


def best_fit(counts: np.ndarray, capacity: int) -> list[Bins]:
    """Best fit over lengths in falling order, all pieces of a length at a time."""
    by_room: dict[int, list[Bins]] = defaultdict(list)
    for length in range(capacity, 0, -1):
        left = int(counts[length])
        while left:
            room = next((r for r in range(length, capacity) if by_room.get(r)), None)
            if room is None:
                each = min(capacity // length, left)
                by_room[capacity - each * length].append(Bins(left // each, (length,) * each))
                left %= each
                continue
            bins = by_room[room].pop()
            each = min(room // length, left)
            copies = min(bins.copies, left // each)
            by_room[room - each * length].append(Bins(copies, bins.lengths + (length,) * each))
            if copies < bins.copies:
                by_room[room].append(Bins(bins.copies - copies, bins.lengths))
            left -= copies * each
    return [bins for group in by_room.values() for bins in group]


def plan(counts: np.ndarray, capacity: int) -> list[Bins]:
    """Sequences for ``counts[n]`` pieces of each length n."""
    counts = counts.copy()
    return reduce_pairs(counts, capacity) + best_fit(counts, capacity)


def pack(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """Every piece of every document with its sequence and its offset there.

    Rows repeating a doc_id are packed as documents of their own.  A row without an id keeps
    its NULL.
    """
    pieces = written(tokenise(docs, vocabulary, capacity), "pieces")
    cells = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for row in cells.groupBy("length").agg(F.sum("n").alias("n")).collect():  # one row per length
        counts[row.length] = row.n

    taken, places, sequence = defaultdict(int), [], 0
    for bins in plan(counts, capacity):
        offset = 0
        for length in bins.lengths:
            places.append((length, taken[length], sequence, offset))
            taken[length] += bins.copies
            offset += length
        sequence += bins.copies
    places = np.array(sorted(places), dtype=np.int64).reshape(-1, 4)
    starts = places[:, 0] << 48 | places[:, 1]

    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = cells.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    ranked = pieces.join(first, ["length", "part"]).select(
        "doc_id", F.col("piece").cast("int"), "start", "length", "ids_crc32", (F.col("first") + F.col("rank")).alias("rank")
    )
    fields = T.StructType([*ranked.schema.fields[:-1], *(T.StructField(n, T.LongType()) for n in ("sequence_id", "offset"))])
    schema = to_arrow(fields)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch.column(3).to_numpy(), batch.column(5).to_numpy()
            at = places[np.searchsorted(starts, length << 48 | rank, side="right") - 1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(at[:, 2] + rank - at[:, 1]), pa.array(at[:, 3])], schema=schema
            )

    return ranked.mapInArrow(place, fields)


def default_vocabulary() -> str:
    """The rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def run_packing(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of ``folder`` packed."""
    return pack(read_table(spark, folder, "documents"), default_vocabulary())
