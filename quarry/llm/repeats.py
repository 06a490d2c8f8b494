"""Removal of long passages that occur more than once.

Every 200-byte string is filed under its anchor, the piece with the smallest hash within it, so
equal strings always have equal anchors.  Neighbouring strings with the same anchor form a
stretch.  Equal stretches repeat as a whole; only stretches that share an anchor and differ are
taken apart, once each, into their single strings.  Nothing is compared pair by pair.

Blocks of texts send the hashes of anchors, stretches and strings, sorted and packed, to the
ranges they fall into, each hash once, and are told how often it occurs in all blocks.  An anchor
that occurs more often than one of its stretches has others, too.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.base import in_blocks, per_block, record_batch, to_arrow, written
from quarry.llm.near_dedup import mixed
from quarry.llm.scoring import MESSAGE, answered, fields_of, in_ranges, meet, pack, pack_grams, unpack
from quarry.sources import read_table

#: Bytes of a string that must not occur twice, and of the piece that anchors it.
LENGTH, PIECE = 200, 100
#: Texts are hashed in parts of so many strings.
PART = 1 << 20
#: Bytes of text in a block.
BLOCK_BYTES = 16 << 20
#: What blocks ask about.
ANCHORS, STRETCHES, STRINGS = 1, 2, 3

_random = np.random.default_rng(7_919)
BYTES = _random.integers(0, 1 << 63, 256, dtype=np.uint64)
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


@cache
def powers(base: np.uint64) -> np.ndarray:
    """The powers of ``base`` for every place in a part."""
    every = np.full(PART + LENGTH, base, dtype=np.uint64)
    every[0] = 1
    return np.cumprod(every, out=every)


def prefix_sums(text: np.ndarray) -> np.ndarray:
    """Sums from which the hash of any window follows."""
    sums = np.zeros(len(text) + 1, dtype=np.uint64)
    np.cumsum(BYTES[text] * powers(BASE)[: len(text)], out=sums[1:])
    return sums


def window_hashes(sums: np.ndarray, width: int, start: int = 0, end: int | None = None) -> np.ndarray:
    """The hashes of the windows of ``width`` bytes that begin from ``start`` up to ``end``."""
    end = len(sums) - width if end is None else end
    return mixed((sums[start + width : end + width] - sums[start:end]) * powers(INVERSE)[start:end])


def smallest_in(keys: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every window of ``width`` keys, from running minima of blocks."""
    rows = -(-len(keys) // width)
    padded = np.full(rows * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[: len(keys)] = keys
    grid = padded.reshape(rows, width)
    ahead = np.minimum.accumulate(grid, axis=1).ravel()
    behind = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(keys) - width + 1
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are in the sorted array ``known``."""
    if not len(known):
        return np.zeros(len(values), dtype=bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def stretches(text: bytes | None):
    """For each part of a text: (offset, start, end, anchor, stretch, sums).  From ``offset`` on,
    ``start`` and ``end`` bound the places where a stretch's strings begin; ``anchor`` and
    ``stretch`` are hashes, and ``sums`` gives those of single strings."""
    text = text or b""
    for offset in range(0, len(text) - LENGTH + 1, PART):
        part = text[offset : offset + PART + LENGTH - 1]
        sums = prefix_sums(np.frombuffer(part, dtype=np.uint8))
        pieces = window_hashes(sums, PIECE)
        place = np.arange(len(pieces), dtype=np.uint64)
        best = smallest_in(pieces >> np.uint64(24) << np.uint64(24) | place, LENGTH - PIECE + 1) & np.uint64((1 << 24) - 1)
        start = np.concatenate([[0], np.flatnonzero(np.diff(best)) + 1])
        end = np.append(start[1:], len(best))
        whole = [xxhash.xxh3_64_intdigest(part[a : b + LENGTH - 1]) for a, b in zip(start.tolist(), end.tolist())]
        yield offset, start, end, pieces[best[start].astype(np.int64)], np.array(whole, dtype=np.uint64), sums


def pack_texts(docs: DataFrame) -> DataFrame:
    """Each block's texts as one compressed row, written."""

    def run(ids: list, texts: list) -> dict[str, list]:
        texts = [text or b"" for text in texts]
        packed = pa.compress(b"".join(texts), codec="zstd", asbytes=True)
        return {"doc_ids": [ids], "sizes": [list(map(len, texts))], "texts": [packed]}

    blocks = per_block(in_blocks(docs, BLOCK_BYTES, single_pass=True), run, "doc_ids array<long>, sizes array<long>, texts binary")
    return written(blocks.withColumn("block", F.monotonically_increasing_id()), "block-texts")


def unpack_texts(block: dict) -> list[bytes]:
    ends = np.cumsum([0, *block["sizes"]]).tolist()
    texts = pa.decompress(block["texts"], ends[-1], codec="zstd", asbytes=True) if ends[-1] else b""
    return [texts[a:b] for a, b in zip(ends, ends[1:])]


def anchors_and_stretches(texts: list[bytes]) -> np.ndarray:
    """The anchor, hash and text of every stretch, as rows."""
    found = [np.stack([anchor, whole, np.full(len(whole), i, np.uint64)]) for i, text in enumerate(texts) for *_, anchor, whole, _ in stretches(text)]
    return np.concatenate([np.zeros((3, 0), np.uint64), *found], axis=1)


def take_apart(texts: list[bytes], chosen: np.ndarray) -> np.ndarray:
    """The hashes of all strings in the ``chosen`` stretches of ``texts``."""
    found = [np.zeros(0, np.uint64)]
    for text in texts:
        for _, start, end, _, whole, sums in stretches(text):
            found += [window_hashes(sums, LENGTH, start[i], end[i]) for i in np.flatnonzero(among(whole, chosen))]
    return np.concatenate(found)


def add_counts(which: np.ndarray, first: np.ndarray, told: list[bytes]) -> tuple[np.ndarray, None]:
    """For each hash sent how often it occurs in all blocks, doubled, and 1 more for the first to send it."""
    total = np.bincount(which, weights=np.concatenate([unpack(t, np.int64) for t in told])).astype(np.int64)
    return total[which] * 2 + first, None


class Repeats(NamedTuple):
    """What a block knows of its stretches: those that repeat, those in which only some strings
    may, and the distinct strings it has to ask about, with their counts in the block."""

    whole: np.ndarray
    partly: np.ndarray
    strings: np.ndarray
    counts: np.ndarray


def told(answers: pa.Table, step: int) -> np.ndarray:
    """The answers of all ranges to a block's hashes, in the order of the hashes."""
    rows = sorted((r for r in answers.select(["step", "part", "packed"]).to_pylist() if r["step"] == step), key=lambda r: r["part"])
    return np.concatenate([np.zeros(0, np.int64), *(unpack(r["packed"], np.int64) for r in rows)])


def compare(texts: list[bytes], answers: pa.Table) -> Repeats:
    anchor, stretch, text = anchors_and_stretches(texts)
    _, of = np.unique(anchor, return_inverse=True)
    stretch, at = np.unique(stretch, return_index=True)
    n_anchor, answer = (told(answers, ANCHORS) >> 1)[of[at]], told(answers, STRETCHES)
    n, first = answer >> 1, (answer & 1).astype(bool)
    others = n_anchor > n
    apart = others & first
    holders = np.unique(text[at[apart]]).tolist()
    # A stretch that comes apart twice here repeats, so its strings may count twice.
    strings, counts = np.unique(take_apart([texts[i] for i in holders], stretch[apart]), return_counts=True)
    return Repeats(stretch[(n > 1) & (n_anchor > 1)], stretch[others & (n == 1)], strings, counts)


def cut(text: bytes, whole: np.ndarray, partly: np.ndarray, single: np.ndarray) -> tuple[int, int, bytes]:
    """Bytes and runs removed from a text, and what is left, given the sorted hashes of
    stretches that repeat, of those in which some strings do, and of these strings."""
    change = np.zeros(len(text) + 1, dtype=np.int64)
    for offset, start, end, _, stretch, sums in stretches(text):
        repeated = among(stretch, whole)
        again = np.repeat(repeated, end - start)
        for i in np.flatnonzero(among(stretch, partly) & ~repeated):
            again[start[i] : end[i]] = among(window_hashes(sums, LENGTH, start[i], end[i]), single)
        at = np.flatnonzero(again) + offset
        change[at] += 1
        change[at + LENGTH] -= 1
    gone = np.cumsum(change[:-1]) > 0
    runs = int((gone & ~np.concatenate([[False], gone[:-1]])).sum()) if len(gone) else 0
    return int(gone.sum()), runs, np.frombuffer(text, dtype=np.uint8)[~gone].tobytes()


def remove_repeats(docs: DataFrame) -> DataFrame:
    """One row per document: its bytes, the bytes and runs removed, and the digest and bytes of
    what is left.

    Every byte goes that lies in a 200-byte string which also starts elsewhere, in the same text
    or another.  A NULL text counts as empty.  What is left may end inside a character, so it is
    given as bytes.
    """
    blocks = pack_texts(docs)
    bits = max(blocks.count() - 1, 0).bit_length()  # about as many ranges as blocks
    questions = fields_of(blocks, MESSAGE)
    asked = to_arrow(questions)

    def ask(block: int, step: int, hashes: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        ranges = in_ranges(hashes, bits)
        columns = {
            "block": [block] * len(ranges), "step": [step] * len(ranges), "part": [i for i, _ in ranges],
            "gram": [pack_grams(hashes[cut]) for _, cut in ranges], "told": [pack(counts[cut]) for _, cut in ranges],
        }
        return record_batch(columns, asked)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))):
            anchor, stretch, _ = anchors_and_stretches(unpack_texts(block))
            yield ask(block["block"], ANCHORS, *np.unique(anchor, return_counts=True))
            yield ask(block["block"], STRETCHES, *np.unique(stretch, return_counts=True))

    def count_strings(block: pa.Table, answers: pa.Table) -> pa.Table:
        row = block.to_pylist()[0]
        found = compare(unpack_texts(row), answers)
        return pa.Table.from_batches([ask(row["block"], STRINGS, found.strings, found.counts)])

    answers = written(answered(blocks.mapInArrow(count, questions), add_counts), "stretch-answers")
    # These answers are not written: what uses them shares one exchange of the blocks with them.
    of_strings = answered(meet(blocks, answers).applyInArrow(count_strings, questions), add_counts)
    fields = fields_of(blocks, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
    target = to_arrow(fields)

    def run(block: pa.Table, answers: pa.Table) -> pa.Table:
        row = block.to_pylist()[0]
        texts = unpack_texts(row)
        found = compare(texts, answers)
        single = found.strings[told(answers, STRINGS) > 3]  # more than once
        rows = []
        for doc_id, text in zip(row["doc_ids"], texts):
            removed, runs, kept = cut(text, found.whole, found.partly, single)
            rows.append((doc_id, len(text), removed, runs, hashlib.sha256(kept).hexdigest(), kept))
        return pa.Table.from_batches([record_batch(dict(zip(fields.names, zip(*rows))), target)])

    return meet(blocks, answers.unionByName(of_strings)).applyInArrow(run, fields)


def run_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated passages removed from all documents of ``folder``."""
    return remove_repeats(read_table(spark, folder, "documents")).drop("kept")
