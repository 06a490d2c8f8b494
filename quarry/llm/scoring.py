"""Scores of texts under a back-off language model with Good-Turing discounts (Katz).

A word that was seen after its context takes the discounted share of that count; any other word
shares what the discounts left free, in proportion to its chance after a shorter context.  The
shares after every context add up to one: below single words lies one class for all unseen words.

Grams are known by 64-bit numbers.  Most grams of a corpus are rare, so a table with a row for
each would outgrow the texts several times.  Blocks of texts are kept as packed word numbers
instead.  Each block sends its distinct grams, sorted and packed, to the ranges of numbers they
fall into; a range adds up what all blocks sent and answers with the totals alone, in the order
of the grams it was sent.  Neither the model nor the corpus is held in one place.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.base import in_blocks, in_training, per_block, record_batch, to_arrow, written
from quarry.llm.near_dedup import MIX, WordHashes, mixed
from quarry.sources import read_table

#: Words in the longest gram.
ORDER = 2
#: Counts up to this one are discounted; larger ones are taken as reliable.
RELIABLE = 5
#: Share of one count that stays free after a context whose counts are all reliable.
LEAST_FREE = 0.5
#: Marks before the first word and after the last; no word holds a space.
START, END = b" ", b"  "
FOLDS, HELD_OUT = 5, 1
#: Bytes of text in a block.
BLOCK_BYTES = 8 << 20
#: What blocks and ranges of grams tell each other; ``step`` is a gram length, negative for contexts.
MESSAGE = "block long, step int, part long, gram binary, told binary"
ANSWER = "block long, step int, part long, packed binary, summary array<double>"


class BackoffModel(NamedTuple):
    """``answers`` holds what each block of texts needs to know of its own grams; ``factors`` are
    the discounts by gram length, and ``whole`` is what single words' counts are divided by."""

    grams: DataFrame
    answers: DataFrame
    order: int
    tokens: int
    distinct: int
    factors: list[dict[int, float]]
    whole: float
    log_unseen: float

    @property
    def entries(self) -> DataFrame:
        """The model as a table: gram, n, log_p and order of each gram that was learned, and
        gram, log_backoff and order of each context."""
        fields = fields_of(self.grams, "gram long, n long, log_p double, log_backoff double, order int")
        target, known = to_arrow(fields), _Known(self.order, self.factors, self.whole)

        def run(blocks: pa.Table, answers: pa.Table) -> pa.Table:
            texts, seen, contexts = known.resolve(blocks, answers)
            found = []
            for k, (gram, (n, first, log_p, *_)) in enumerate(zip(texts.grams, seen), 1):
                own = first & (n > 0)
                found.append({"gram": gram[own].view(np.int64), "n": n[own], "log_p": log_p[own], "order": np.full(own.sum(), k)})
            for k, (gram, (first, whole, log_backoff)) in enumerate(zip(texts.grams, contexts), 1):
                own = (first > 0) & (whole > 0)
                found.append({"gram": gram[own].view(np.int64), "log_backoff": log_backoff[own], "order": np.full(own.sum(), k)})
            return pa.Table.from_batches([record_batch({name: [None] * len(part["gram"]) for name in fields.names} | part, target) for part in found])

        return meet(self.grams, self.answers).applyInArrow(run, fields)


def fields_of(df: DataFrame, schema: str):
    return df.sparkSession.createDataFrame([], schema).schema


def meet(grams: DataFrame, answers: DataFrame):
    return grams.groupBy("block").cogroup(answers.groupBy("block"))


def pack(values: np.ndarray) -> bytes:
    """Numbers as bytes, all their lowest bytes first, compressed."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()
    return len(values).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def unpack(packed: bytes, dtype: type) -> np.ndarray:
    n, size = int.from_bytes(packed[:8], "little"), np.dtype(dtype).itemsize
    planes = pa.decompress(packed[8:], n * size, codec="zstd", asbytes=True) if n else b""
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(size, n).T).view(dtype).reshape(n)


def pack_grams(gram: np.ndarray) -> bytes:
    """Grams in sorted runs, as the differences between neighbours."""
    return pack(np.diff(gram, prepend=np.uint64(0)))


def unpack_grams(packed: bytes) -> np.ndarray:
    return np.cumsum(unpack(packed, np.uint64), dtype=np.uint64)


def word_numbers(text: bytes | None, order: int, hashes: WordHashes) -> np.ndarray:
    """The words of a text as numbers, after ``order - 1`` start marks and before an end mark."""
    words = [START] * (order - 1) + (text or b"").lower().split() + [END]
    return np.fromiter(map(hashes.__getitem__, words), dtype=np.uint64, count=len(words))


def longer_grams(grams: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The grams that end at each place but the first, from those of one word less."""
    return mixed(grams[:-1] * MIX[2] + ids[1:] * MIX[3])


def gram_numbers(text: bytes | None, order: int) -> list[np.ndarray]:
    """For each length from 1 to ``order`` the grams that end at each place of a text, which
    starts with ``order - 1`` start marks; places without a full gram hold 0."""
    ids = word_numbers(text, order, WordHashes())
    grams = [ids]
    for k in range(1, order):
        longer = np.zeros_like(ids)
        longer[k:] = longer_grams(grams[-1][k - 1 :], ids[k - 1 :])
        grams.append(longer)
    return grams


def count_grams(blocks: DataFrame, order: int) -> DataFrame:
    """Each block's texts as packed word numbers, with start and end marks, written: the grams
    of every length up to ``order`` and their counts follow from them."""

    def run(ids: list, texts: list) -> dict[str, list]:
        hashes = WordHashes()  # not kept: idle workers would hold on to it
        numbers = [word_numbers(text, order, hashes) for text in texts]
        words, which, n = np.unique(np.concatenate(numbers), return_inverse=True, return_counts=True)
        by_count = np.argsort(-n, kind="stable")  # frequent words get small numbers
        place = np.empty(len(words), np.uint32)
        place[by_count] = np.arange(len(words), dtype=np.uint32)
        return {
            "doc_ids": [ids], "sizes": [pack(np.array([len(x) for x in numbers], np.int64))],
            "words": [pack_grams(words[by_count])], "tokens": [pack(place[which])],
        }

    packed = per_block(blocks, run, "doc_ids array<long>, sizes binary, words binary, tokens binary")
    return written(packed.withColumn("block", F.monotonically_increasing_id()), "block-tokens")


def _fold(doc_id: int) -> int:
    return crc32(str(doc_id).encode()) % FOLDS


def good_turing(counts_of_counts: dict[int, int]) -> dict[int, float]:
    """The factor for each count up to ``RELIABLE``; 1 where the counts of counts give none
    between 0 and 1."""
    once = counts_of_counts.get(1, 0)
    tail = (RELIABLE + 1) * counts_of_counts.get(RELIABLE + 1, 0) / once if once else 1.0
    factors = {}
    for r in range(1, RELIABLE + 1):
        here, more = counts_of_counts.get(r, 0), counts_of_counts.get(r + 1, 0)
        factor = ((r + 1) * more / (r * here) - tail) / (1 - tail) if here and tail < 1 else 1.0
        factors[r] = factor if 0 < factor < 1 else 1.0
    return factors


class _Texts(NamedTuple):
    """A block's distinct grams by length, sorted, and which of them ends at each token (-1 if
    none does); each token's place in its document and its document's place in the block."""

    grams: list[np.ndarray]
    which: list[np.ndarray]
    place: np.ndarray
    doc: np.ndarray
    doc_ids: list


class _Seen(NamedTuple):
    """What a block knows of its distinct grams of one length: their counts, whether it answers
    for them, their chances, and which grams are their contexts and they without their first word."""

    n: np.ndarray
    first: np.ndarray
    log_p: np.ndarray | None
    context: np.ndarray | None
    shorter: np.ndarray | None


def _texts(block: dict, order: int) -> _Texts:
    sizes = unpack(block["sizes"], np.int64)
    gram, to = np.unique(unpack_grams(block["words"]), return_inverse=True)
    last = to.astype(np.int32)[unpack(block["tokens"], np.uint32)]
    doc = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    place = (np.arange(len(doc)) - np.repeat(np.cumsum(sizes) - sizes, sizes)).astype(np.int32)
    grams, which, ids = [gram], [last], gram[last]
    numbers = ids
    for k in range(1, order):
        numbers = np.concatenate([numbers[:1], longer_grams(numbers, ids)])
        gram, last = np.unique(numbers[place >= k], return_inverse=True)
        grams.append(gram)
        which.append(np.full(len(doc), -1, np.int32))
        which[k][place >= k] = last
    return _Texts(grams, which, place, doc, block["doc_ids"])


class _Known(NamedTuple):
    """Turns a block's texts and the answers to it into chances."""

    order: int
    factors: list[dict[int, float]]
    whole: float

    def kept(self, n: np.ndarray, k: int) -> np.ndarray:
        factor = np.ones(RELIABLE + 2)
        for r, value in self.factors[k].items():
            factor[r] = value
        return n * factor[np.minimum(n, RELIABLE + 1)]

    def resolve(self, blocks: pa.Table, answers: pa.Table) -> tuple[_Texts, list[_Seen], list[np.ndarray]]:
        """The texts, and as far as the answers go what is known of grams and, as rows of one
        array by length, of contexts: whether the block answers for them, what their counts are
        divided by, and their back-off weights."""
        texts = _texts(blocks.to_pylist()[0], self.order)
        packed: dict[int, list[bytes]] = {}
        for row in sorted(answers.select(["step", "part", "packed"]).to_pylist(), key=lambda r: r["part"]):
            packed.setdefault(row["step"], []).append(row["packed"])
        seen, contexts = [], []
        for k, which in enumerate(texts.which):
            told = np.concatenate([unpack(p, np.int64) for p in packed[k + 1]])
            n, first = told >> 1, (told & 1).astype(bool)
            whole, context, shorter = self.whole, None, None
            if k:
                at = np.flatnonzero(which >= 0)
                end = np.empty(len(n), np.int64)
                end[which[at]] = at  # any place where the gram ends
                context, shorter = texts.which[k - 1][end - 1], texts.which[k - 1][end]
                if -k not in packed:
                    seen.append(_Seen(n, first, None, context, shorter))
                    break
                contexts.append(np.concatenate([unpack(p, np.float64).reshape(3, -1) for p in packed[-k]], axis=1))
                whole = contexts[-1][1][context]
            with np.errstate(divide="ignore", invalid="ignore"):
                seen.append(_Seen(n, first, np.log10(self.kept(n, k) / whole), context, shorter))
        return texts, seen, contexts


def in_ranges(gram: np.ndarray, bits: int) -> list[tuple[int, slice]]:
    """Sorted grams cut into ``2 ** bits`` ranges of equal width; empty ones are left out."""
    ends = np.searchsorted(gram, np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits)) if bits else []
    cuts = [0, *map(int, ends), len(gram)]
    return [(i, slice(a, b)) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]


def answered(messages: DataFrame, combine: Callable) -> DataFrame:
    """``combine`` takes the place of each sent gram among a range's distinct ones, whether it is
    the first of its kind, and the told numbers of all blocks; it returns numbers for each sent
    gram, one row or several, and a summary of the range."""
    fields = fields_of(messages, ANSWER)
    target = to_arrow(fields)

    def run(sent: pa.Table) -> pa.Table:
        rows = sorted(sent.to_pylist(), key=lambda r: r["block"])
        grams = [unpack_grams(r["gram"]) for r in rows]
        ends = np.cumsum([len(g) for g in grams])
        _, index, which = np.unique(np.concatenate(grams), return_index=True, return_inverse=True)
        first = np.zeros(ends[-1], dtype=bool)
        first[index] = True
        told, summary = combine(which, first, [r["told"] for r in rows])
        answers = [pack(np.ascontiguousarray(part).ravel()) for part in np.split(told, ends[:-1], axis=-1)]
        columns = {name: [r[name] for r in rows] for name in ("block", "step", "part")}
        return pa.Table.from_batches([record_batch(columns | {"packed": answers, "summary": [summary] + [None] * (len(rows) - 1)}, target)])

    return messages.groupBy("step", "part").applyInArrow(run, fields)


def _sum_counts(which: np.ndarray, first: np.ndarray, told: list[bytes]) -> tuple[np.ndarray, list[float]]:
    total = np.bincount(which, weights=np.concatenate([unpack(t, np.int64) for t in told])).astype(np.int64)
    counts = np.bincount(np.minimum(total, RELIABLE + 2), minlength=RELIABLE + 3)
    return total[which] * 2 + first, [float(total.sum()), float((total > 0).sum()), *map(float, counts[1 : RELIABLE + 2])]


def _sum_contexts(which: np.ndarray, first: np.ndarray, told: list[bytes]) -> tuple[np.ndarray, None]:
    kept, n, p_seen = (np.bincount(which, weights=x) for x in np.concatenate([unpack(t, np.float64).reshape(3, -1) for t in told], axis=1))
    free = np.maximum(n - kept, LEAST_FREE)
    whole = np.where(n > 0, kept + free, 0.0)
    log_backoff = np.where(n > 0, np.log10(free / (kept + free) / np.maximum(1 - p_seen, 1e-12)), 0.0)
    return np.stack([first.astype(float), whole[which], log_backoff[which]]), None


def fit_backoff(grams: DataFrame, order: int = ORDER) -> BackoffModel:
    """The model of all counted grams.  The driver receives a few numbers per gram length."""
    bits = max(grams.count() - 1, 0).bit_length()  # about as many ranges as blocks
    fields = fields_of(grams, MESSAGE)
    target = to_arrow(fields)

    def messages(block: int, step: int, gram: np.ndarray, told: np.ndarray) -> pa.RecordBatch:
        parts = in_ranges(gram, bits)
        columns = {
            "block": [block] * len(parts), "step": [step] * len(parts), "part": [i for i, _ in parts],
            "gram": [pack_grams(gram[cut]) for _, cut in parts], "told": [pack(np.ascontiguousarray(told[..., cut]).ravel()) for _, cut in parts],
        }
        return record_batch(columns, target)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))):
            texts = _texts(block, order)
            learned = np.array([i is not None and _fold(i) != HELD_OUT for i in block["doc_ids"]])[texts.doc] & (texts.place >= order - 1)
            for k, (gram, which) in enumerate(zip(texts.grams, texts.which), 1):
                yield messages(block["block"], k, gram, np.bincount(which[learned], minlength=len(gram)))

    answers = written(answered(grams.mapInArrow(count, fields), _sum_counts), "gram-answers")
    sums = [F.sum(F.get("summary", F.lit(i))).alias(f"s{i}") for i in range(RELIABLE + 3)]
    summary = {row["step"]: [int(x) for x in row[1:]] for row in answers.where("summary is not null").groupBy("step").agg(*sums).collect()}
    summaries = [summary.get(k, [0] * (RELIABLE + 3)) for k in range(1, order + 1)]
    factors = [good_turing({r: c for r, c in enumerate(counts, 1) if c}) for _, _, *counts in summaries]
    tokens, distinct, *counts = summaries[0]
    kept = tokens - sum(r * (1 - factors[0][r]) * counts[r - 1] for r in factors[0])
    free = max(tokens - kept, LEAST_FREE)
    known = _Known(order, factors, kept + free)

    def add_up(blocks: pa.Table, told: pa.Table) -> pa.Table:
        texts, seen, contexts = known.resolve(blocks, told)
        k = len(contexts) + 1
        n, first, _, context, shorter = seen[k]
        own, of = first & (n > 0), texts.grams[k - 1]
        n, context, p = n[own], context[own], 10 ** seen[k - 1].log_p[shorter[own]]
        sums = [np.bincount(context, weights=x, minlength=len(of)) for x in (known.kept(n, k), n, p)]
        return pa.Table.from_batches([messages(blocks["block"][0].as_py(), -k, of, np.stack(sums))])

    for k in range(1, order):
        told = answered(meet(grams, answers).applyInArrow(add_up, fields), _sum_contexts)
        # The last answers are not written: what uses them then shares one exchange of the blocks with them.
        answers = answers.unionByName(told if k == order - 1 else written(told, "gram-answers"))
    return BackoffModel(grams, answers, order, tokens, distinct, factors, kept + free, float(np.log10(free / (kept + free))))


class Entries:
    """Values by gram."""

    def __init__(self, gram: np.ndarray, *values: np.ndarray):
        self.gram, first = np.unique(gram, return_index=True)
        self.values = [v[first] for v in values]

    def find(self, gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``gram`` have an entry, and where it is."""
        if not len(self.gram):
            return np.zeros(len(gram), dtype=bool), np.zeros(len(gram), dtype=np.int64)
        at = np.minimum(np.searchsorted(self.gram, gram), len(self.gram) - 1)
        return self.gram[at] == gram, at


def log_chances(at: np.ndarray, order: int, seen: Callable, backoff: Callable, log_unseen: float) -> np.ndarray:
    """log10 of the chance of each token ``at`` a place: it is looked up after its longest
    context, then after ever shorter ones, at the price of each context's back-off weight.
    ``seen`` and ``backoff`` take a length less 1 and the places where grams of it end; they
    return which of these grams have a value, and those values."""
    chances, left = np.zeros(len(at)), np.arange(len(at))
    for k in range(order - 1, -1, -1):
        known, values = seen(k, at[left])
        chances[left[known]] += values
        left = left[~known]
        if k and len(left):
            known, values = backoff(k - 1, at[left] - 1)
            chances[left[known]] += values
    chances[left] += log_unseen
    return chances


def log_chance(grams: list[np.ndarray], seen: Entries, backoff: Entries, log_unseen: float) -> float:
    """log10 of the chance of a text, by the entries of a model."""

    def within(entries: Entries) -> Callable:
        def values(k: int, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            known, entry = entries.find(grams[k][at])
            return known, entries.values[0][entry[known]]

        return values

    at = np.arange(len(grams) - 1, len(grams[0]))
    return float(log_chances(at, len(grams), within(seen), within(backoff), log_unseen).sum())


def score(model: BackoffModel) -> DataFrame:
    """One row per document with its score, and the score of single words with half a count
    added to each.  A NULL text is scored as an empty one, which is its end mark alone."""
    fields = fields_of(model.grams, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")
    target = to_arrow(fields)
    order, tokens, log_unseen = model.order, model.tokens, model.log_unseen
    known = _Known(order, model.factors, model.whole)
    log_all = np.log10(tokens + 0.5 * (model.distinct + 1))

    def run(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        texts, grams, contexts = known.resolve(blocks, answers)

        def seen(k: int, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            gram = texts.which[k][at]
            found = grams[k].n[gram] > 0
            return found, grams[k].log_p[gram[found]]

        def backoff(k: int, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            _, whole, weight = contexts[k]
            gram = texts.which[k][at]
            found = whole[gram] > 0
            return found, weight[gram[found]]

        at = np.flatnonzero(texts.place >= order - 1)
        doc, size = texts.doc[at], len(texts.doc_ids)
        n, word = grams[0].n, texts.which[0][at]
        columns = {
            "doc_id": texts.doc_ids,
            "n_tokens": np.bincount(doc, minlength=size),
            "n_known": np.bincount(doc[n[word] > 0], minlength=size),
            "train_tokens": np.full(size, tokens),
            "base_score": np.bincount(doc, weights=(np.log10(n + 0.5) - log_all)[word], minlength=size),
            "score": np.bincount(doc, weights=log_chances(at, order, seen, backoff, log_unseen), minlength=size),
        }
        return pa.Table.from_batches([record_batch(columns, target)])

    return meet(model.grams, model.answers).applyInArrow(run, fields)


def score_held_out(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """Scores of all documents, learned from four fifths of them; ``held_out`` marks the rest.
    Rows without a doc_id are scored but not learned from."""
    grams = count_grams(in_blocks(docs, BLOCK_BYTES, single_pass=True), order)
    found = score(fit_backoff(grams, order))
    held_out = ~in_training(F.col("doc_id"), FOLDS, HELD_OUT)
    return found.select("doc_id", held_out.alias("held_out"), *found.columns[1:])


def run_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of all documents of ``folder``."""
    return score_held_out(read_table(spark, folder, "documents"))
