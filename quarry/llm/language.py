"""Language identification that allows for several languages in one text.

A text's letter trigrams are read as drawn from a mixture of languages.  Expectation
maximisation estimates each language's share, and the set of languages is the one whose
likelihood, less a penalty per language, is largest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.base import in_training, per_batch, raw_list, record_batch, to_arrow
from quarry.sources import read_table

UNKNOWN = "und"
BUCKETS = 1 << 16

#: Bytes as the model reads them: a-z lower-cased, other ASCII as a space, the rest as they are.
FOLD = np.array([c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256)], dtype=np.uint32)


def has_letter(text: bytes | None) -> bool:
    return bool(text) and any(map(str.isalpha, text.decode()))


def gram_codes(text: bytes) -> np.ndarray:
    """Buckets of the byte trigrams of a text; those made of spaces alone count for nothing."""
    folded = FOLD[np.frombuffer(b" " + text + b" ", dtype=np.uint8)]
    gram = folded[:-2] << 16 | folded[1:-1] << 8 | folded[2:]
    return (gram[gram != 0x202020] * np.uint32(2654435761)) >> np.uint32(16)


def count_grams(docs: DataFrame) -> DataFrame:
    """How often each language's documents hold each trigram bucket: (lang, bucket, n)."""
    fields = "lang string, bucket int, n long"
    schema = to_arrow(docs.sparkSession.createDataFrame([], fields).schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), raw_list(batch.column(1))):
                if lang not in counts:
                    counts[lang] = np.zeros(BUCKETS, dtype=np.int64)
                counts[lang] += np.bincount(gram_codes(text), minlength=BUCKETS)
        for lang, n in counts.items():
            buckets = np.flatnonzero(n)
            yield record_batch({"lang": [lang] * len(buckets), "bucket": buckets, "n": n[buckets]}, schema)

    known = docs.where("lang is not null and text is not null").select("lang", "text")
    return known.mapInArrow(run, fields).groupBy("lang", "bucket").agg(F.sum("n").alias("n"))


class LanguageModel:
    """Trigram probabilities by language; ``languages`` x ``BUCKETS`` numbers."""

    def __init__(self, languages: list[str], counts: np.ndarray, penalty: float = 5.0):
        self.languages = languages
        smooth = counts + 0.5
        self.chance = np.ascontiguousarray((smooth / smooth.sum(axis=1, keepdims=True)).T) if languages else counts.T
        self.penalty = penalty

    def _mixture(self, chance: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
        share = np.full(chance.shape[1], 1 / chance.shape[1])
        for _ in range(30):
            total = chance @ share
            new = share * (weight / total @ chance) / weight.sum()
            moved = np.abs(new - share).max()
            share = new
            if moved < 1e-3:
                break
        return share, float(weight @ np.log(chance @ share))

    def shares(self, text: bytes | None) -> dict[str, float]:
        """The languages of a text with their shares, largest first; none without a letter."""
        if not self.languages or not has_letter(text):
            return {}
        n = np.bincount(gram_codes(text), minlength=BUCKETS)
        buckets = np.flatnonzero(n)
        chance, weight = self.chance[buckets], n[buckets].astype(float)
        share, _ = self._mixture(chance, weight)
        order = np.argsort(-share, kind="stable")
        best, found = -np.inf, {}
        for k in range(1, len(order) + 1):
            share, fit = self._mixture(chance[:, order[:k]], weight)
            fit -= k * self.penalty * np.log(weight.sum() + 1)
            if fit <= best:
                break
            best, found = fit, {self.languages[j]: float(s) for j, s in zip(order[:k], share)}
        return dict(sorted(found.items(), key=lambda x: (-x[1], x[0])))


def fit_languages(docs: DataFrame) -> LanguageModel:
    """Learn from the ``text`` and ``lang`` of all rows that have both.  The driver receives at
    most one count per language and bucket, whatever the corpus holds."""
    rows = count_grams(docs).toPandas()
    languages = sorted(rows["lang"].unique())
    counts = np.zeros((len(languages), BUCKETS))
    counts[np.searchsorted(languages, rows["lang"]) if languages else [], rows["bucket"].astype(int)] = rows["n"]
    return LanguageModel(languages, counts)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, the main language, its share of the text and all languages with their shares.
    A text that is NULL or has no letter is ``und`` with score 0."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(columns: list[list]) -> dict[str, list]:
        found = [shared.value.shares(text) for text in columns[1]]
        return {
            "doc_id": columns[0],
            "lang_pred": [next(iter(x), UNKNOWN) for x in found],
            "score": [min(1.0, next(iter(x.values()), 0.0)) for x in found],
            "languages": [list(x.items()) for x in found],
        }

    named = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return per_batch(named, ["doc_id", "text"], run, "doc_id long, lang_pred string, score double, languages map<string,double>")


def identify_held_out(docs: DataFrame) -> DataFrame:
    """Languages of all documents, learned from four fifths of them; ``held_out`` marks the rest."""
    train = in_training(F.col("doc_id"), 5, 0)
    found = identify(docs, fit_languages(docs.where(train)))
    return found.select("doc_id", (~in_training(F.col("doc_id"), 5, 0)).alias("held_out"), "lang_pred", "score", "languages")


def keep_identified(docs: DataFrame) -> DataFrame:
    """``docs`` without the texts in which no language can be told: those that are NULL or have
    no letter.  Where no row names a language there is nothing to learn from, and all texts with
    a letter stay."""
    shared = docs.sparkSession.sparkContext.broadcast(fit_languages(docs.where(in_training(F.col("doc_id"), 5, 0))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            texts = raw_list(batch.column(batch.schema.get_field_index("text")))
            kept = [bool(model.shares(text)) if model.languages else has_letter(text) for text in texts]
            yield batch.filter(pa.array(kept, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def run_language(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of all documents of ``folder``."""
    return identify_held_out(read_table(spark, folder, "documents"))
