"""Preparing a corpus for training: language, exact and near copies, personal data, packing.

Each stage takes ``(spark, docs, folder)`` and returns the documents it keeps, with the columns
it was given; the last returns where every piece of text lies in the training sequences.
Between stages the documents are written as Parquet and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.llm import exact_dedup, language, near_dedup, packing, surrogates
from quarry.llm.base import written
from quarry.sources import read_table


def keep_identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in which a language can be told; NULL texts and those without a letter go."""
    return language.keep_identified(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text, the one with the largest doc_id; rows without an id stay."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies, also of those with a block added or cut."""
    return near_dedup.drop_near_copies(docs, near_dedup.BLOCKWISE)


def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with surrogates for personal data under the session's key."""
    return surrogates.with_surrogates(docs, surrogates.session_key(spark))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences of all documents."""
    return packing.pack(docs, packing.default_vocabulary())


STAGES = [
    ("language", keep_identified),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("personal data", replace_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
