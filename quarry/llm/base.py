"""What the jobs on documents share: reading whole texts in Arrow batches and written intermediates."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import work_path

ASCII_WORD = rb"[^\x20\x09-\x0D]+"


#: Bytes of text that are worked on together where documents meet what was found for them.
BLOCK_BYTES = 32 << 20


def written(df: DataFrame, name: str, *partition_by: str) -> DataFrame:
    """``df`` written as Parquet in the shared work folder and read back, so that later
    steps neither repeat it nor depend on the executors that made it."""
    path = work_path(df.sparkSession, name)
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, *order: str) -> DataFrame:
    """``df`` with its rows' places in ``order``, from 0, as ``position``; NULL comes first.

    Rows are sorted in ranges, so none of them pass through one task: a row's place is that in
    its range and the number of rows in the ranges before it.  ``df`` is read twice, and rows
    equal in ``order`` share a range.
    """
    at = F.monotonically_increasing_id()
    ranges = written(df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", at), "sorted")
    ranges = ranges.withColumn("range", F.shiftright("at", 33))
    before = Window.partitionBy(F.lit(0)).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranges.groupBy("range").agg(F.min("at").alias("start"), F.count("*").alias("n"))  # one row per range
    offsets = sizes.select("range", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("start")).alias("offset"))
    return ranges.join(offsets, "range").select(*df.columns, (F.col("at") + F.col("offset")).alias("position"))


def in_blocks(docs: DataFrame, block_bytes: int = BLOCK_BYTES, single_pass: bool = False) -> DataFrame:
    """doc_id, text and block, written; a block holds about ``block_bytes`` of text, whatever
    ids the rows have.  For a ``single_pass`` nothing is written; another one might deal the
    rows differently."""
    fields = docs.sparkSession.createDataFrame([], "doc_id long, text string, block long").schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, seen = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
            block = pa.array(first + (seen + np.cumsum(sizes)) // block_bytes, pa.int64())
            seen += int(sizes.sum())
            yield pa.RecordBatch.from_arrays([*batch.columns, block], names=["doc_id", "text", "block"])

    blocks = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, fields)
    return blocks if single_pass else written(blocks, "blocks")


def per_block(
    blocks: DataFrame, fn: Callable[[list[int | None], list[bytes | None]], dict[str, np.ndarray]], schema: str
) -> DataFrame:
    """``fn`` over the ids and texts of each block, without moving them; adds column block.  A
    block that two tasks read is handed over in two parts."""
    fields = blocks.sparkSession.createDataFrame([], schema + ", block long").schema
    target = to_arrow(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, ids, texts = None, [], []

        def done() -> pa.RecordBatch:
            found = fn(ids, texts)
            return record_batch(found | {"block": np.full(len(next(iter(found.values()))), now)}, target)

        for batch in batches:
            for doc_id, text, block in zip(*(raw_list(c) for c in batch.columns)):
                if block != now:
                    if ids:
                        yield done()
                    now, ids, texts = block, [], []
                ids.append(doc_id)
                texts.append(text)
        if ids:
            yield done()

    return blocks.select("doc_id", "text", "block").mapInArrow(run, fields)


def in_training(doc_id: Column, folds: int, held_out: int) -> Column:
    """Whether a document is learned from: its id's CRC-32 picks one of ``folds`` folds, and
    one of them is held out.  A row without an id is never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds != held_out, F.lit(False))


def per_batch(
    df: DataFrame, columns: list[str], fn: Callable[[list[list]], dict[str, list]], schema: str
) -> DataFrame:
    """``fn`` over Arrow batches of ``columns``; text arrives as UTF-8 bytes.  ``fn`` takes one
    list per column and returns the output columns as lists or arrays."""
    fields = df.sparkSession.createDataFrame([], schema).schema
    target = to_arrow(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield record_batch(fn([raw_list(batch.column(i)) for i in range(len(columns))]), target)

    return df.select(*columns).mapInArrow(run, fields)


def to_arrow(fields) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(fields)


def record_batch(columns: dict[str, list], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) for f in schema], schema=schema)


def raw_list(column: pa.Array) -> list:
    """Values of an Arrow column as Python objects, text as its UTF-8 bytes."""
    if pa.types.is_string(column.type):
        column = column.view(pa.binary())
    elif pa.types.is_large_string(column.type):
        column = column.view(pa.large_binary())
    return column.to_pylist()
