"""A Parquet table keyed by columns, updated batch by batch and safe to replay.

Each applied batch is written to its own folder ``batch_id=<n>`` with overwrite, so
applying the same batch again (a restart re-running its last batch) rewrites the
same files and changes nothing.  Reading the table keeps, per key, the row of the
highest batch id: a merge-on-read upsert.  A batch write costs only the batch, never
a rewrite of the whole table; :func:`compact` folds the batches into one when the
history grows long.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BATCH_COL = "batch_id"


def _batch_dir(table_path: str, batch_id: int) -> str:
    return f"{table_path}/{BATCH_COL}={batch_id:015d}"


def write_batch(rows: DataFrame, table_path: str, batch_id: int) -> None:
    """Apply one batch of (already one-row-per-key) rows to the table."""
    rows.write.mode("overwrite").parquet(_batch_dir(table_path, batch_id))


def exists(spark: SparkSession, table_path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(table_path)
    return p.getFileSystem(conf).exists(p)


def read(spark: SparkSession, table_path: str, keys: Sequence[str], schema: StructType | None = None) -> DataFrame:
    """The current table: per key, the row from the latest batch that wrote it.
    Resolved with a ``max_by`` aggregate, which combines map-side.  Before the first
    batch the table is empty (with ``schema``, when given)."""
    if schema is not None and not exists(spark, table_path):
        return spark.createDataFrame([], schema)
    raw = spark.read.parquet(table_path)
    values = [c for c in raw.columns if c not in keys and c != BATCH_COL]
    latest = raw.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COL)).alias("_row"))
    return latest.select(*keys, *[F.col("_row")[c].alias(c) for c in values])


def compact(spark: SparkSession, table_path: str, keys: Sequence[str], into: str) -> DataFrame:
    """Write the resolved table as a single batch below ``into`` (a new folder) and
    return it; the caller switches readers to ``into`` once written."""
    current = read(spark, table_path, keys)
    write_batch(current, into, 0)
    return read(spark, into, keys)
