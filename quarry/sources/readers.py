"""Readers for the supported input formats.

Every reader takes explicit paths and, where the format carries no types, a declared
schema.  Parquet is the columnar default: filters and column selections made later
reach the scan (``PushedFilters`` / ``ReadSchema`` in ``explain``).
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.scalars import field


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored under ``base_dir`` (``<base_dir>/<name>.parquet``)."""
    return spark.read.parquet(os.path.join(base_dir, f"{name}.parquet"))


def scan_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: T.StructType | None = None,
    *,
    sep: str = ",",
    header: bool = True,
    null_value: str | None = None,
    mode: str = "PERMISSIVE",
    multiline: bool = False,
    dates: dict[str, str] | None = None,
) -> DataFrame:
    """Headered CSV with doubled-quote escaping.  Without a schema every column is text,
    as the file stores it.  ``PERMISSIVE`` keeps short rows, padding them with NULLs.
    ``dates`` maps text columns to a datetime pattern (``yyyy-MM-dd HH:mm``); they are
    parsed into zone-less timestamps, unparsable text becoming NULL."""
    df = _read_csv(spark, path, schema, sep, header, null_value, mode, multiline)
    for name, fmt in (dates or {}).items():
        parsed = F.try_to_timestamp(F.col(name).cast("string"), F.lit(fmt)).cast("timestamp_ntz")
        df = df.withColumn(name, parsed)
    return df


def _read_csv(spark, path, schema, sep, header, null_value, mode, multiline) -> DataFrame:
    reader = (
        spark.read.option("header", header)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", mode)
        .option("multiLine", multiline)
    )
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", False)
    return reader.csv(path)


def scan_tsv(spark: SparkSession, path: str | list[str], schema: T.StructType | None = None) -> DataFrame:
    """Tab-separated file whose missing values are written ``\\N``."""
    return scan_csv(spark, path, schema, sep="\t", null_value="\\N")


def scan_jsonl(spark: SparkSession, path: str | list[str], schema: T.StructType) -> DataFrame:
    """JSON Lines, one (possibly nested) object per line, read with a declared schema."""
    return spark.read.schema(schema).option("mode", "PERMISSIVE").json(path)


def scan_json_document(spark: SparkSession, path: str | list[str], schema: T.StructType) -> DataFrame:
    """Files that each hold one JSON document: an array of records.  Spark splits the
    work across files, not within one document."""
    return spark.read.schema(schema).option("multiLine", True).json(path)


def scan_json_columns(spark: SparkSession, path: str, value_type: T.DataType, key: str = "row") -> DataFrame:
    """A column-keyed JSON document ``{"col": {"row": value, ...}, ...}`` turned into
    rows: one row per inner key, one column per outer key."""
    raw = spark.read.text(path, wholetext=True)
    parsed = raw.select(F.from_json("value", T.MapType(T.StringType(), T.MapType(T.StringType(), value_type))).alias("m"))
    cells = parsed.select(F.explode("m").alias("column", "cells")).select(
        "column", F.explode("cells").alias(key, "value")
    )
    return cells.groupBy(key).pivot("column").agg(F.first("value"))


def scan_text_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Raw text lines as one ``line`` column."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def scan_text_fields(
    lines: DataFrame, sep: str, fields: dict[str, int], line_col: str = "line"
) -> DataFrame:
    """Pick fields by position (negative counts from the end) out of delimited lines;
    ``n_fields`` tells how many the line had."""
    cols: list[Column] = [F.size(F.split(F.col(line_col), _escape(sep), -1)).alias("n_fields")]
    cols += [field(line_col, sep, i).alias(name) for name, i in fields.items()]
    return lines.select(*cols)


def _escape(sep: str) -> str:
    import re

    return re.escape(sep)


def date_range(spark: SparkSession, start: str, periods: int, step: str = "1 day") -> DataFrame:
    """A timestamp spine: ``periods`` rows from ``start`` in steps of ``step``."""
    base = F.lit(start).cast("timestamp_ntz")
    return spark.range(periods).select(
        (base + F.col("id").cast("int") * F.expr(f"INTERVAL {step}")).alias("ts")
    )


def random_table(
    spark: SparkSession,
    n: int,
    normal: Iterable[str] = (),
    integers: dict[str, int] | None = None,
    seed: int = 0,
) -> DataFrame:
    """``n`` rows of standard-normal columns and uniform integers in ``[0, k)``."""
    cols: list[Column] = [F.col("id")]
    for i, name in enumerate(normal):
        cols.append(F.randn(seed + i).alias(name))
    for j, (name, k) in enumerate((integers or {}).items()):
        cols.append(F.floor(F.rand(seed + 1000 + j) * k).cast("bigint").alias(name))
    return spark.range(n).select(*cols)
