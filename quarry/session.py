"""Session-level helpers: the shared work folder and lineage cuts."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set by whoever owns the session (a folder every
    executor can reach).  Only a local-mode session that has none gets a fresh
    private folder, so tests and notebooks work out of the box.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    path = tempfile.mkdtemp(prefix="quarry-checkpoint-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the shared checkpoint root for one job's output."""
    root = checkpoint_root(spark)
    return os.path.join(root, "quarry-work", f"{name}-{uuid.uuid4().hex[:12]}")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder so a lost executor does not
    force recomputation of the whole upstream plan."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def cut_lineage_measured(df: DataFrame, **measures: Column) -> tuple[DataFrame, dict]:
    """Like :func:`cut_lineage`, and the values of aggregates over ``df``, taken while it is
    written.  One job for each round of an iteration that must know when to stop."""
    observed = Observation()
    written = cut_lineage(df.observe(observed, *(column.alias(name) for name, column in measures.items())))
    return written, observed.get
