"""Session-level helpers: where jobs write, and single evaluation of costly columns."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write their tables and streaming checkpoints below it, so every
    executor and a restarted driver see the same files.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster "
            "or pass an explicit output path")
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/aerolog/{job}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` writes below the shared root."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    folder = f"{shared_root(spark)}/aerolog/rdd-checkpoints"
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def evaluate_once(df: DataFrame) -> DataFrame:
    """Evaluate every column of ``df`` once per row before later filters use them.

    Catalyst pushes a filter below the projections it reads and substitutes
    their expressions into it; for deep decode-and-parse trees referenced
    several times (the request checks) that multiplies the work per row.  A
    one-row ``inline`` Generate is a node filters cannot cross, so the
    expensive columns are computed once and later predicates read them as
    plain values.  It adds no shuffle and stays in whole-stage codegen.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))


@contextmanager
def arrow_batches_of(spark: SparkSession, n_bytes: int) -> Iterator[None]:
    """Jobs run inside hand rows to Python in batches of about ``n_bytes``, or single rows where these are larger.

    For tables with rows of megabytes: by default dozens are gathered, and executors hold them twice outside the heap.
    """
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, str(n_bytes))
    try:
        yield
    finally:
        spark.conf.set(key, before)
