"""Spark session defaults and shared scratch folders.

Jobs that must cut lineage or write intermediate files use the folder that the
cluster names in ``spark.checkpoint.dir``. Only when that setting is absent (a
laptop or a test run) is a local folder created and registered.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "ballotmap", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with UTC time and adaptive execution switched on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder.

    A local folder is registered only for a local master with nothing configured;
    on a cluster a missing setting is an error, since executors could not reach it.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder on shared storage; executors must reach it")
        configured = tempfile.mkdtemp(prefix="ballotmap-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for files written by one job run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/ballotmap-{name}-{uuid.uuid4().hex}"


#: A task sorts about so many rows, so that they fit into its memory.
ROWS_PER_TASK = 1_000_000


def tasks_for(rows: DataFrame) -> int:
    """Number of tasks among which ``rows`` should be shuffled to be sorted without spilling.

    Adaptive execution sizes partitions by their compressed bytes. Rows that repeat their texts take 15 times as much in
    memory, so they are counted instead.
    """
    return max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // ROWS_PER_TASK))


def freeze(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably and cut its lineage (survives executor loss)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a parquet table in a fresh folder of the shared checkpoint root and read it back.

    Like :func:`freeze` it cuts the lineage and survives executor loss; being
    columnar, later readers scan only the columns they use, and adaptive
    execution sees the table's real size.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


#: Spark's limit for the bytes that a Python worker gets at once.
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def small_batches(spark: SparkSession, size: str = "8m") -> Iterator[None]:
    """Hand rows to Python workers in batches of about ``size``, in jobs that are started inside this block.

    Spark's own limit is 64 MB. Each task holds a batch several times over, in the JVM's buffers and in the worker, which
    counts where rows are large.
    """
    before = spark.conf.get(BATCH_BYTES)
    spark.conf.set(BATCH_BYTES, size)
    try:
        yield
    finally:
        spark.conf.set(BATCH_BYTES, before)
