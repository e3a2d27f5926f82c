"""Spark session setup and helpers for configuration, checkpointing and caching."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_SETTINGS = {
    # Prevent long-running streams from filling the checkpoint directory with each batch's intermediate results.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Large enough to cache the generated code for every step of a stream, so later batches can reuse it.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Each task writes to few partitions. Keeping a writer open for each avoids sorting the task's rows first.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    # Tables have one folder per day. By default, partition discovery would launch a task for each.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "16",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session. If ``master`` is omitted, it is left to ``spark-submit``."""
    builder = SparkSession.builder.appName("skyledger").config(
        map={**_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, at least the default parallelism. Skewed groups are split this many ways."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="skyledger-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/skyledger-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so the result survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark setting. Other threads see the override, so it must not affect results."""
    previous_value = spark.conf.get(name)
    # An equal value may be another thread's override. Setting it after that thread reverts would make it permanent.
    if previous_value != value:
        spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value != value:
            spark.conf.set(name, previous_value)


@contextmanager
def writing_folders(spark: SparkSession) -> Iterator[None]:
    """Temporarily tune the given session for a partitioned write.

    Encoding rows costs several times as much as scanning them, so input splits are kept small to avoid straggler
    tasks.
    """
    with (
        setting(spark, "spark.sql.files.maxPartitionBytes", "16m"),
        # Scaled down with the split size so each task still combines the same number of small files.
        setting(spark, "spark.sql.files.openCostInBytes", "512k"),
    ):
        yield


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse within the block and unpersist on exit. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
