"""Spark session configuration and shared scratch storage for intermediate results."""

import tempfile
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from typing import TypeVar
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from hitloom.sources.files import Folder

Result = TypeVar("Result")

DEFAULT_SPARK_CONF = {
    # Browsers keep the last value of a duplicate JSON key; by default Spark rejects the document.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # The default INT96 timestamps have no statistics, so time filters could not prune row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Hits are small but expensive to parse; by default AQE coalesces a small batch into one task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
}

_SHORT_LIVED_SCRATCH = "spark.hitloom.shortLivedScratch"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the library relies on, without overriding any that are already set."""
    for key, value in DEFAULT_SPARK_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def new_work_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the directory shared by all executors, without creating it."""
    return f"{_get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid4().hex}"


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a new scratch path shared by all executors and deleted by application exit."""
    if scoped_dir := spark.conf.get(_SHORT_LIVED_SCRATCH, None):
        return f"{scoped_dir}/{prefix}-{uuid4().hex}"
    return Folder(spark, _get_shared_folder(spark)).make_temporary(prefix)


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the session's new scratch directories on context exit, as long-running streams need."""
    with Folder(spark, _get_shared_folder(spark)).borrowed("batch") as path:
        spark.conf.set(_SHORT_LIVED_SCRATCH, path)
        try:
            yield
        finally:
            spark.conf.unset(_SHORT_LIVED_SCRATCH)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared scratch storage as Parquet and read them back.

    This truncates the lineage and survives executor loss. Unlike a row-based checkpoint, Parquet
    allows column pruning for each consumer and gives the planner accurate size statistics.
    """
    spark = configure(rows.sparkSession)
    path = create_scratch_folder(spark, "stage")
    rows.write.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Apply :func:`materialize` to several independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, [partial(materialize, df) for df in dfs]
    )


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently, so one can start while another is finishing."""
    if len(actions) <= 1:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def _get_shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    if checkpoint_dir:
        return checkpoint_dir
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="hitloom-"))
    return sc.getCheckpointDir()
