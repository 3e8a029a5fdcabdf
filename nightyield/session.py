"""Helpers for SparkSession setup, shared scratch storage and running independent Spark jobs concurrently."""

import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_MAX_CONCURRENT_JOBS = 8

# Static configuration that must be set before Spark starts.
_STARTUP_CONFIG = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    # Capturing an expression's call site costs more than building the expression, which adds up on wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Performance tuning for these jobs. These settings never affect results.
_TUNING_CONFIG = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Snapshots are highly compressed, so even one megabyte is worth splitting across cores.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # The JVM does not JIT-compile larger methods, which codegen would otherwise produce for the widest tables.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Arrow batches use off-heap memory in both the JVM and the Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
    # Streaming queries keep state per listing or request, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession configured for this library. Jobs also run on externally created sessions."""
    builder = SparkSession.builder.appName("nightyield").config(
        map={**_STARTUP_CONFIG, **(settings or {})}
    )
    return tune_session((builder.master(master) if master else builder).getOrCreate())


def tune_session(spark: SparkSession) -> SparkSession:
    """Apply the library's performance settings without overriding values already set on the session."""
    # Streaming state is never coalesced, so the default 200 shuffle partitions would be mostly overhead in local mode.
    local_config = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    for key, value in (
        _TUNING_CONFIG | local_config if is_local_mode(spark) else _TUNING_CONFIG
    ).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is running in local (single-process) mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, configured by ``spark.checkpoint.dir``.

    If no checkpoint directory is set, use a temporary folder in local mode and raise ``RuntimeError`` otherwise.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not is_local_mode(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="nightyield-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/nightyield/{prefix}-{uuid.uuid4().hex[:16]}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared folder to avoid recomputation across repeated full scans."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stage_as_parquet(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` as Parquet in the shared folder and read it back.

    Prefer this to ``checkpoint`` for large tables whose readers benefit from column pruning.
    """
    path = new_work_folder(rows.sparkSession, "staged")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``job`` to the items concurrently, so that one job's straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run jobs concurrently and return their results in argument order."""
    return map_concurrently(spark, lambda job: job(), jobs)
