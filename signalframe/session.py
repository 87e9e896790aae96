"""Spark session configuration, shared scratch storage and concurrent execution of Spark actions."""

import tempfile
import uuid
import weakref
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

RUNTIME_SETTINGS = {
    # Split join partitions skewed by a high-volume patient, even when an aggregation follows the join.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # These tables are about 10x larger in memory than on disk, which affects broadcast join size estimates.
    "spark.sql.sources.fileCompressionFactor": "10",
    # For the same reason, opening a file is cheap relative to its bytes: pack many small per-patient files per task.
    "spark.sql.files.openCostInBytes": "512k",
    # Keep Arrow batches small enough to fit in the CPU cache. This also bounds Python worker memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "1m",
}

_configured_sessions: "weakref.WeakSet[SparkSession]" = weakref.WeakSet()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. If omitted, `master` comes from spark-submit or the Spark defaults."""
    builder = SparkSession.builder.appName("signalframe").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    return configure_session(
        (builder.master(master) if master else builder).getOrCreate()
    )


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings that the jobs rely on, without overriding any that are already set."""
    if spark not in _configured_sessions:
        local_settings = _local_settings(spark) if _is_local(spark) else {}
        # Partition discovery would otherwise run one task per directory, and a store has directories for every patient.
        listing_settings = {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
                task_slots(spark)
            )
        }
        for key, value in {
            **RUNTIME_SETTINGS,
            **listing_settings,
            **local_settings,
        }.items():
            if spark.conf.get(key, None) is None:
                spark.conf.set(key, value)
        _configured_sessions.add(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def _local_settings(spark: SparkSession) -> dict[str, str]:
    """Return local-mode overrides, since Spark's defaults assume a cluster and a remote file system."""
    manager_class = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    return {
        "spark.sql.shuffle.partitions": str(task_slots(spark)),
        # The local file system supports atomic renames and maintains its own checksums.
        "spark.sql.streaming.checkpointFileManagerClass": manager_class,
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    }


def task_slots(spark: SparkSession) -> int:
    """Return the number of tasks needed to use all cores.

    A cluster may still be scaling up, so its shuffle partition count is used as a lower bound.
    """
    min_parallelism = (
        1 if _is_local(spark) else int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return max(spark.sparkContext.defaultParallelism, min_parallelism)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not _is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="signalframe-"))
    return sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Name an unused folder under `spark.checkpoint.dir`."""
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared checkpoint directory, so the result survives executor loss."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(_get_checkpoint_dir(spark))
    return df.checkpoint()


def create_local_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from dicts. Converting via Arrow produces a local relation, which needs no tasks."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema)), spark_schema
    )


def submit(
    pool: ThreadPoolExecutor, spark: SparkSession, action: Callable, *args: Any
) -> Future:
    """Submit a Spark action to the thread pool, propagating the caller's job properties and scratch directory."""
    return pool.submit(
        copy_context().run, inheritable_thread_target(spark)(action), *args
    )


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently. Wait for all to finish before returning their results or raising."""
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [submit(pool, spark, action) for action in actions]
    return [future.result() for future in futures]
