"""Spark session configuration and shared execution utilities."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # The JVM does not JIT-compile larger methods, so Spark should split wide projections instead.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Jobs reuse many plan fragments, and cached generated classes are already warmed up.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Streaming state has one entry per order id, which outgrows the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A Python worker's memory usage is many times its Arrow batch size.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column expression dominates plan-building time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_CONCURRENT_JOBS = 8

# Spark's minimum file split size, and the much smaller input size that already justifies a separate task.
SMALLEST_SPLIT_BYTES = 4 << 20
MIN_TASK_BYTES = 128 << 10


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. If `master` is omitted, the spark-submit setting applies."""
    builder = SparkSession.builder.appName("boomerang").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def ensure_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, and use it as the checkpoint directory if none is set.

    Uses `spark.checkpoint.dir`, falling back to `_scratch` under the session's warehouse directory.
    """
    sc = spark.sparkContext
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    shared_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or f"{warehouse_dir}/_scratch"
    )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_dir(spark: SparkSession) -> str:
    """Return a unique scratch directory path on shared storage."""
    return f"{ensure_shared_dir(spark).rstrip('/')}/boomerang-{spark.sparkContext.applicationId}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Write `df` to shared storage and read it back, so it is computed once and survives executor loss.

    `options` are passed to the Parquet writer.
    """
    scratch_dir = new_scratch_dir(df.sparkSession)
    df.write.options(**(options or {})).parquet(scratch_dir)
    return df.sparkSession.read.schema(df.schema).parquet(scratch_dir)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist `df` for the duration of the `with` block. Lost partitions are recomputed.

    A DataFrame that the caller has already cached is not unpersisted on exit.
    """
    if df.is_cached:
        yield df
        return
    try:
        yield df.persist()
    finally:
        df.unpersist()


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark jobs concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for `df` without reading any data."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether `df` is within the session's `spark.sql.autoBroadcastJoinThreshold`."""
    return estimated_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks a stage needs to use the whole cluster."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def spread(df: DataFrame, size_reference: DataFrame | None = None) -> DataFrame:
    """Repartition a small input across the available cores before expensive per-row work.

    A large input already has enough splits and is returned unchanged, without a shuffle. Spark overestimates join
    sizes, so pass the source table as `size_reference` to use its size estimate instead.
    """
    if df.isStreaming:
        return df
    size_bytes = estimated_bytes(df if size_reference is None else size_reference)
    cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(cores, size_bytes // MIN_TASK_BYTES)
    return (
        df.repartition(num_partitions)
        if num_partitions > 1 and size_bytes < cores * SMALLEST_SPLIT_BYTES
        else df
    )
