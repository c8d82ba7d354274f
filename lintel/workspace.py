"""Utilities for intermediate storage, partition sizing and concurrent Spark actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from statistics import median_low
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from lintel.session import is_local_mode
from lintel.sources import files

Item = TypeVar("Item")
Result = TypeVar("Result")

_SMALL_SPLIT_BYTES = 16 * 2**20
_SCRATCH_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    It also becomes the context's checkpoint folder, where MLlib cuts its lineage. Only a
    session on a single machine falls back to a temporary folder when the setting is absent.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="lintel-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a unique scratch directory under the checkpoint directory.

    It is deleted when the innermost ``scratch_scope`` exits, or otherwise on application exit.
    """
    scratch_dir = f"{get_checkpoint_dir(spark)}/lintel-{uuid.uuid4().hex}"
    file_system, path = files.resolve_hadoop_path(spark, scratch_dir)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    if scope := _SCRATCH_SCOPE.get():
        scope.callback(files.remove, spark, scratch_dir)
    return scratch_dir


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch directories on exit. Its result must not depend on them."""
    with ExitStack() as scope:
        scope.callback(_SCRATCH_SCOPE.reset, _SCRATCH_SCOPE.set(scope))
        yield


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once, write it to a scratch directory as Parquet and read it back.

    Unlike a cache, the copy survives executor loss, has a known size and uses no memory.
    """
    return materialize_to(rows, create_scratch_dir(rows.sparkSession))


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the copy when the block exits."""
    scratch_dir = create_scratch_dir(rows.sparkSession)
    try:
        yield materialize_to(rows, scratch_dir)
    finally:
        files.remove(rows.sparkSession, scratch_dir)


def materialize_to(rows: DataFrame, scratch_dir: str) -> DataFrame:
    """Write ``rows`` as Parquet to a new directory from ``create_scratch_dir`` and read it back."""
    rows.write.parquet(f"{scratch_dir}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{scratch_dir}/rows")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within a block. Lineage is preserved, so lost partitions are recomputed."""
    if rows.is_cached:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, preferring the initial AQE count if set."""
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes, or a negative value if disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def estimate_cache_capacity(spark: SparkSession) -> int:
    """Estimate total executor storage memory in bytes, or the driver's if there are no executors."""
    executor_infos = spark.sparkContext._jsc.sc().statusTracker().getExecutorInfos()
    storage_bytes = [info.totalOnHeapStorageMemory() for info in executor_infos] or [0]
    return median_low(storage_bytes) * max(len(storage_bytes) - 1, 1)


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate: file sizes for a scan, an overestimate after a join."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def repartition_if_small(rows: DataFrame, key: str) -> DataFrame:
    """Repartition a small input by ``key`` so that expensive per-row work uses all cores."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    is_small = estimate_size_bytes(rows) < parallelism * _SMALL_SPLIT_BYTES
    return rows.repartition(parallelism, key) if is_small else rows


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Run the Spark jobs of each ``action(item)`` concurrently; return results in input order."""
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    return map_concurrently(spark, lambda action: action(), actions)
