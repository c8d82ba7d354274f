"""Spark session configuration for the CLI, local mode and streaming queries."""

from __future__ import annotations

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Messages are deduplicated however far apart they arrive, so streaming state has no watermark.
# Keep this unbounded state on disk rather than on the heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Folds and micro-batches repeat their plans. These two settings let them reuse generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every Column costs more than building the Column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_SETTINGS_LOCK = threading.Lock()


def build_session(
    app_name: str = "lintel", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session using the master set by ``spark-submit`` or the Spark config."""
    merged_settings = {**DEFAULT_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName(app_name).config(map=merged_settings).getOrCreate()
    )


def build_local_session(
    cores: int | str = "*",
    memory: str = "8g",
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session tuned for local mode."""
    local_settings = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        _SHUFFLE_PARTITIONS: "8" if cores == "*" else str(cores),
    }
    return build_session(settings={**local_settings, **(settings or {})})


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


@contextmanager
def stream_settings(spark: SparkSession) -> Iterator[None]:
    """Apply settings for a stateful query to copy at startup, restoring the originals on exit.

    Only ``STATE_STORE_SETTINGS`` not already set on the session are applied. Spark cannot coalesce
    streaming state partitions, so local mode also caps shuffle partitions at the core count.
    """
    with _SETTINGS_LOCK:
        original_conf = spark.conf.getAll
        overrides = {
            name: value
            for name, value in STATE_STORE_SETTINGS.items()
            if name not in original_conf
        }
        cores = spark.sparkContext.defaultParallelism
        if is_local_mode(spark) and int(spark.conf.get(_SHUFFLE_PARTITIONS)) > cores:
            overrides[_SHUFFLE_PARTITIONS] = str(cores)
        try:
            for name, value in overrides.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name in overrides:
                spark.conf.unset(name)
                if name in original_conf:
                    spark.conf.set(name, original_conf[name])
