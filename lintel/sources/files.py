"""Helpers for small metadata files on any Hadoop-compatible file system. Not for table data I/O."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``location``."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def escape_glob(location: str) -> str:
    """Escape glob metacharacters so that ``location`` is matched literally."""
    return "".join(f"\\{char}" if char in "\\*?[]{}" else char for char in location)


def list_matching_names(
    spark: SparkSession, directory: str, pattern: str
) -> Iterator[str]:
    """Return the names matching a glob ``pattern`` under ``directory``, in reverse order."""
    file_system, glob = resolve_hadoop_path(
        spark, f"{escape_glob(directory)}/{pattern}"
    )
    return (
        status.getPath().getName()
        for status in reversed(file_system.globStatus(glob) or [])
    )


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def get_total_bytes(spark: SparkSession, location: str) -> int:
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.getContentSummary(path).getLength()


def rename(spark: SparkSession, source: str, target: str) -> None:
    file_system, path = resolve_hadoop_path(spark, source)
    if not file_system.rename(path, resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"could not rename {source} to {target}")


def remove(spark: SparkSession, location: str) -> None:
    """Recursively delete a file or directory. Use only on paths created by this application."""
    file_system, path = resolve_hadoop_path(spark, location)
    file_system.delete(path, True)
    file_system.cancelDeleteOnExit(path)


def read_json(spark: SparkSession, location: str) -> Any:
    file_system, path = resolve_hadoop_path(spark, location)
    stream = file_system.open(path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def create_json(spark: SparkSession, location: str, content: Any) -> None:
    """Create a JSON file atomically. Raise ``FileExistsError`` if it already exists."""
    file_system, path = resolve_hadoop_path(spark, location)
    _, temp_path = resolve_hadoop_path(
        spark, f"{location.rpartition('/')[0]}/.{uuid.uuid4().hex}.draft"
    )
    stream = file_system.create(temp_path, False)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()
    if file_system.exists(path) or not file_system.rename(temp_path, path):
        file_system.delete(temp_path, False)
        raise FileExistsError(location)
