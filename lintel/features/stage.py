"""Base dataclass for all estimators and models, with ``pyspark.ml`` persistence.

Plain fields are saved as JSON, DataFrames as Parquet and nested stages in subdirectories. The
layout matches what ``Pipeline`` and ``PipelineModel`` expect of their stages.
"""

from __future__ import annotations

import importlib
from collections.abc import Callable
from dataclasses import dataclass, fields

from pyspark.ml.param import Params
from pyspark.ml.util import MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lintel.sources import files
from lintel.sources.versions import Version, VersionedFolder

_METADATA_PATH = "metadata/part-00000"
_TRUSTED_PACKAGES = ("lintel.", "pyspark.ml.")


@dataclass(eq=False)
class Stage(Params, MLWritable, MLReadable):
    """Persistable stage. Subclasses are dataclasses that also extend ``Estimator`` or ``Model``."""

    def __post_init__(self) -> None:
        Params.__init__(self)

    def write(self) -> MLWriter:
        return _StageWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _StageReader()


def save_stage(
    spark: SparkSession,
    stage: Stage,
    location: str,
    lineage: str | None = None,
    write_artifacts: Callable[[str], object] | None = None,
) -> None:
    """Save ``stage`` and atomically publish it as the current version at ``location``.

    ``write_artifacts`` can add files to its directory before publishing. All earlier versions stay loadable.
    """
    folder = VersionedFolder(spark, location)
    next_version = folder.current().number + 1
    part = folder.new_part()
    stage.write().session(spark).save(folder.path(part))
    if write_artifacts:
        write_artifacts(folder.path(part))
    folder.publish(Version(next_version, [part], lineage))


def resolve_stage_path(
    spark: SparkSession, location: str, version: int | None = None
) -> str:
    """Return the path of a stage saved by ``save_stage``. ``version`` defaults to the latest."""
    folder = VersionedFolder(spark, location)
    resolved_version = (
        folder.require_current() if version is None else folder.numbered(version)
    )
    return folder.path(resolved_version.parts[0])


def load_stage(spark: SparkSession, location: str, version: int | None = None) -> Stage:
    """Load the stage saved at ``location``. ``version`` defaults to the latest."""
    return (
        Stage.read().session(spark).load(resolve_stage_path(spark, location, version))
    )


class _StageWriter(MLWriter):
    def __init__(self, stage: Stage):
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        metadata = {
            "class": _get_qualified_class_name(self.stage),
            "values": {},
            "frames": {},
            "stages": {},
        }
        for name in (field.name for field in fields(self.stage)):
            value = getattr(self.stage, name)
            if isinstance(value, DataFrame):
                value.write.parquet(f"{path}/{name}")
                metadata["frames"][name] = value.schema.jsonValue()
            elif isinstance(value, MLWritable):
                value.write().session(self.sparkSession).save(f"{path}/{name}")
                metadata["stages"][name] = _get_qualified_class_name(value)
            else:
                metadata["values"][name] = value
        files.create_json(self.sparkSession, f"{path}/{_METADATA_PATH}", metadata)


class _StageReader(MLReader):
    def load(self, path: str) -> Stage:
        spark = self.sparkSession
        metadata = files.read_json(spark, f"{path}/{_METADATA_PATH}")
        dataframes = {
            name: spark.read.schema(StructType.fromJson(schema)).parquet(
                f"{path}/{name}"
            )
            for name, schema in metadata["frames"].items()
        }
        stages = {
            name: _import_class(class_name).read().session(spark).load(f"{path}/{name}")
            for name, class_name in metadata["stages"].items()
        }
        return _import_class(metadata["class"])(
            **metadata["values"], **dataframes, **stages
        )


def _get_qualified_class_name(value: object) -> str:
    return f"{type(value).__module__}.{type(value).__name__}"


def _import_class(qualified_name: str) -> type:
    if not qualified_name.startswith(_TRUSTED_PACKAGES):
        raise ValueError(f"refusing to load a stage of class {qualified_name}")
    module_name, _, class_name = qualified_name.rpartition(".")
    return getattr(importlib.import_module(module_name), class_name)
