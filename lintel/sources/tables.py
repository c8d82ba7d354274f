"""Tables of Parquet, CSV or JSON files with a declared schema and, optionally, a primary key."""

from __future__ import annotations

from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lintel.functions.values import column
from lintel.operators import keys
from lintel.operators.columns import conform_to_schema
from lintel.sources import files
from lintel.sources.merging import MergeRule
from lintel.sources.versions import Version, VersionedFolder, get_subfolder

# The subfolder that always holds the files of the latest export.
CURRENT = "current"

# Matches unversioned data files and partition directories created by other writers.
_DATA_FILE_GLOB = "{part-*,*.parquet,*.csv,*.json,*=*}"


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source and its read/write options."""

    source: str
    options: dict[str, str] = field(default_factory=dict)


PARQUET = FileFormat("parquet")
CSV = FileFormat(
    "csv",
    {
        "header": "true",
        "mode": "FAILFAST",
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
)
# Allows line breaks in values, but makes files unsplittable: each is read by a single task.
MULTILINE_CSV = FileFormat("csv", {**CSV.options, "multiLine": "true"})
TSV = FileFormat("csv", {**CSV.options, "sep": "\t"})
JSON = FileFormat("json", {"ignoreNullFields": "false", "mode": "FAILFAST"})


class LoadId(NamedTuple):
    """An idempotency key that makes a load safe to retry. ``number`` increases for each ``name``."""

    name: str
    number: int = 0


class Table:
    """A versioned table whose writes are validated and then committed atomically.

    The schema, the format and any merge rule are stored with the table, so a reader needs only the
    location. A location that contains another writer's files is rejected.

    Args:
        schema: columns are matched to it by name and cast to its types; a column missing from the
            stored data reads as null. An append always uses the stored schema.
        key: a write that would leave nulls or duplicates in this column raises ``KeyViolation``.
        max_parts: once more writes than this have accumulated, the smaller half is compacted.
        keep_versions: the number of this application's versions to retain.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType | None = None,
        key: str | None = None,
        file_format: FileFormat = PARQUET,
        max_parts: int = 32,
        keep_versions: int = 8,
    ):
        self.spark = spark
        self.folder = VersionedFolder(spark, location)
        self.schema = schema
        self.key = key
        self.file_format = file_format
        self.max_parts = max_parts
        self.keep_versions = keep_versions

    def exists(self) -> bool:
        return self.folder.current().number > 0

    def has(self, load_id: LoadId) -> bool:
        """Return whether ``load_id`` has already been committed."""
        return _is_load_committed(self.folder.current(), load_id)

    def data_folders(self) -> list[str]:
        """Return the current data paths. For a merge-on-read table, they hold unmerged changes."""
        return self._paths(self.folder.current())

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect it while its version is retained."""
        df = self._read(self.folder.require_current())
        return (
            df
            if self.schema in (None, df.schema)
            else conform_to_schema(df, self.schema)
        )

    def recreate(self) -> None:
        """Recreate the table with the declared schema and no rows."""
        if self.schema is None:
            raise ValueError("a table can only be recreated with a declared schema")
        self._publish(self._afresh(self.schema))

    def replace(self, df: DataFrame, made_from: str | None = None) -> DataFrame:
        """Atomically recreate the table and insert ``df``; return the new contents."""
        return self._read(
            self._publish(self._add(self._afresh(df.schema, made_from), df))
        )

    def export(self, df: DataFrame, made_from: str | None = None) -> DataFrame:
        """Replace the table and put its files in ``CURRENT`` for readers unaware of versioning.

        That subfolder is swapped as a whole, so it never holds a partial export or a mix of two.
        """
        previous_part = self._expose(self.folder.current())
        version = self._add(self._afresh(df.schema, made_from, exposed=True), df)
        self.folder.publish(version)
        self._expose(version, previous_part)
        self.folder.expire(1)
        return self._read(version)

    def rewrite(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with a ``df`` derived from it, preserving the committed load IDs."""
        draft = self._next(df.schema)
        if self.schema is not None and "merge" not in draft.details:
            draft.details["schema"] = self.schema.jsonValue()
        return self._read(self._publish(self._add(replace(draft, parts=[]), df)))

    def append(self, df: DataFrame, load_id: LoadId | None = None) -> None:
        """Append ``df`` unless ``load_id`` is committed. Empty input is a no-op if the table exists."""
        draft = self._next(df.schema)
        self._extend(
            draft, df, load_id, self._read(draft) if self.key and draft.parts else None
        )

    def merge(
        self, changes_df: DataFrame, rule: MergeRule, load_id: LoadId | None = None
    ) -> None:
        """Append ``changes_df`` to be merged on read by ``rule``, unless ``load_id`` is committed.

        The write cost therefore scales with the size of the changes, not of the table.
        """
        draft = self._next(changes_df.schema)
        schema, _ = _get_schema_and_format(draft)
        missing_fields = [
            changes_df.schema[name] for name in rule.hidden if name not in schema.names
        ]
        draft.details.update(
            schema=StructType([*schema, *missing_fields]).jsonValue(),
            merge=asdict(rule),
        )
        self._extend(draft, changes_df, load_id)

    def upsert(
        self, df: DataFrame, recreate: bool = False, made_from: str | None = None
    ) -> DataFrame:
        """Insert ``df``, replacing existing rows on key conflict; return the new contents.

        Only files that contain a matching key are rewritten. With ``recreate``, the table is
        truncated in the same commit.
        """
        if self.key is None:
            raise ValueError("an upsert needs a key")
        if recreate or not self.folder.current().parts:
            return self.replace(df, made_from)
        existing_df = self.read()
        draft = self._next(df.schema)
        if df.isEmpty():
            return existing_df
        df = conform_to_schema(df, existing_df.schema)
        if "merge" in draft.details or not set(self._scan(draft).dtypes) <= set(
            existing_df.dtypes
        ):
            return self.rewrite(keys.upsert(existing_df, df, self.key))

        draft.details["schema"] = existing_df.schema.jsonValue()
        touched, untouched = self._split(draft, df)
        merged_df = keys.upsert(self._scan(touched), df, self.key)
        if untouched.parts and draft.details.get("key") != self.key:
            keys.require_unique_key(self._scan(untouched), self.key)
            untouched.details["key"] = self.key
        return self._read(
            self._publish(self._compacted(self._add(untouched, merged_df)))
        )

    def _writable(self, exposed: bool = False) -> Version:
        """Return the current version; raise if a write would leave stale files visible to readers."""
        current = self.folder.current()
        location = self.folder.location
        if not current.number and any(
            files.list_matching_names(self.spark, location, _DATA_FILE_GLOB)
        ):
            raise FileExistsError(
                f"{location} holds plain files; copy them to a table first"
            )
        if current.details.get("exposed") and not exposed:
            raise ValueError(
                f"{location} is an export, which only another export can replace"
            )
        return current

    def _afresh(
        self,
        fallback_schema: StructType,
        made_from: str | None = None,
        exposed: bool = False,
    ) -> Version:
        """Create an empty draft of the next version."""
        details = {
            "schema": (
                fallback_schema if self.schema is None else self.schema
            ).jsonValue(),
            "format": asdict(self.file_format),
            "loads": {},
            "exposed": exposed,
        }
        return Version(self._writable(exposed).number + 1, [], made_from, details)

    def _next(self, fallback_schema: StructType) -> Version:
        """Create a draft of the next version that includes the current data."""
        current = self._writable()
        next_version = Version(
            current.number + 1, current.parts, details=current.details
        )
        return next_version if current.number else self._afresh(fallback_schema)

    def _extend(
        self,
        draft: Version,
        df: DataFrame,
        load_id: LoadId | None,
        existing_df: DataFrame | None = None,
    ) -> None:
        if load_id and _is_load_committed(draft, load_id):
            return
        version = self._add(draft, df, existing_df)
        if (
            draft.number > 1
            and self._scan(replace(version, parts=version.parts[-1:])).isEmpty()
        ):
            self.folder.discard(version.parts[-1])
            return
        if load_id:
            version.details["loads"][load_id.name] = load_id.number
        self._publish(self._compacted(version))

    def _add(
        self, draft: Version, df: DataFrame, existing_df: DataFrame | None = None
    ) -> Version:
        """Return ``draft`` with ``df`` written as a new part. Its keys must not be in ``existing_df``."""
        part = self._write(draft, df)
        if self.key:
            keys.require_unique_key(
                self._scan(replace(draft, parts=[part])), self.key, existing_df
            )
        is_key_validated = not draft.parts or draft.details.get("key") == self.key
        details = draft.details | {"key": self.key if is_key_validated else None}
        return replace(draft, parts=[*draft.parts, part], details=details)

    def _write(self, draft: Version, df: DataFrame) -> str:
        schema, file_format = _get_schema_and_format(draft)
        part = self.folder.new_part(hidden=draft.details.get("exposed", False))
        writer = conform_to_schema(df, schema).write.format(file_format.source)
        writer.options(**file_format.options).save(self.folder.path(part))
        return part

    def _compacted(self, version: Version) -> Version:
        """Compact small parts once over ``max_parts``; skip large ones to limit write amplification."""
        if len(version.subfolders) <= self.max_parts:
            return version
        sizes = {
            name: files.get_total_bytes(self.spark, self.folder.path(name))
            for name in version.subfolders
        }
        small_subfolders = sorted(sizes, key=sizes.get)[: len(sizes) // 2 + 1]
        retained_parts = [
            part
            for part in version.parts
            if get_subfolder(part) not in small_subfolders
        ]
        df = self._scan(
            replace(version, parts=sorted(set(version.parts) - set(retained_parts)))
        )
        if rule := _get_merge_rule(version):
            df = rule.fold(df)
        compacted_part = self._write(version, df)
        if (unpublished_part := version.parts[-1]) in small_subfolders:
            self.folder.discard(unpublished_part)
        return replace(version, parts=[*retained_parts, compacted_part])

    def _split(self, version: Version, df: DataFrame) -> tuple[Version, Version]:
        """Split ``version`` into the files that contain a key from ``df`` and those that do not."""
        existing_df = self._scan(version).select(
            column(self.key), "_metadata.file_name"
        )
        matched_df = existing_df.join(
            df.select(column(self.key)), self.key, "left_semi"
        ).drop(self.key)
        matched_file_names = {name for (name,) in matched_df.distinct().collect()}
        all_files = {
            "/".join(path.rsplit("/", 2)[1:]) for path in existing_df.inputFiles()
        }
        touched_files = {
            part for part in all_files if part.partition("/")[2] in matched_file_names
        }
        touched_subfolders = set(map(get_subfolder, touched_files))
        untouched_parts = [
            part
            for part in version.parts
            if get_subfolder(part) not in touched_subfolders
        ]
        untouched_parts += sorted(
            part
            for part in all_files - touched_files
            if get_subfolder(part) in touched_subfolders
        )
        return replace(version, parts=sorted(touched_files)), replace(
            version, parts=untouched_parts
        )

    def _publish(self, version: Version) -> Version:
        self.folder.publish(version)
        self.folder.expire(self.keep_versions)
        return version

    def _expose(self, version: Version, previous_part: str | None = None) -> str | None:
        """Move an export's files to ``CURRENT`` if needed, and return its part name."""
        if not version.details.get("exposed"):
            return None
        (source,), target = self._paths(version), self.folder.path(CURRENT)
        if source != target:
            if files.exists(self.spark, target):
                backup_part = previous_part or f"{version.parts[0]}-predecessor"
                files.rename(self.spark, target, self.folder.path(backup_part))
            files.rename(self.spark, source, target)
        return version.parts[0]

    def _paths(self, version: Version) -> list[str]:
        paths = [self.folder.path(part) for part in version.parts]
        if version.details.get("exposed") and not files.exists(self.spark, paths[0]):
            return [self.folder.path(CURRENT)]
        return paths

    def _scan(self, version: Version) -> DataFrame:
        schema, file_format = _get_schema_and_format(version)
        if not version.parts:
            return conform_to_schema(self.spark.range(0).limit(0).select(), schema)
        reader = self.spark.read.format(file_format.source).options(
            **file_format.options
        )
        return reader.schema(schema).load(self._paths(version))

    def _read(self, version: Version) -> DataFrame:
        rule = _get_merge_rule(version)
        return rule.show(self._scan(version)) if rule else self._scan(version)


def _get_merge_rule(version: Version) -> MergeRule | None:
    return MergeRule(**version.details["merge"]) if "merge" in version.details else None


def _get_schema_and_format(version: Version) -> tuple[StructType, FileFormat]:
    return StructType.fromJson(version.details["schema"]), FileFormat(
        **version.details["format"]
    )


def _is_load_committed(version: Version, load_id: LoadId) -> bool:
    return version.details.get("loads", {}).get(load_id.name, -1) >= load_id.number
