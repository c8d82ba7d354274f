"""Streaming ingestion of CSV snapshots from a landing directory."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count_if,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    struct,
    url_decode,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from lintel.schemas import BIGINT, BOOLEAN, SNAPSHOT, TEXT, build_schema
from lintel.sources import files
from lintel.sources.raw_lines import (
    classify_body_lines,
    extract_file_headers,
    header_matches_columns,
)
from lintel.sources.tables import LoadId, Table
from lintel.streaming.batches import start
from lintel.workspace import cached, run_concurrently

LINE_KIND_BY_COUNT_COLUMN = {
    "n_loaded": "data",
    "n_blank": "blank",
    "n_header": "header",
    "n_malformed": "malformed",
}
FILE_REPORT = build_schema(
    file_name=TEXT,
    layout_ok=BOOLEAN,
    **dict.fromkeys(LINE_KIND_BY_COUNT_COLUMN, BIGINT),
)

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


@dataclass(frozen=True)
class LandingZone:
    """A directory scanned recursively for CSV files, which must be complete on arrival.

    If ``marker`` is set, each logical file is a subdirectory of part files matching ``parts``,
    which may be written concurrently. The parts are read as one file, in file name order, once
    a file matching the marker appears in the same subdirectory.
    """

    spark: SparkSession
    folder: str
    files_per_batch: int = 1000
    marker: str | None = None
    parts: str = "part-*"

    def arrivals(self) -> DataFrame:
        """Return a stream with the ``path`` of each new file, without reading its content."""
        reader = self.spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
        files_df = reader.options(
            maxFilesPerTrigger=self.files_per_batch,
            recursiveFileLookup=True,
            pathGlobFilter=self.marker or "*",
        ).load(self.folder)
        return files_df.select(self._whole_file(col("path")).alias("path"))

    def lines(self, paths: list[str]) -> DataFrame:
        """Read files as ``line_id``, relative ``file_name`` and ``line_text`` without LF or CRLF.

        Large files are split across tasks. Each task reads its split in order, so the IDs are
        deterministic across scans.
        """
        file_system, root_path = files.resolve_hadoop_path(self.spark, self.folder)
        prefix = re.escape(file_system.makeQualified(root_path).toUri().getRawPath())
        path = col("_metadata.file_path")
        relative_path = regexp_extract(self._whole_file(path), f"{prefix}/(.*)", 1)
        sort_keys = (
            length(path),
            path,
            "_metadata.file_block_start",
            monotonically_increasing_id(),
        )
        reader = self.spark.read.option(
            "pathGlobFilter", self.parts if self.marker else "*"
        )
        patterns = list(map(files.escape_glob, paths))
        raw_df = reader.text(patterns, lineSep="\n", recursiveFileLookup=True)
        return raw_df.select(
            struct(*sort_keys).alias("line_id"),
            url_decode(replace(relative_path, lit("+"), lit("%2B"))).alias("file_name"),
            regexp_replace("value", r"\r\z", "").alias("line_text"),
        )

    def _whole_file(self, path: Column) -> Column:
        return regexp_replace(path, "/[^/]*$", "") if self.marker else path


def load_snapshots(
    landing_zone: LandingZone, target: str, every: str | None = None
) -> StreamingQuery:
    """Ingest each new file exactly once, including across restarts.

    Writes well-formed lines to ``<target>/staging`` as string columns matched by header name,
    malformed lines to ``<target>/quarantine`` and one row per file to ``<target>/report``.
    """
    spark = landing_zone.spark
    staging, quarantine = (
        Table(spark, f"{target}/{name}") for name in ("staging", "quarantine")
    )
    report = Table(spark, f"{target}/report", FILE_REPORT)
    if not report.exists():
        report.recreate()
    kind = col("kind")
    fields = [
        col("named")[index].alias(name) for index, name in enumerate(SNAPSHOT.names)
    ]

    def write_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        lines_df = landing_zone.lines([path for (path,) in batch_df.collect()])
        with cached(extract_file_headers(lines_df)) as headers_df:
            headers_df.count()
            body_df = classify_body_lines(lines_df, headers_df, SNAPSHOT.names)
            valid_df = body_df.filter(kind == "data").select("file_name", *fields)
            malformed_df = body_df.filter(kind == "malformed").select(
                "file_name", "line_text"
            )
            run_concurrently(
                spark,
                lambda: staging.append(valid_df, load_id),
                lambda: quarantine.append(malformed_df, load_id),
            )
            report.append(_build_file_report(headers_df, body_df), load_id)

    return start(landing_zone.arrivals(), target, write_batch, every)


def _build_file_report(headers_df: DataFrame, body_df: DataFrame) -> DataFrame:
    counts_df = body_df.groupBy("file_name").agg(
        *(
            count_if(col("kind") == kind).alias(name)
            for name, kind in LINE_KIND_BY_COUNT_COLUMN.items()
        )
    )
    return headers_df.join(counts_df, "file_name", "left").select(
        "file_name",
        header_matches_columns(SNAPSHOT.names).alias("layout_ok"),
        *(zeroifnull(name).alias(name) for name in LINE_KIND_BY_COUNT_COLUMN),
    )
