"""Parse CSV exports with schema drift and malformed lines.

The input has one row per line: ``file_name``, ``line_text`` and a ``line_id`` that increases within
a file. A file's first line is its header. Fields are split at every comma, without quoting or
trimming. Headers are joined to the lines, so a large file is never collected in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    array_sort,
    coalesce,
    col,
    count_if,
    get,
    lit,
    min_by,
    nullif,
    posexplode,
    size,
    split,
    transform,
    when,
    zeroifnull,
    zip_with,
)
from pyspark.sql.types import StructType

from lintel.functions.numerals import WIDENING_TYPES, narrowest_type_index, parse_number
from lintel.functions.values import column, collection_literal, case_when
from lintel.operators.joins import lookup_join
from lintel.workspace import repartition_if_small

SEPARATOR = ","
LINE_COLUMNS = ("line_id", "file_name", "line_text")


def extract_file_headers(lines_df: DataFrame) -> DataFrame:
    """Return ``header_id``, ``header_text`` and ``width`` (field count) for each ``file_name``."""
    headers_df = lines_df.groupBy("file_name").agg(
        F.min("line_id").alias("header_id"),
        min_by("line_text", "line_id").alias("header_text"),
    )
    return headers_df.withColumn("width", size(_split_fields("header_text")))


def header_matches_columns(columns: Sequence[str]) -> Column:
    """Check whether ``header_text`` contains exactly ``columns``, once each and in any order."""
    return array_sort(_split_fields("header_text")) == collection_literal(
        sorted(columns), "array<string>"
    )


def classify_body_lines(
    lines_df: DataFrame, headers_df: DataFrame, columns: Sequence[str] = ()
) -> DataFrame:
    """Split the lines after each header into ``fields`` and classify them by ``kind``.

    The kind is the first match of ``blank``, ``header`` (a repeated header), ``malformed``
    (wrong field count) or ``data``. ``named`` holds the fields in the order of ``columns``, located
    using the file's header; missing columns and empty fields become null.
    """
    header_names = _split_fields("header_text")
    positions = transform(
        collection_literal(list(columns), "array<string>"),
        lambda name: nullif(array_position(header_names, name).cast("int"), lit(0)) - 1,
    )
    indexed_headers_df = headers_df.withColumn("positions", positions)
    body_df = lookup_join(
        lines_df, indexed_headers_df, ["file_name"], spread_by=["line_id"]
    )
    body_df = body_df.filter(col("line_id") != col("header_id"))
    body_df = body_df.withColumn("fields", _split_fields("line_text"))
    kind_cases = [
        (col("line_text") == "", "blank"),
        (col("line_text") == col("header_text"), "header"),
        (size("fields") != col("width"), "malformed"),
    ]
    ordered_fields = transform(
        "positions", lambda index: nullif(get("fields", index), lit(""))
    )
    kind = case_when(kind_cases, "data")
    return body_df.select(
        *LINE_COLUMNS, "fields", kind.alias("kind"), ordered_fields.alias("named")
    )


def parse_lines(
    lines_df: DataFrame, headers_df: DataFrame, schema: StructType
) -> DataFrame:
    """Parse non-blank body lines into the numeric types of ``schema`` and flag invalid lines.

    An invalid line's ``reason`` is ``wrong_field_count``, ``repeated_header`` or ``bad_number``
    (which also sets ``failed_column``). Only invalid lines keep their ``line_text``.
    """
    non_blank_df = repartition_if_small(
        lines_df.filter(col("line_text") != ""), "line_id"
    )
    body_df = classify_body_lines(non_blank_df, headers_df, schema.names)
    raw_values = {name: col("named")[index] for index, name in enumerate(schema.names)}
    parsed_df = body_df.withColumns(
        {
            field.name: parse_number(raw_values[field.name], field.dataType)
            for field in schema
        }
    )
    # Using higher-order array functions keeps this check out of the generated method that parses
    # the numbers, which would otherwise grow too large for the JVM to compile.
    null_columns = array(*(when(column(name).isNull(), name) for name in schema.names))
    failed_columns = zip_with(
        "named", null_columns, lambda text, name: when(text.isNotNull(), name)
    )
    first_failed_column = get(array_compact(failed_columns), 0)
    reason = case_when(
        [
            (col("kind") == "malformed", "wrong_field_count"),
            (col("failed_column").isNull(), None),
            (col("kind") == "header", "repeated_header"),
        ],
        "bad_number",
    )
    validated_df = parsed_df.withColumn(
        "failed_column", first_failed_column
    ).withColumn("reason", reason)
    return validated_df.select(
        "line_id",
        "file_name",
        *map(column, schema.names),
        when(col("reason").isNotNull(), col("line_text")).alias("line_text"),
        "reason",
        when(col("reason") == "bad_number", col("failed_column")).alias(
            "failed_column"
        ),
    )


def infer_types(lines_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Infer the narrowest type per file and column, with counts of non-empty and empty values.

    Only well-formed data lines are considered. A column without values defaults to ``double``.
    """
    data_df = classify_body_lines(
        repartition_if_small(lines_df, "line_id"), headers_df
    ).filter(col("kind") == "data")
    cells_df = data_df.select(
        "file_name", posexplode("fields").alias("column_pos", "text")
    )
    is_empty = col("text") == ""
    column_stats_df = cells_df.groupBy("file_name", "column_pos").agg(
        F.max(when(~is_empty, narrowest_type_index(col("text")))).alias("widest"),
        count_if(~is_empty).alias("n_values"),
        count_if(is_empty).alias("n_empty"),
    )
    header_columns = posexplode(_split_fields("header_text")).alias(
        "column_pos", "column_name"
    )
    inferred_type = collection_literal(WIDENING_TYPES, "array<string>")[col("widest")]
    return (
        headers_df.select("file_name", header_columns)
        .join(column_stats_df, ["file_name", "column_pos"], "left")
        .select(
            "file_name",
            "column_pos",
            "column_name",
            coalesce(inferred_type, lit("double")).alias("inferred_type"),
            zeroifnull("n_values").alias("n_values"),
            zeroifnull("n_empty").alias("n_empty"),
        )
    )


def _split_fields(text_col: str) -> Column:
    return split(text_col, SEPARATOR)
