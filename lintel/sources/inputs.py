"""Read and write the file-based and database tables used by jobs and queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, count, xxhash64
from pyspark.sql.types import StructType

from lintel.functions.values import column
from lintel.operators.columns import (
    columns_of_type,
    conform_to_schema,
    nan_to_null,
    require_columns,
)
from lintel.schemas import SOURCE_TABLES
from lintel.sources.jdbc import Database, get_configured_database
from lintel.sources.tables import Table
from lintel.workspace import materialized

# The location of Parquet files or a ``Table``, or an existing DataFrame.
Source = str | DataFrame

# ``db:flats`` refers to the ``flats`` table in the database from ``get_configured_database``.
DATABASE_PREFIX = "db:"


def read_source(
    spark: SparkSession, source: Source, schema: StructType | None = None
) -> DataFrame:
    """Read ``source``, conform it to ``schema`` if given, and convert NaN to null.

    A column missing from the source raises an error, whereas Spark would fill it with nulls.
    """
    if isinstance(source, str) and source.startswith(DATABASE_PREFIX):
        database, table_name = _resolve_database_table(spark, source)
        integer_columns = columns_of_type(database.read_table(table_name), ["integer"])
        source = database.read_table(
            table_name, split_by=next(iter(integer_columns), None)
        )
    elif isinstance(source, str):
        table = Table(spark, source)
        source = table.read() if table.exists() else spark.read.parquet(source)
    if schema is not None:
        require_columns(source, schema.names)
        source = conform_to_schema(source.select(*map(column, schema.names)), schema)
    return nan_to_null(source)


def rebuild_table(
    df: DataFrame,
    target: str,
    schema: StructType,
    key: str,
    source_fingerprint: str | None = None,
) -> DataFrame:
    """Recreate and load a ``Table`` or a database table in one step, and read it back."""
    spark = df.sparkSession
    if not target.startswith(DATABASE_PREFIX):
        return Table(spark, target, schema, key).upsert(
            df, recreate=True, made_from=source_fingerprint
        )
    database, table_name = _resolve_database_table(spark, target)
    with materialized(conform_to_schema(df, schema)) as materialized_df:
        database.upsert(materialized_df, table_name, key, recreate=True)
        return database.read_table(
            table_name, key, database.balanced_cuts(materialized_df, key)
        )


def get_table_location(data_dir: str, name: str) -> str:
    """Return the Parquet path of source table ``name`` under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table from ``data_dir``, using its declared schema if it has one."""
    reader = (
        spark.read.schema(SOURCE_TABLES[name]) if name in SOURCE_TABLES else spark.read
    )
    return nan_to_null(reader.parquet(get_table_location(data_dir, name)))


def get_data_fingerprint(spark: SparkSession, location: str) -> str:
    """Return a fingerprint that changes on every write to ``location``. Reads only metadata."""
    version = Table(spark, location).folder.current()
    if version.number:
        return ",".join(version.parts)
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(location)
    )
    digest = bit_xor(xxhash64("path", "length", "modificationTime"))
    return "{}:{}".format(*files_df.agg(count("*"), digest).first())


def _resolve_database_table(spark: SparkSession, location: str) -> tuple[Database, str]:
    database = get_configured_database(spark)
    if database is None:
        raise ValueError(f"set spark.lintel.database.url to use {location}")
    return database, location.removeprefix(DATABASE_PREFIX)
