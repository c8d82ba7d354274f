"""Relational databases as sources and sinks, read and written in parallel over JDBC."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from dataclasses import dataclass, field
from itertools import pairwise

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lintel.functions.values import column
from lintel.operators.columns import conform_to_schema, nan_to_null
from lintel.operators.keys import require_unique_key
from lintel.operators.ordering import RangeBoundaries

LOG = logging.getLogger(__name__)

# Maps Spark types to PostgreSQL column types. Derby differs only in its string type.
SQL_TYPES = {
    "boolean": "BOOLEAN",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE PRECISION",
    "string": "TEXT",
    "date": "DATE",
    "timestamp": "TIMESTAMP",
}
DERBY_TYPES = SQL_TYPES | {"string": "CLOB"}


def quote_identifier(identifier: str) -> str:
    """Double-quote a SQL identifier to preserve its case and allow reserved words."""
    return '"' + identifier.replace('"', '""') + '"'


@dataclass(frozen=True)
class Database:
    """Connection settings and read/write operations for a JDBC database.

    Attributes:
        ssl_mode: the ``sslmode`` connection property, such as ``require``.
        connections: the maximum number of connections per read or write.
        options: additional connection properties or Spark JDBC options.
    """

    spark: SparkSession
    url: str
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    ssl_mode: str | None = None
    connections: int = 8
    batch_size: int = 10_000
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read_table(
        self,
        table: str,
        split_by: str | None = None,
        boundaries: Sequence[int] | None = None,
    ) -> DataFrame:
        """Read a table, optionally range-partitioned on the integer column ``split_by``.

        The ranges have equal width unless ``boundaries`` is given; see ``balanced_cuts``.
        """
        return self._read(quote_identifier(table), split_by, boundaries)

    def read_query(
        self,
        sql: str,
        split_by: str | None = None,
        boundaries: Sequence[int] | None = None,
    ) -> DataFrame:
        """Run a query in the database and read the result, partitioned as in ``read_table``."""
        return self._read(f"({sql}) AS result_rows", split_by, boundaries)

    def balanced_cuts(self, df: DataFrame, key: str) -> list[int]:
        """Return partition boundaries that balance rows across connections, even for sparse keys."""
        return [
            int(bound)
            for bound in RangeBoundaries.of(df, key, max(self.connections, 2)).cuts
        ]

    def recreate_table(
        self, table: str, schema: StructType, key: str | None = None
    ) -> None:
        """Drop the table if it exists and create it empty, in one transaction."""
        with self._transaction() as connection:
            self._recreate(connection, table, schema, key)

    def insert(self, df: DataFrame, table: str) -> None:
        """Insert rows by column name, one transaction per task. NaN is stored as null."""
        write_options = {
            "numPartitions": str(self.connections),
            "batchsize": str(self.batch_size),
        }
        nan_to_null(df).write.jdbc(
            self.url,
            quote_identifier(table),
            "append",
            self._properties() | write_options,
        )

    def load_table(
        self,
        df: DataFrame,
        table: str,
        schema: StructType,
        key: str,
        max_attempts: int = 3,
    ) -> None:
        """Recreate a table with a primary key, insert ``df`` and verify the row count.

        If a task fails just after committing, its retry violates the primary key. The load then
        resumes with only the missing rows.
        """
        df = conform_to_schema(df, schema)
        require_unique_key(df, key)
        self.recreate_table(table, schema, key)
        loaded_df = self.read_table(table, key, self.balanced_cuts(df, key))
        missing_df = df
        for attempt in range(1, max_attempts + 1):
            try:
                self.insert(missing_df, table)
                break
            except Py4JJavaError:
                if attempt == max_attempts:
                    raise
                LOG.warning("loading %s failed on attempt %d; resuming", table, attempt)
                missing_df = df.join(loaded_df.select(column(key)), key, "left_anti")
        expected_count = df.count()
        actual_count = loaded_df.count()
        if actual_count != expected_count:
            raise RuntimeError(
                f"{table} holds {actual_count} rows after loading {expected_count}"
            )

    def upsert(
        self, df: DataFrame, table: str, key: str, recreate: bool = False
    ) -> None:
        """Upsert whole rows by key through a staging table, updating the target in one transaction.

        With ``recreate``, the same transaction first recreates the table with the schema of ``df``.
        """
        staging_table = f"staging_{uuid.uuid4().hex}"
        column_list = ", ".join(map(quote_identifier, df.columns))
        try:
            self.load_table(df, staging_table, df.schema, key)
            with self._transaction() as connection:
                if recreate:
                    self._recreate(connection, table, df.schema, key)
                statement = connection.createStatement()
                staged_keys_sql = f"SELECT {quote_identifier(key)} FROM {quote_identifier(staging_table)}"
                statement.executeUpdate(
                    f"DELETE FROM {quote_identifier(table)} WHERE {quote_identifier(key)} IN ({staged_keys_sql})"
                )
                statement.executeUpdate(
                    f"INSERT INTO {quote_identifier(table)} ({column_list}) SELECT {column_list} FROM {quote_identifier(staging_table)}"
                )
        finally:
            with self._transaction() as connection:
                if _has_table(connection, staging_table):
                    connection.createStatement().executeUpdate(
                        f"DROP TABLE {quote_identifier(staging_table)}"
                    )

    def _recreate(
        self, connection: JavaObject, table: str, schema: StructType, key: str | None
    ) -> None:
        type_mapping = DERBY_TYPES if self.url.startswith("jdbc:derby:") else SQL_TYPES
        column_defs = [
            f"{quote_identifier(struct_field.name)} {type_mapping[struct_field.dataType.simpleString()]}"
            + (" NOT NULL PRIMARY KEY" if struct_field.name == key else "")
            for struct_field in schema
        ]
        statement = connection.createStatement()
        if _has_table(connection, table):
            statement.executeUpdate(f"DROP TABLE {quote_identifier(table)}")
        statement.executeUpdate(
            f"CREATE TABLE {quote_identifier(table)} ({', '.join(column_defs)})"
        )

    def _read(
        self, relation: str, split_by: str | None, boundaries: Sequence[int] | None
    ) -> DataFrame:
        predicates = None
        if split_by is not None and self.connections > 1:
            quoted_col = quote_identifier(split_by)
            boundaries = boundaries or self._even_cuts(relation, quoted_col)
            predicates = _build_range_predicates(quoted_col, sorted(set(boundaries)))
        properties = self._properties() | {"fetchsize": str(self.batch_size)}
        return self.spark.read.jdbc(
            self.url, relation, predicates=predicates, properties=properties
        )

    def _even_cuts(self, relation: str, quoted_col: str) -> list[int]:
        bounds_sql = f"SELECT min({quoted_col}) AS low, max({quoted_col}) AS high FROM {relation}"
        ((low, high),) = self.read_query(bounds_sql).fillna(0).collect()
        return [
            low + (high - low) * step // self.connections
            for step in range(1, self.connections)
        ]

    def _properties(self) -> dict[str, str]:
        settings = {
            "user": self.user,
            "password": self.password,
            "sslmode": self.ssl_mode,
        }
        properties = {
            name: value for name, value in settings.items() if value is not None
        }
        return {**properties, **self.options}

    @contextmanager
    def _transaction(self) -> Iterator[JavaObject]:
        connection = _connect(self.spark, self.url, self._properties())
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()


def get_configured_database(spark: SparkSession) -> Database | None:
    """Return the database configured by ``spark.lintel.database.*``, or None if no URL is set."""
    url, *connection_args = (
        spark.conf.get(f"spark.lintel.database.{name}", None)
        for name in ("url", "user", "password", "sslmode")
    )
    return Database(spark, url, *connection_args) if url else None


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Yield a temporary in-memory Derby database. Requires local mode, where tasks share one JVM."""
    master = spark.sparkContext.master
    if master != "local" and not master.startswith("local["):
        raise RuntimeError(
            f"the executors of {master} cannot reach an embedded database"
        )
    system = getattr(spark._jvm, "java.lang.System")
    if not system.getProperty("derby.stream.error.file"):
        system.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
    url = f"jdbc:derby:memory:lintel_{uuid.uuid4().hex}"
    _connect(spark, f"{url};create=true", {}).close()
    try:
        yield Database(spark, url)
    finally:
        # Derby signals a successful drop by raising an exception.
        with suppress(Py4JJavaError):
            _connect(spark, f"{url};drop=true", {})


def _build_range_predicates(quoted_col: str, boundaries: Sequence[int]) -> list[str]:
    """Build non-overlapping partition predicates that cover every row, including nulls."""
    inner_predicates = [
        f"{quoted_col} >= {low} AND {quoted_col} < {high}"
        for low, high in pairwise(boundaries)
    ]
    return [
        f"({quoted_col} < {boundaries[0]} OR {quoted_col} IS NULL)",
        *inner_predicates,
        f"{quoted_col} >= {boundaries[-1]}",
    ]


def _connect(
    spark: SparkSession, url: str, properties: Mapping[str, str]
) -> JavaObject:
    java_properties = getattr(spark._jvm, "java.util.Properties")()
    for name, value in properties.items():
        java_properties.setProperty(name, value)
    return getattr(spark._jvm, "java.sql.DriverManager").getConnection(
        url, java_properties
    )


def _has_table(connection: JavaObject, table: str) -> bool:
    result_set = connection.getMetaData().getTables(
        None, connection.getSchema(), table, None
    )
    try:
        while result_set.next():
            if result_set.getString("TABLE_NAME") == table:
                return True
        return False
    finally:
        result_set.close()
