"""JDBC tests using Derby embedded in the Spark process; no database server is started."""

from datetime import date

import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql.types import StructType
from lintel.operators.keys import KeyViolation
from lintel.plans.cleaning_sql import CLEAN_LISTINGS
from lintel.sources.jdbc import Database, embedded_database
from tests.support import collect_sorted_tuples

DDL = "id bigint, floor int, flag boolean, x double, day date, note string"
RECORDS = [
    (-(2**63), None, None, None, None, None),
    (0, 1, True, 0.1 + 0.2, date(2024, 3, 1), "it's"),
    (5, 2, False, -1e300, None, ""),
    (2**63 - 1, 900, True, 9.899999618530273, None, "é "),
]


@pytest.fixture(scope="module")
def database(spark):
    with embedded_database(spark) as db:
        yield db


@pytest.fixture
def load(database, frame):
    return lambda records: database.load_table(
        frame(DDL, records), "order", StructType.fromDDL(DDL), "id"
    )


def test_values_round_trip_regardless_of_read_partitioning(database, load):
    load([(77, 1, True, 1.0, None, "replaced")])
    load(RECORDS)
    for partition_col, bounds in (
        (None, None),
        ("id", None),
        ("floor", None),
        ("id", [5, 0, 5, 99]),
    ):
        assert (
            collect_sorted_tuples(database.read_table("order", partition_col, bounds))
            == RECORDS
        )
    flagged_df = database.read_query(
        'SELECT "id" FROM "order" WHERE "flag"', split_by="id"
    )
    assert collect_sorted_tuples(flagged_df) == [(0,), (2**63 - 1,)]
    assert flagged_df.rdd.getNumPartitions() > 1


def test_nan_is_stored_as_null(database, load):
    load([(1, 1, True, float("nan"), None, "")])
    assert collect_sorted_tuples(database.read_table("order", "id"), "x") == [(None,)]


def test_duplicate_key_raises_and_preserves_existing_table(database, load):
    load(RECORDS)
    with pytest.raises(KeyViolation):
        load(RECORDS + RECORDS[:1])
    assert collect_sorted_tuples(database.read_table("order")) == RECORDS


def test_load_recovers_from_duplicate_task_execution(database, load, monkeypatch):
    original_insert = Database.insert

    def insert_with_duplicates(self, df, table):
        monkeypatch.undo()
        original_insert(self, df.filter("id = 5"), table)
        original_insert(self, df, table)

    monkeypatch.setattr(Database, "insert", insert_with_duplicates)
    load(RECORDS)
    assert collect_sorted_tuples(database.read_table("order")) == RECORDS


def test_upsert_replaces_on_conflict(database, load, frame):
    load(RECORDS[:2])
    changes = [(0, None, False, 2.0, None, "changed"), RECORDS[2]]
    database.upsert(frame(DDL, changes), "order", "id")
    assert collect_sorted_tuples(database.read_table("order")) == [RECORDS[0], *changes]


def test_ssl_mode_is_passed_in_connection_properties(spark, monkeypatch):
    monkeypatch.setattr(
        DataFrameReader, "jdbc", lambda *_, properties, **__: properties
    )
    database = Database(spark, "jdbc:example:", ssl_mode="require")
    assert database.read_table("any")["sslmode"] == "require"


def test_repr_omits_password(spark):
    # These are dummy credentials.
    database = Database(
        spark, "jdbc:example://host/db", "someone", "made-up-secret", "require"
    )
    assert "made-up-secret" not in repr(database)
