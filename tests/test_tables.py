import json
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when
from pyspark.sql.types import StructType

from lintel.operators.keys import KeyViolation
from lintel.sources import files, versions
from lintel.sources.inputs import get_data_fingerprint, read_source
from lintel.sources.raw_lines import extract_file_headers, parse_lines
from lintel.sources.tables import JSON, LoadId, Table
from lintel.sources.versions import Version
from tests.support import collect_sorted_tuples

DDL = "id bigint, v string"


@pytest.fixture
def table(spark, frame, folder):
    seeded_table = Table(spark, f"{folder}/a table", StructType.fromDDL(DDL), key="id")
    seeded_table.replace(frame(DDL, [(1, "a"), (2, "b")]))
    return seeded_table


def simulate_new_application(monkeypatch):
    monkeypatch.setattr(versions, "_WRITTEN", defaultdict(versions._WriteTracker))


def read_stored_lines(spark, location):
    (data_dir,) = Table(spark, location).data_folders()
    return [
        path.read_text().splitlines() for path in sorted(Path(data_dir).glob("part-*"))
    ]


def test_recreate_empties_table_and_preserves_schema(table):
    table.recreate()
    assert (table.read().dtypes, table.read().count()) == (
        [("id", "bigint"), ("v", "string")],
        0,
    )


def test_append_matches_columns_by_name_and_casts_types(table, frame):
    table.append(frame("v int, id int", [(30, 3)]))
    assert collect_sorted_tuples(table.read()) == [(1, "a"), (2, "b"), (3, "30")]


def test_append_is_idempotent_per_load_id(table, frame):
    for batch_id, key in ((0, 3), (0, 3), (1, 4), (0, 3)):
        table.append(frame(DDL, [(key, "new")]), LoadId("feed", batch_id))
        table.rewrite(table.read())
    assert collect_sorted_tuples(table.read(), "id") == [(1,), (2,), (3,), (4,)]


def test_upsert_updates_on_conflict(table, frame):
    original_df = table.read()
    assert collect_sorted_tuples(table.upsert(frame(DDL, [(2, "c"), (3, "d")]))) == [
        (1, "a"),
        (2, "c"),
        (3, "d"),
    ]
    assert collect_sorted_tuples(original_df) == [(1, "a"), (2, "b")]


@pytest.mark.parametrize(
    ("write", "keys"),
    [("append", [2]), ("append", [None]), ("replace", [5, 5]), ("upsert", [2, 2])],
)
def test_key_violation_leaves_table_unchanged(table, frame, write, keys):
    with pytest.raises(KeyViolation):
        getattr(table, write)(frame(DDL, [(key, "x") for key in keys]))
    assert collect_sorted_tuples(table.read()) == [(1, "a"), (2, "b")]


def test_failed_write_leaves_table_unchanged(spark, table):
    failing_df = spark.range(100).withColumn(
        "v", when(col("id") == 99, raise_error("stopped")).otherwise("x")
    )
    with pytest.raises(PySparkException, match="stopped"):
        table.replace(failing_df)
    assert collect_sorted_tuples(table.read()) == [(1, "a"), (2, "b")]


def test_cleanup_deletes_only_data_written_by_current_application(table, monkeypatch):
    (previous_app_dir,) = table.data_folders()
    simulate_new_application(monkeypatch)
    table.keep_versions = 1
    for _ in range(3):
        table.rewrite(table.read())
    assert (
        table.folder.superseded() == [previous_app_dir]
        and Path(previous_app_dir).is_dir()
    )
    assert collect_sorted_tuples(table.read()) == [(1, "a"), (2, "b")]


def test_small_appends_are_compacted_and_old_versions_expire(spark, frame, tmp_path):
    table = Table(spark, str(tmp_path), max_parts=3, keep_versions=2)
    table.append(spark.range(-5000, 0))
    (large_part_dir,) = table.data_folders()
    for batch_id in range(12):
        table.append(frame("id bigint", [(batch_id,)]), LoadId("feed", batch_id))
    assert large_part_dir in table.data_folders() and len(table.data_folders()) <= 3
    assert (
        len(list(tmp_path.glob("data-*"))) <= 4
        and len(list(tmp_path.glob("_v*/*.json"))) == 2
    )
    assert collect_sorted_tuples(table.read()) == [
        (n,) for n in range(-5000, 12)
    ] and table.has(LoadId("feed", 11))


def test_empty_append_and_upsert_are_noops(table, frame):
    table.append(frame(DDL, []), LoadId("feed"))
    table.upsert(frame(DDL, []))
    assert table.folder.current().number == 1 and not table.folder.superseded()


def test_upsert_rewrites_only_files_with_matching_keys(spark, table, frame):
    original_files = table.replace(
        spark.range(0, 40, 1, 4).withColumn("v", lit("old"))
    ).inputFiles()
    for key, unchanged_file_count in ((5, 3), (15, 2), (6, 2), (99, 2)):
        merged_df = table.upsert(frame(DDL, [(key, "new")]))
        assert (
            len(set(original_files) & set(merged_df.inputFiles()))
            == unchanged_file_count
        )
    assert collect_sorted_tuples(merged_df.filter("v = 'new'"), "id") == [
        (5,),
        (6,),
        (15,),
        (99,),
    ]
    assert merged_df.count() == 41


def test_upsert_validates_existing_keys_of_table_written_without_key(
    spark, frame, folder
):
    Table(spark, folder).replace(frame(DDL, [(1, "a"), (1, "b")]))
    with pytest.raises(KeyViolation):
        Table(spark, folder, key="id").upsert(frame(DDL, [(2, "c")]))


@pytest.mark.parametrize("write", ["append", "upsert", "replace"])
def test_write_rejects_location_containing_plain_parquet(spark, folder, write):
    spark.range(10).write.parquet(f"{folder}/plain")
    with pytest.raises(FileExistsError, match="plain files"):
        getattr(Table(spark, f"{folder}/plain", key="id"), write)(spark.range(20, 22))
    assert read_source(spark, f"{folder}/plain").count() == 10


def test_publishing_existing_version_fails(table):
    with pytest.raises(FileExistsError):
        table.folder.publish(Version(1))


def test_reading_unwritten_table_fails(spark, folder):
    with pytest.raises(FileNotFoundError):
        Table(spark, folder).read()


def test_read_source_supports_tables_and_plain_parquet(spark, table, folder):
    table.read().write.parquet(f"{folder}/plain")
    for location in (table.folder.location, f"{folder}/plain"):
        assert collect_sorted_tuples(
            read_source(spark, location, StructType.fromDDL("v string"))
        ) == [
            ("a",),
            ("b",),
        ]
        with pytest.raises(ValueError, match="absent"):
            read_source(spark, location, StructType.fromDDL("absent int"))


def test_fingerprint_changes_when_files_change(spark, folder):
    spark.range(3).write.parquet(f"{folder}/plain")
    fingerprint = get_data_fingerprint(spark, f"{folder}/plain")
    assert get_data_fingerprint(spark, f"{folder}/plain") == fingerprint
    spark.range(1).write.mode("append").parquet(f"{folder}/plain")
    assert get_data_fingerprint(spark, f"{folder}/plain") != fingerprint


def test_metrics_are_written_as_single_json_object(spark, frame, folder):
    Table(spark, folder, file_format=JSON).replace(
        frame("r2 double, auc double", [(0.5, None)])
    )
    assert [
        [json.loads(line) for line in lines]
        for lines in read_stored_lines(spark, folder)
    ] == [[{"r2": 0.5, "auc": None}]]


def test_malformed_lines_are_classified_by_reason(frame):
    # The malformed lines are synthetic test data.
    lines = ["x,note,n", "1.5,hi,3.0", "", "x,note,n", "1,2", "1, ,3.5", ",,"]
    lines_df = frame(
        "line_id int, file_name string, line_text string",
        [(line_id, "f", line) for line_id, line in enumerate(lines)],
    )
    parsed_df = parse_lines(
        lines_df,
        extract_file_headers(lines_df),
        StructType.fromDDL("n int, x double, absent int"),
    )
    assert collect_sorted_tuples(
        parsed_df.filter("reason IS NULL"), "n", "x", "absent"
    ) == [
        (None, None, None),
        (3, 1.5, None),
    ]
    assert collect_sorted_tuples(
        parsed_df.filter("reason IS NOT NULL"), "reason", "failed_column", "line_text"
    ) == [
        ("bad_number", "n", "1, ,3.5"),
        ("repeated_header", None, "x,note,n"),
        ("wrong_field_count", None, "1,2"),
    ]
