from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from lintel.functions.values import create_small_dataframe, utc_date
from lintel.operators import columns, filters
from lintel.sources.inputs import read_table
from tests.support import get_data_dir, get_physical_plan, collect_sorted_tuples

NAN = float("nan")


@pytest.fixture
def mixed(frame):
    ddl = "id bigint, `a.b` int, flag boolean, area double, note string"
    return frame(
        ddl,
        [(1, 5, True, NAN, "x"), (2, None, None, 2.5, None), (3, 7, False, None, "")],
    )


def test_project_selects_and_renames(mixed):
    projected_df = columns.project(mixed, {"key": "id", "n": "a.b"})
    assert projected_df.columns == ["key", "n"]
    assert collect_sorted_tuples(projected_df) == [(1, 5), (2, None), (3, 7)]


def test_dropping_unknown_column_raises(mixed):
    assert columns.drop_columns(mixed, ["a.b", "note"]).columns == [
        "id",
        "flag",
        "area",
    ]
    with pytest.raises(ValueError, match="areas"):
        columns.drop_columns(mixed, ["areas"])


def test_booleans_are_not_numeric(mixed):
    assert columns.select_by_type(mixed, columns.NUMERIC).columns == [
        "id",
        "a.b",
        "area",
    ]


def test_transforms_are_applied_in_order(mixed):
    result_df = columns.apply_transforms(
        mixed, columns.nan_to_null, columns.booleans_to_integers
    )
    assert collect_sorted_tuples(result_df, "id", "flag", "area") == [
        (1, 1, None),
        (2, None, 2.5),
        (3, 0, None),
    ]


def test_split_label_keeps_key_in_both_outputs(mixed):
    features_df, labels_df = columns.split_label(mixed, "area", "id")
    assert (features_df.columns, labels_df.columns) == (
        ["id", "a.b", "flag", "note"],
        ["id", "area"],
    )


def test_conform_to_schema_matches_by_name_and_casts(mixed):
    schema = StructType.fromDDL("flag int, absent string, id int")
    conformed_df = columns.conform_to_schema(mixed.select("id", "flag"), schema)
    assert conformed_df.dtypes == [("flag", "int"), ("absent", "string"), ("id", "int")]
    assert collect_sorted_tuples(conformed_df) == [
        (None, None, 2),
        (0, None, 3),
        (1, None, 1),
    ]
    with pytest.raises(ValueError, match="note"):
        columns.conform_to_schema(mixed, schema)


def test_range_filters_are_exclusive_and_drop_missing_values(frame):
    prices_df = frame(
        "price double", [(99_998.0,), (99_999.0,), (100_000.0,), (None,), (NAN,)]
    )
    assert collect_sorted_tuples(filters.filter_above(prices_df, "price", 99_999)) == [
        (100_000,)
    ]
    assert collect_sorted_tuples(filters.filter_below(prices_df, "price", 99_999)) == [
        (99_998,)
    ]


def test_range_filter_is_pushed_down_to_parquet_scan(spark):
    flats_df = read_table(spark, get_data_dir("sf0.001"), "flats")
    plan = get_physical_plan(
        filters.filter_above(flats_df, "price", 99_999).select("id")
    )
    assert "GreaterThan(price,99999)" in plan
    assert "struct<id:bigint,price:bigint>" in plan


def test_preview_sorts_by_order_column(frame):
    df = frame("id int", [(n,) for n in (9, 3, 7, 1)])
    assert [row.id for row in filters.preview(df, "id", 3).collect()] == [1, 3, 7]


def test_utc_date_ignores_session_time_zone(frame, spark_without_broadcasts):
    timestamps = [
        datetime(2024, 3, 1, 23, 59, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 9, tzinfo=UTC),
    ]
    df = frame("at timestamp", [(ts,) for ts in timestamps], spark_without_broadcasts)
    assert collect_sorted_tuples(df.select(utc_date(col("at")))) == [
        (date(1969, 12, 31),),
        (date(2024, 3, 1),),
    ]


def test_create_small_dataframe_preserves_exact_values(spark):
    records = [
        {"n": 2**63 - 1, "x": 0.1 + 0.2, "s": 'é"\n'},
        {"n": None, "x": float("inf")},
    ]
    df = create_small_dataframe(spark, records, "n bigint, x double, s string")
    assert collect_sorted_tuples(df) == [
        (None, float("inf"), None),
        (2**63 - 1, 0.1 + 0.2, 'é"\n'),
    ]
