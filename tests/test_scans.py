"""Tests for how often queries scan and join the flats table with auto-broadcast joins disabled."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from lintel.plans import cleaning, features, profiling, splits
from tests.support import get_data_dir, get_physical_plan

FLATS_SCAN_PATTERN = r"FileScan parquet (.*/flats\.parquet.*)"


@pytest.fixture
def plans_of(spark, monkeypatch):
    """Provide a function that runs a query and returns the physical plans of its actions."""
    session, plans = spark.newSession(), []
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")

    def patch_action(cls, action, get_df):
        original = getattr(cls, action)

        def record_plan_and_call(self, *args, **kwargs):
            plans.append(get_physical_plan(get_df(self)))
            return original(self, *args, **kwargs)

        monkeypatch.setattr(cls, action, record_plan_and_call)

    for action in ("collect", "count", "isEmpty"):
        patch_action(type(session.range(0)), action, lambda df: df)
    for action in ("parquet", "save"):
        patch_action(DataFrameWriter, action, lambda writer: writer._df)

    def capture_plans(query):
        query(session, get_data_dir("sf0.001")).collect()
        return "\n".join(plans)

    return capture_plans


@pytest.mark.parametrize(
    "query",
    [
        cleaning.clean_strict,
        cleaning.compare_cleaning_rules,
        cleaning.duplicate_listing_groups,
        cleaning.clean_rejects,
        cleaning.reclean_after_updates,
        profiling.histogram_auto_bins,
    ],
)
def test_buildings_table_is_fully_scanned_only_once(plans_of, query):
    scans = re.findall(r"FileScan parquet (.*/buildings\.parquet.*)", plans_of(query))
    assert (
        len([scan for scan in scans if not re.search(r"(In|EqualTo)\(id", scan)]) == 1
    )


def test_strict_cleaning_pushes_down_price_filter(plans_of):
    scans = re.findall(FLATS_SCAN_PATTERN, plans_of(cleaning.clean_strict))
    (wide_scan,) = (scan for scan in scans if "rooms" in scan)
    assert "GreaterThan(price,99999)" in wide_scan


@pytest.mark.parametrize(
    ("query", "scans"),
    [
        (features.target_encode_buildings, 3),
        (profiling.describe_price_by_building, 4),
        (splits.kfold_assignment, 3),
    ],
)
def test_flats_statistics_share_a_scan(plans_of, query, scans):
    assert len(re.findall(FLATS_SCAN_PATTERN, plans_of(query))) == scans
