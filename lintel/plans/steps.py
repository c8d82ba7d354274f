"""Single-step queries for inspecting the intermediate results of a job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lintel.jobs import preparation
from lintel.listings import (
    FLAT_ID,
    PRICE,
    PRICE_FLOOR,
    TABLE_TO_SOURCE_COLUMNS,
    STRICT_RULES,
)
from lintel.operators import columns, duplicates, filters
from lintel.operators.cleaning import clean
from lintel.operators.outliers import remove_outliers
from lintel.operators.profiling import describe
from lintel.plans.common import read_comparable_listings
from lintel.sources.inputs import read_table
from lintel.sources.snapshots import read_snapshot
from lintel.sources.tables import Table
from lintel.workspace import create_scratch_dir


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each flat's IDs, apartment flag and price, renamed to match the listing table."""
    renamed_columns = {
        name: TABLE_TO_SOURCE_COLUMNS[name] for name in ("build_id", "apartment")
    }
    column_mapping = {FLAT_ID: "id", **renamed_columns, PRICE: PRICE}
    return columns.project(read_table(spark, data_dir, "flats"), column_mapping)


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the subscribers' customer ID and dates, which must not be used as model features."""
    subscribers = read_table(spark, data_dir, "users_churn")
    return columns.drop_columns(subscribers, ["customer_id", "begin_date", "end_date"])


def select_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the numeric columns of the flats table."""
    return columns.select_by_type(read_table(spark, data_dir, "flats"), columns.NUMERIC)


def cast_booleans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the boolean columns of the flats table to 0/1 integers."""
    return columns.booleans_to_integers(read_table(spark, data_dir, "flats"))


def filter_above(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flats priced above the lower bound of the production cleaning rules."""
    return filters.filter_above(
        read_table(spark, data_dir, "flats"), PRICE, PRICE_FLOOR
    )


def filter_below(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flats priced below the upper bound of the strict cleaning rules."""
    flats = read_table(spark, data_dir, "flats")
    return filters.filter_below(flats, PRICE, STRICT_RULES["mid"].below)


def filter_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return buildings with no missing values or IQR outliers in their numeric measures."""
    return remove_outliers(read_table(spark, data_dir, "buildings"), untested=["id"])


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate training rows on all columns except ``id``, keeping the first occurrence."""
    return duplicates.deduplicate_keep_first(
        read_table(spark, data_dir, "past_listings"), "id"
    )


def dedup_keep_none(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only flats that have no duplicates (reposts)."""
    return duplicates.deduplicate_keep_none(read_table(spark, data_dir, "flats"), "id")


def describe_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for the ``floor`` column after strict cleaning."""
    cleaning_result = clean(
        read_comparable_listings(spark, data_dir), FLAT_ID, STRICT_RULES["mid"]
    )
    return describe(cleaning_result.survivors(), ["floor"])


def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the training table to CSV and read it back with schema inference."""
    snapshot_dir = create_scratch_dir(spark)
    training_df = read_table(spark, data_dir, "past_listings")
    preparation.export_snapshot(spark, training_df, snapshot_dir, keep_order=True)
    (csv_dir,) = Table(spark, snapshot_dir).data_folders()
    return read_snapshot(spark, csv_dir)
