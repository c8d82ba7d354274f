"""Queries that profile the source tables."""

from __future__ import annotations

from dataclasses import asdict
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, split, when

from lintel import listings, schemas
from lintel.features.roles import build_role_report
from lintel.functions.values import create_small_dataframe
from lintel.listings import FLAT_ID, PRICE, STRICT_RULES
from lintel.operators import profiling
from lintel.operators.cleaning import clean
from lintel.operators.columns import NUMERIC, columns_of_type
from lintel.operators.filters import within_bounds
from lintel.operators.histograms import compute_histograms
from lintel.operators.outliers import Fence
from lintel.operators.sketches import estimate_distinct_counts, estimate_quantiles
from lintel.plans.common import (
    read_comparable_listings,
    build_report_per_table,
    union_with_label,
)
from lintel.sources.inputs import read_table
from lintel.subscribers import NON_FEATURE_COLUMNS
from lintel.workspace import map_concurrently, materialize

PROFILED_TABLES = ("flats", "buildings", "users_churn")

# Current and candidate price bounds for the cleaning rules.
LOW_BOUNDS = (0, 99_999, 800_000, 1_100_000)
HIGH_BOUNDS = (500_000_000, 1_000_000_000)

# Type families that may be treated as categorical, by table.
CATEGORY_TYPES = {
    "past_listings": ("integer",),
    "flats": ("integer", "boolean"),
    "users_churn": ("text",),
}


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the type, missing count and exact distinct count of each source column."""
    return build_report_per_table(spark, data_dir, PROFILED_TABLES, profiling.profile)


def describe_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics, including exact quartiles, for each numeric source column."""
    return build_report_per_table(spark, data_dir, PROFILED_TABLES, profiling.describe)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts and identify binary columns. The binary check is exact."""
    return build_report_per_table(
        spark, data_dir, ("flats", "users_churn"), estimate_distinct_counts
    )


def describe_price_by_building(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics of valid asking prices for each registered building."""
    flats = read_table(spark, data_dir, "flats").filter(listings.has_valid_price())
    stats_df = profiling.describe_by_group(
        flats.dropna(subset=["building_id"]), ["building_id"], PRICE
    )
    # Aggregating first leaves one row per join key, so large buildings do not skew the join.
    buildings = read_table(spark, data_dir, "buildings").withColumnRenamed(
        "id", "building_id"
    )
    return buildings.select("building_id", "build_year").join(stats_df, "building_id")


def price_bound_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price statistics within each pair of bounds, sharing scans across pairs."""
    bounded_prices = {
        f"{low} {high}": when(within_bounds(col(PRICE), low, high), col(PRICE))
        for low, high in product(LOW_BOUNDS, HIGH_BOUNDS)
    }
    flats = read_table(spark, data_dir, "flats")
    stats_df = profiling.describe(
        flats.withColumns(bounded_prices), list(bounded_prices)
    )
    bounds = split("column_name", " ").cast("array<bigint>")
    return stats_df.select(
        bounds[0].alias("low_bound"),
        bounds[1].alias("high_bound"),
        *profiling.STATISTICS,
    )


def column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the role of each feature column, based on its table's ``CATEGORY_TYPES``."""
    excluded_columns = {*NON_FEATURE_COLUMNS, "building_id", PRICE}

    def build_table_report(table: str) -> DataFrame:
        df = read_table(spark, data_dir, table)
        return build_role_report(df, CATEGORY_TYPES[table], excluded_columns)

    reports = map_concurrently(spark, build_table_report, CATEGORY_TYPES)
    return union_with_label(dict(zip(CATEGORY_TYPES, reports)), "table_name")


def histogram_auto_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of building size across listings, with an automatic bin count."""
    sizes_df = materialize(
        read_comparable_listings(spark, data_dir).select("flats_count")
    )
    return compute_histograms(sizes_df, ["flats_count"]).drop("column_name")


def clean_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the building size histogram after strict cleaning to check for abnormal peaks."""
    cleaning_result = clean(
        read_comparable_listings(spark, data_dir), FLAT_ID, STRICT_RULES["basic"]
    )
    return compute_histograms(cleaning_result.survivors(), ["flats_count"]).drop(
        "column_name"
    )


def histograms_all_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 20-bin histogram for each training table column except ``id``."""
    return compute_histograms(
        read_table(spark, data_dir, "past_listings"), schemas.SNAPSHOT.names, bins=20
    )


def approx_iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and IQR fences of numeric listing columns, within 0.1% rank error."""
    df = read_comparable_listings(spark, data_dir)
    quantiles_by_column = estimate_quantiles(
        df, columns_of_type(df, NUMERIC, exclude=[FLAT_ID])
    )
    records = [
        {"column_name": name, "n": quantiles.n, "median": quantiles.at[0.5]}
        | (asdict(Fence.around(name, quantiles)) if quantiles.n else {})
        for name, quantiles in quantiles_by_column.items()
    ]
    estimates_ddl = (
        "q1 double, median double, q3 double, low_fence double, high_fence double"
    )
    return create_small_dataframe(
        spark, records, f"column_name string, n bigint, {estimates_ddl}"
    )
