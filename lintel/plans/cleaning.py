"""Queries that remove and report on duplicates, invalid prices and outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lintel import listings
from lintel.jobs import loading, preparation
from lintel.listings import ALL_RULES, FLAT_ID, LIVE_RULES, PRICE
from lintel.operators.cleaning import CleaningRules, clean, compare_rules
from lintel.operators.columns import NUMERIC, columns_of_type
from lintel.operators.duplicates import find_duplicate_rows
from lintel.operators.keys import diff_by_key
from lintel.operators.outliers import build_fence_report, flag_outliers_iteratively
from lintel.plans.common import (
    read_comparable_listings,
    get_listing_sources,
    read_source_listings,
    union_with_label,
)
from lintel.sources.inputs import read_table
from lintel.workspace import materialize, create_scratch_dir


def clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job and return the training table it writes."""
    listings_df = listings.rename_to_table_columns(
        read_source_listings(spark, data_dir)
    )
    return preparation.clean_listings(spark, listings_df, create_scratch_dir(spark))


def clean_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flats retained by each of the three strict rule sets."""
    listings_df = listings.rename_to_table_columns(
        read_source_listings(spark, data_dir)
    )
    variant_dfs = preparation.clean_listing_variants(
        spark, listings_df, create_scratch_dir(spark)
    )
    projected_dfs = {
        variant: df.select(FLAT_ID, "total_area", PRICE)
        for variant, df in variant_dfs.items()
    }
    return union_with_label(projected_dfs, "variant")


def explore_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for every measure before and after strict cleaning."""
    return preparation.explore_cleaning(
        spark, *get_listing_sources(data_dir), create_scratch_dir(spark)
    )


def approx_clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flats retained when cleaning uses approximate quartiles."""
    clean_df = preparation.clean_listings_roughly(
        spark, *get_listing_sources(data_dir), create_scratch_dir(spark)
    )
    return clean_df.select(FLAT_ID, "total_area", PRICE)


def clean_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every flat excluded from the training table, with its rejection reason."""
    return preparation.quarantine_rejects(
        spark, *get_listing_sources(data_dir), create_scratch_dir(spark)
    )


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate and outlier events, reusing the cleaning pipeline on a different schema."""
    events_df = read_table(spark, data_dir, "events")
    cleaned = clean(events_df, "event_id", CleaningRules(untested=("user_id",)))
    return cleaned.survivors().select("event_id", "user_id", "event_type", "value")


def duplicate_listing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every listing that has a duplicate, with its group's first flat ID and size."""
    duplicates_df = find_duplicate_rows(
        materialize(read_comparable_listings(spark, data_dir)), FLAT_ID
    )
    return duplicates_df.toDF(FLAT_ID, "first_flat_id", "group_size")


def dedup_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate subscriptions and count the occurrences of each."""
    subscribers_df = read_table(spark, data_dir, "users_churn")
    deduplicated_df = loading.deduplicate_table(
        spark, subscribers_df, create_scratch_dir(spark)
    )
    return deduplicated_df.select("id", "customer_id", "target", "copies")


def iqr_fence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cleaning job's IQR fences and rejected row counts per column."""
    cleaned = clean(read_comparable_listings(spark, data_dir), FLAT_ID, LIVE_RULES)
    return build_fence_report(cleaned.candidates(), cleaned.tested, cleaned.fences)


def compare_cleaning_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count after each cleaning step for every rule set."""
    report_df = compare_rules(
        read_comparable_listings(spark, data_dir), FLAT_ID, ALL_RULES, PRICE
    )
    renames = {"n_input": "n_joined", "n_bounded": "n_priced", "mean": "mean_price"}
    return report_df.withColumnsRenamed(renames)


def iqr_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the outlier filter iteratively and report which pass, if any, removes each listing."""
    listings_df = read_comparable_listings(spark, data_dir)
    measure_cols = columns_of_type(listings_df, NUMERIC, exclude=[FLAT_ID])
    measures_df = materialize(listings_df.select(FLAT_ID, *measure_cols))
    return flag_outliers_iteratively(measures_df, measure_cols).select(
        FLAT_ID, "removed_in_pass"
    )


def reclean_after_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean rows that differ after applying the change feed and recomputing fences."""
    flats_df, buildings_df, updates_df = (
        read_table(spark, data_dir, name)
        for name in ("flats", "buildings", "flat_updates")
    )
    updated_flats_df = listings.apply_updates(flats_df, updates_df).withColumn(
        "is_updated", lit(True)
    )
    versions_df = flats_df.withColumn("is_updated", lit(False)).unionByName(
        updated_flats_df
    )
    # A single join co-locates both versions of a flat, so identical ones are deduplicated locally.
    listings_df = listings.drop_building_id(
        listings.join_listings(versions_df, buildings_df)
    )
    before_df, after_df = clean(
        listings_df, FLAT_ID, LIVE_RULES, revised="is_updated"
    ).unshared_survivors()
    price_cols = [col(side)[PRICE].alias(f"{side}_price") for side in ("old", "new")]
    return diff_by_key(before_df, after_df, FLAT_ID).select(
        FLAT_ID, "change_kind", *price_cols
    )
