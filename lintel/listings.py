"""Joins, column mappings, change feed handling and cleaning rules for listings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from lintel.operators.cleaning import CleaningRules
from lintel.operators.columns import booleans_to_integers
from lintel.operators.filters import within_bounds
from lintel.operators.joins import lookup_join
from lintel.operators.keys import get_latest_per_key, upsert
from lintel.schemas import CURRENT_FLATS, FLATS

FLAT_ID = "flat_id"
PRICE = "price"

# A price at or below this is a placeholder or was entered in thousands.
PRICE_FLOOR = 99_999

# Maps source column names to their names in the listing and training tables.
SOURCE_TO_TABLE_COLUMNS = {
    "is_apartment": "apartment",
    "building_id": "build_id",
    "building_type_int": "build_type",
}
TABLE_TO_SOURCE_COLUMNS = {
    table: source for source, table in SOURCE_TO_TABLE_COLUMNS.items()
}

UPDATE_VERSION_COLUMNS = ("last_changed_at", "last_update_id")

# Cleaning rule sets. ``live`` builds the training table. The strict variants drop every copy of a
# duplicated listing, and two of them also set an upper price bound.
LIVE_RULES = CleaningRules(bounded=PRICE, above=PRICE_FLOOR, booleans_as_integers=True)
STRICT_RULES = {
    "basic": CleaningRules(
        keep="none", bounded=PRICE, above=PRICE_FLOOR, booleans_as_integers=True
    ),
    "mid": CleaningRules(("studio",), "none", PRICE, above=800_000, below=500_000_000),
    "high": CleaningRules(
        ("studio",), "none", PRICE, above=1_100_000, below=500_000_000
    ),
}
ALL_RULES = {"live": LIVE_RULES, **STRICT_RULES}


def has_valid_price() -> Column:
    return within_bounds(col(PRICE), above=PRICE_FLOOR)


def join_buildings(
    df: DataFrame, buildings_df: DataFrame, row_key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``buildings_df`` on ``building_id``. Large estates can skew this join key."""
    lookup_df = buildings_df.withColumnRenamed("id", "building_id")
    if how in ("left_semi", "left_anti"):
        lookup_df = lookup_df.select("building_id")
    return lookup_join(df, lookup_df, ["building_id"], spread_by=[row_key], how=how)


def join_listings(flats_df: DataFrame, buildings_df: DataFrame) -> DataFrame:
    """Inner join flats to their buildings, keeping the source column names."""
    return join_buildings(
        flats_df.withColumnRenamed("id", FLAT_ID), buildings_df, FLAT_ID
    )


def rename_to_table_columns(listings_df: DataFrame) -> DataFrame:
    return listings_df.withColumnsRenamed(SOURCE_TO_TABLE_COLUMNS)


def as_model_input(listings_df: DataFrame) -> DataFrame:
    """Rename columns and cast booleans to 0/1 to match the training table."""
    return booleans_to_integers(rename_to_table_columns(listings_df))


def drop_building_id(listings_df: DataFrame) -> DataFrame:
    """Drop the building id, since the same building can be registered under two ids."""
    return listings_df.drop("building_id", SOURCE_TO_TABLE_COLUMNS["building_id"])


def get_latest_updates(updates_df: DataFrame) -> DataFrame:
    """Return the latest update for each flat in the ``CURRENT_FLATS`` schema.

    Timestamp ties are broken by the highest ``update_id``.
    """
    renamed_df = updates_df.filter(col(FLAT_ID).isNotNull()).withColumnsRenamed(
        {FLAT_ID: "id", "update_id": "last_update_id", "changed_at": "last_changed_at"}
    )
    return get_latest_per_key(
        renamed_df.select(*CURRENT_FLATS.names), ["id"], UPDATE_VERSION_COLUMNS
    )


def get_null_key_updates(updates_df: DataFrame) -> DataFrame:
    """Return the distinct updates with a null flat id."""
    return updates_df.filter(col(FLAT_ID).isNull()).distinct()


def apply_updates(flats_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Upsert each flat's latest change feed record into ``flats_df``."""
    return upsert(flats_df, get_latest_updates(updates_df).select(*FLATS.names), "id")
