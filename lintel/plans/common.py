"""Shared helpers for reading query inputs and combining results."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lintel import listings
from lintel.sources.inputs import get_table_location, read_table
from lintel.workspace import map_concurrently


def get_listing_sources(data_dir: str) -> tuple[str, str]:
    """Return the locations of the flats and buildings tables."""
    return get_table_location(data_dir, "flats"), get_table_location(
        data_dir, "buildings"
    )


def read_source_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read flats joined to their buildings, keeping the source column names."""
    flats_df, buildings_df = (
        read_table(spark, data_dir, name) for name in ("flats", "buildings")
    )
    return listings.join_listings(flats_df, buildings_df)


def read_comparable_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read listings without the building ID, which cleaning excludes from row comparisons."""
    return listings.drop_building_id(read_source_listings(spark, data_dir))


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames with the same schema, adding each one's name as a leading ``label_col``."""
    labelled_dfs = (
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs)


def build_report_per_table(
    spark: SparkSession,
    data_dir: str,
    table_names: Iterable[str],
    report_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Run ``report_fn`` on each table concurrently and union the results, tagged by ``table_name``."""
    table_names = list(table_names)
    report_dfs = map_concurrently(
        spark, lambda name: report_fn(read_table(spark, data_dir, name)), table_names
    )
    return union_with_label(dict(zip(table_names, report_dfs)), "table_name")
