"""Jobs that build the cleaned training table and its CSV snapshot from raw flats and buildings."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lintel import listings, schemas
from lintel.jobs.status import Notify, report_job_status
from lintel.listings import FLAT_ID, LIVE_RULES, PRICE_FLOOR, STRICT_RULES
from lintel.operators import cleaning
from lintel.operators.cleaning import CleaningRules
from lintel.operators.columns import (
    NUMERIC,
    columns_of_type,
    drop_columns,
    require_columns,
)
from lintel.operators.histograms import compute_histograms
from lintel.operators.ordering import RangeBoundaries, add_row_numbers
from lintel.operators.profiling import describe
from lintel.sources.inputs import Source, read_source, rebuild_table
from lintel.sources.snapshots import write_snapshot
from lintel.sources.tables import Table
from lintel.workspace import (
    map_concurrently,
    materialize,
    run_concurrently,
    scratch_scope,
)


def read_listings(spark: SparkSession, flats: Source, buildings: Source) -> DataFrame:
    """Read flats and join them to their buildings, keeping the source column names."""
    return listings.join_listings(
        read_source(spark, flats, schemas.FLATS),
        read_source(spark, buildings, schemas.BUILDINGS),
    )


def ingest_listings(
    spark: SparkSession,
    flats: Source,
    buildings: Source,
    target: str,
    *,
    made_from: str | None = None,
    notify: Notify | None = None,
) -> DataFrame:
    """Rebuild the wide listing table: one row per flat with a known building, values unchanged."""
    with report_job_status("ingest_listings", notify):
        listings_df = listings.rename_to_table_columns(
            read_listings(spark, flats, buildings)
        )
        return rebuild_table(listings_df, target, schemas.LISTINGS, FLAT_ID, made_from)


def clean_listings(
    spark: SparkSession,
    listing_table: Source,
    target: str,
    *,
    price_above: int = PRICE_FLOOR,
    price_below: int | None = None,
    made_from: str | None = None,
    notify: Notify | None = None,
) -> DataFrame:
    """Rebuild the training table from listings, removing duplicates, invalid prices and outliers.

    The remaining rows are numbered from 1 in flat id order, and booleans are cast to 0/1.
    """
    with report_job_status("clean_listings", notify), scratch_scope():
        listings_df = listings.drop_building_id(
            read_source(spark, listing_table, schemas.LISTINGS)
        )
        rules = replace(LIVE_RULES, above=price_above, below=price_below)
        fitted = cleaning.clean(listings_df, FLAT_ID, rules)
        boundaries = RangeBoundaries.of(fitted.groups, FLAT_ID)
        numbered_df = add_row_numbers(
            fitted.survivors(), FLAT_ID, "id", 1, boundaries
        ).rows.drop(FLAT_ID)
        return rebuild_table(numbered_df, target, schemas.TRAINING, "id", made_from)


def clean_listing_variants(
    spark: SparkSession,
    listing_table: Source,
    target: str,
    *,
    variants: Mapping[str, CleaningRules] = STRICT_RULES,
    notify: Notify | None = None,
) -> dict[str, DataFrame]:
    """Apply each rule set and write its result to ``<target>/<variant>``, keeping flat ids."""
    with report_job_status("clean_listing_variants", notify), scratch_scope():
        listings_df = listings.drop_building_id(
            read_source(spark, listing_table, schemas.LISTINGS)
        )
        fitted = cleaning.fit_cleaning_variants(listings_df, FLAT_ID, variants)

        def write_variant(variant: str) -> DataFrame:
            return Table(spark, f"{target}/{variant}").replace(
                fitted[variant].survivors()
            )

        return dict(zip(fitted, map_concurrently(spark, write_variant, fitted)))


def clean_listings_roughly(
    spark: SparkSession,
    flats: Source,
    buildings: Source,
    bounds_target: str,
    *,
    tolerance: float = 0.001,
    notify: Notify | None = None,
) -> DataFrame:
    """Apply the live rules using approximate quartiles, and save the outlier bounds."""
    with report_job_status("clean_listings_roughly", notify):
        listings_df = listings.drop_building_id(read_listings(spark, flats, buildings))
        fitted = cleaning.clean(
            listings_df, FLAT_ID, replace(LIVE_RULES, tolerance=tolerance)
        )
        Table(spark, bounds_target).replace(fitted.fences.to_frame(spark))
        return fitted.survivors()


def quarantine_rejects(
    spark: SparkSession,
    flats: Source,
    buildings: Source,
    target: str,
    *,
    rules: CleaningRules = LIVE_RULES,
    notify: Notify | None = None,
) -> DataFrame:
    """Record each rejected flat with the first cleaning rule it failed."""
    with report_job_status("quarantine_rejects", notify), scratch_scope():
        flats = read_source(spark, flats, schemas.FLATS)
        buildings_df = read_source(spark, buildings, schemas.BUILDINGS).withColumn(
            "_known", lit(True)
        )
        joined_df = listings.join_buildings(flats, buildings_df, "id", "left")
        joined_df = materialize(
            listings.drop_building_id(joined_df.withColumnRenamed("id", FLAT_ID))
        )
        unmatched_df = joined_df.filter("_known IS NULL").selectExpr(
            FLAT_ID, "'no_building' AS reason"
        )
        matched_df = joined_df.filter("_known").drop("_known")
        rejected_df = cleaning.explain_rejects(matched_df, FLAT_ID, rules)
        rejected_df = rejected_df.withColumnRenamed("first_key", "kept_flat_id")
        return Table(spark, target).replace(
            rejected_df.unionByName(unmatched_df, allowMissingColumns=True)
        )


def explore_cleaning(
    spark: SparkSession,
    flats: Source,
    buildings: Source,
    histogram_target: str,
    *,
    rules: CleaningRules = STRICT_RULES["basic"],
    histogram_col: str = "flats_count",
    notify: Notify | None = None,
) -> DataFrame:
    """Profile the numeric columns at the ``raw`` and ``clean`` stages.

    Also writes a histogram of ``histogram_col`` after cleaning to ``histogram_target``.
    """
    with report_job_status("explore_cleaning", notify), scratch_scope():
        raw_df = materialize(
            listings.drop_building_id(read_listings(spark, flats, buildings))
        )
        numeric_cols = columns_of_type(raw_df, NUMERIC, exclude=[FLAT_ID, *rules.drop])

        def profile_stage(stage: str, df: DataFrame) -> DataFrame:
            return describe(df, numeric_cols).select(lit(stage).alias("stage"), "*")

        def clean_and_profile() -> DataFrame:
            cleaned_df = cleaning.clean(raw_df, FLAT_ID, rules).survivors()
            return run_concurrently(
                spark,
                lambda: profile_stage("clean", cleaned_df),
                lambda: Table(spark, histogram_target).replace(
                    compute_histograms(cleaned_df, [histogram_col])
                ),
            )[0]

        raw_stats_df, clean_stats_df = run_concurrently(
            spark, lambda: profile_stage("raw", raw_df), clean_and_profile
        )
        return raw_stats_df.unionByName(clean_stats_df)


def export_snapshot(
    spark: SparkSession,
    table: Source,
    target: str,
    *,
    key: str = "id",
    keep_order: bool = False,
    made_from: str | None = None,
    notify: Notify | None = None,
) -> DataFrame:
    """Overwrite a table's CSV snapshot, dropping the key so it cannot be used as a feature.

    Row order is not guaranteed. With ``keep_order`` the key is retained, so that unshuffled folds
    can still be assigned in key order.
    """
    with report_job_status("export_snapshot", notify):
        df = read_source(spark, table)
        require_columns(df, [key])
        return write_snapshot(
            df if keep_order else drop_columns(df, [key]), target, made_from
        )
