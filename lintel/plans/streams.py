"""Queries that replay a source table through a streaming job and return its final table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lintel.jobs import pricing
from lintel.models.boosting import FAST_BOOSTING_PARAMS
from lintel.schemas import SOURCE_TABLES
from lintel.sources.inputs import get_table_location, read_table
from lintel.sources.tables import Table
from lintel.streaming import flats, totals
from lintel.streaming.batches import replay_as_stream
from lintel.subscribers import MULTI_CATEGORY_COLUMNS, TARGET, get_labelled_subscribers
from lintel.workspace import run_concurrently, create_scratch_dir


def ingest_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of all flat updates, joined to their buildings."""
    output_dir = create_scratch_dir(spark)
    buildings = read_table(spark, data_dir, "buildings")
    flats.write_listing_history(
        _replay_updates(spark, data_dir), buildings, output_dir
    ).awaitTermination()
    return Table(spark, f"{output_dir}/history").read()


def upsert_flats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every micro-batch of the change feed and return the resulting flats."""
    output_dir = create_scratch_dir(spark)
    initial_df = read_table(spark, data_dir, "flats")
    flats.upsert_current_flats(
        _replay_updates(spark, data_dir), initial_df, output_dir
    ).awaitTermination()
    return (
        flats.get_current_flats_table(spark, output_dir).read().drop("last_changed_at")
    )


def dedup_flats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate reposted flats as they arrive."""
    output_dir = create_scratch_dir(spark)
    flats.deduplicate_reposts(
        _replay_table(spark, data_dir, "flats"), output_dir
    ).awaitTermination()
    return flats.get_distinct_flats_table(spark, output_dir).read()


def screen_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each flat update against the price rule and precomputed outlier fences."""
    output_dir = create_scratch_dir(spark)
    reference_df = read_table(spark, data_dir, "flats")
    flats.validate_updates(
        _replay_updates(spark, data_dir), reference_df, output_dir
    ).awaitTermination()
    accepted, rejected = (
        Table(spark, f"{output_dir}/{name}").read()
        for name in ("accepted", "quarantine")
    )
    return accepted.unionByName(rejected).select("update_id", "flat_id", "verdict")


def price_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a price for each flat update using a model trained on historical listings."""
    scratch_dir = create_scratch_dir(spark)
    training_df = read_table(spark, data_dir, "past_listings")
    model_dir = f"{scratch_dir}/model"
    output_dir = f"{scratch_dir}/stream"
    _, updates = run_concurrently(
        spark,
        lambda: pricing.fit_price_model(
            spark, training_df, model_dir, boosting=FAST_BOOSTING_PARAMS
        ),
        lambda: _replay_updates(spark, data_dir),
    )
    buildings = read_table(spark, data_dir, "buildings")
    flats.predict_update_prices(
        updates, buildings, model_dir, output_dir
    ).awaitTermination()
    return Table(spark, f"{output_dir}/estimates").read()


def daily_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily summary statistics for flat updates."""
    output_dir = create_scratch_dir(spark)
    totals.profile_updates(
        _replay_updates(spark, data_dir), output_dir
    ).awaitTermination()
    return totals.get_daily_profile_table(spark, output_dir).read()


def daily_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily regression metrics for each price model."""
    output_dir = create_scratch_dir(spark)
    totals.monitor_errors(
        _replay_table(spark, data_dir, "price_scores"), output_dir
    ).awaitTermination()
    return totals.get_daily_errors_table(spark, output_dir).read()


def encoder_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the counts and target encoding for each subscriber category."""
    output_dir = create_scratch_dir(spark)
    subscribers = get_labelled_subscribers(
        _replay_table(spark, data_dir, "users_churn")
    )
    totals.aggregate_category_totals(
        subscribers, MULTI_CATEGORY_COLUMNS, TARGET, output_dir
    ).awaitTermination()
    return totals.with_category_codes(
        totals.get_encoder_totals_table(spark, output_dir).read()
    ).select(
        "column_name",
        "category",
        col("n").alias("n_rows"),
        col("total").cast("bigint").alias("n_positive"),
        "category_code",
    )


def _replay_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return replay_as_stream(
        spark, get_table_location(data_dir, name), SOURCE_TABLES[name]
    )


def _replay_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return _replay_table(spark, data_dir, "flat_updates")
