"""Streaming jobs for flats and their updates.

Each job takes a streaming DataFrame and a ``target`` folder and returns the started query;
``every`` is the trigger interval (see ``lintel.streaming.batches.start``). A job restarted with the
same target resumes without losing or duplicating rows. Results do not depend on arrival order or
batch size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.streaming import StreamingQuery

from lintel import listings, schemas
from lintel.features.stage import Stage, load_stage
from lintel.functions.values import case_when
from lintel.jobs.loading import quarantine_keyless
from lintel.listings import FLAT_ID, PRICE, UPDATE_VERSION_COLUMNS
from lintel.models.boosting import PREDICTED
from lintel.operators.columns import NUMERIC, columns_of_type, nan_to_null
from lintel.operators.duplicates import COPIES, count_duplicates
from lintel.operators.outliers import Fences
from lintel.sources.merging import MergeRule
from lintel.sources.tables import LoadId, Table
from lintel.sources.versions import Version, VersionedFolder
from lintel.streaming.batches import start, start_stateful
from lintel.workspace import cached, run_concurrently

UPDATE_ID = "update_id"
HISTORY = schemas.build_schema(
    *schemas.build_schema(update_id=schemas.BIGINT), *schemas.LISTINGS
)


def write_listing_history(
    updates: DataFrame, buildings: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Append every version of every flat, joined to its building, to ``<target>/history``.

    Updates with a null flat ID or unknown building go to ``<target>/quarantine`` with a ``reason``.
    """
    spark = updates.sparkSession
    history_table = Table(spark, f"{target}/history", HISTORY)
    quarantine_table = _get_quarantine_table(spark, target)
    flagged_buildings_df = buildings.withColumn("_known", lit(True))
    rejection_rules = [
        (col(FLAT_ID).isNull(), "null_key"),
        (col("_known").isNull(), "no_building"),
    ]

    def write_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        joined_df = listings.join_buildings(
            batch_df, flagged_buildings_df, UPDATE_ID, "left"
        )
        with cached(
            joined_df.withColumn("reason", case_when(rejection_rules))
        ) as validated_df:
            valid_df = listings.rename_to_table_columns(
                validated_df.filter(col("reason").isNull())
            )
            invalid_df = validated_df.filter(col("reason").isNotNull())
            run_concurrently(
                spark,
                lambda: history_table.append(valid_df.select(*HISTORY.names), load_id),
                lambda: quarantine_table.append(
                    invalid_df.select(*batch_df.columns, "reason"), load_id
                ),
            )

    return start_stateful(_deduplicate_updates(updates), target, write_batch, every)


def get_current_flats_table(spark: SparkSession, target: str) -> Table:
    """Return the table maintained by ``upsert_current_flats``."""
    return Table(spark, f"{target}/flats", schemas.CURRENT_FLATS)


def upsert_current_flats(
    updates: DataFrame, flats: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Upsert into a table initialized from ``flats``; a late update never overwrites a newer one.

    Updates with a null flat ID go to ``<target>/quarantine``.
    """
    spark = updates.sparkSession
    table = get_current_flats_table(spark, target)
    rule = MergeRule(["id"], UPDATE_VERSION_COLUMNS)
    table.merge(nan_to_null(flats), rule, LoadId("original"))

    def write_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        run_concurrently(
            spark,
            lambda: table.merge(listings.get_latest_updates(batch_df), rule, load_id),
            lambda: quarantine_keyless(batch_df, f"{target}/quarantine"),
        )

    return start(nan_to_null(updates), target, write_batch, every)


def get_distinct_flats_table(spark: SparkSession, target: str) -> Table:
    """Return the table maintained by ``deduplicate_reposts``."""
    return Table(spark, f"{target}/flats")


def deduplicate_reposts(
    flats: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Deduplicate flats that differ only in ``id``, keeping the minimum ``id`` and a ``copies`` count.

    The table is the only state; a streaming aggregation would duplicate it in the state store.
    """
    table = get_distinct_flats_table(flats.sparkSession, target)
    dedup_columns = [name for name in flats.columns if name != "id"]
    rule = MergeRule(dedup_columns, totals={"id": "min", COPIES: "sum"})

    def write_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        table.merge(count_duplicates(batch_df, "id"), rule, load_id)

    return start(flats, target, write_batch, every)


def validate_updates(
    updates: DataFrame, flats: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Route updates to ``<target>/accepted`` or ``<target>/quarantine`` by their ``verdict``.

    The outlier fences are fitted on the ``flats`` with a valid price. They are saved on the first
    run and reused on restart, so they stay fixed for the lifetime of the stream.
    """
    spark = updates.sparkSession
    accepted_table = Table(spark, f"{target}/accepted")
    quarantine_table = _get_quarantine_table(spark, target)
    fences_table = Table(spark, f"{target}/fences")
    if not fences_table.exists():
        numeric_columns = columns_of_type(flats, NUMERIC, exclude=["id", "building_id"])
        fences_table.replace(
            Fences.fit(
                flats.filter(listings.has_valid_price()), numeric_columns
            ).to_frame(spark)
        )
    outlier_reason = Fences.from_frame(fences_table.read()).fault()["reason"]
    validation_result = case_when(
        [(col(FLAT_ID).isNull(), "null_key"), (~listings.has_valid_price(), PRICE)],
        coalesce(outlier_reason, lit("accepted")),
    )
    is_accepted = col("verdict") == "accepted"

    def write_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        validated_df = batch_df.withColumn("verdict", validation_result)
        run_concurrently(
            spark,
            lambda: accepted_table.append(validated_df.filter(is_accepted), load_id),
            lambda: quarantine_table.append(validated_df.filter(~is_accepted), load_id),
        )

    return start_stateful(_deduplicate_updates(updates), target, write_batch, every)


def predict_update_prices(
    updates: DataFrame,
    buildings: DataFrame,
    model: str,
    target: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append price predictions to ``<target>/estimates`` for updates to flats in known buildings.

    The stream is pinned to the version of the saved ``model`` that it first started with.
    """
    spark = updates.sparkSession
    estimates_table = Table(spark, f"{target}/estimates")
    fitted_model = _load_pinned_model(spark, model, f"{target}/model")

    def write_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        model_input_df = listings.as_model_input(
            listings.join_buildings(batch_df, buildings, UPDATE_ID)
        )
        estimates_table.append(
            fitted_model.transform(model_input_df).select(
                UPDATE_ID, FLAT_ID, PRICE, PREDICTED
            ),
            load_id,
        )

    keyed_updates_df = updates.filter(col(FLAT_ID).isNotNull())
    return start_stateful(
        _deduplicate_updates(keyed_updates_df), target, write_batch, every
    )


def _load_pinned_model(spark: SparkSession, model: str, pin_location: str) -> Stage:
    """Load the model version pinned at ``pin_location``; the first call pins the current version."""
    pin_folder = VersionedFolder(spark, pin_location)
    if not pin_folder.current().number:
        version = VersionedFolder(spark, model).require_current().number
        pin_folder.publish(Version(1, details={"location": model, "version": version}))
    return load_stage(spark, **pin_folder.current().details)


def _deduplicate_updates(updates: DataFrame) -> DataFrame:
    """Deduplicate updates by ID. Only the IDs are kept in the state store."""
    return nan_to_null(updates).dropDuplicates([UPDATE_ID])


def _get_quarantine_table(spark: SparkSession, target: str) -> Table:
    return Table(spark, f"{target}/quarantine")
