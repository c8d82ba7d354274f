"""Streaming aggregations: daily profiles, daily model errors and category totals.

These queries use no watermark, so late rows always count toward their event date. Startup and
recovery work as in ``lintel.streaming.flats``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_if, lit, posexplode
from pyspark.sql.streaming import StreamingQuery

from lintel.features.categories import CATEGORY, COLUMN_INDEX
from lintel.features.target_encoding import (
    compute_category_totals,
    inference_encoding,
    global_label_mean,
)
from lintel.functions.statistics import summary_aggregates
from lintel.functions.values import collection_literal, as_double, utc_date
from lintel.operators.metrics import compute_regression_metrics
from lintel.sources.merging import MergeRule
from lintel.sources.tables import LoadId, Table
from lintel.streaming.batches import start_stateful

PROFILED_COLUMNS = ("price", "total_area", "kitchen_area", "living_area")

_BATCH_COLUMN = "_batch"


def get_daily_profile_table(spark: SparkSession, target: str) -> Table:
    """Return the table maintained by ``profile_updates``."""
    return Table(spark, f"{target}/profile")


def profile_updates(
    updates: DataFrame,
    target: str,
    names: Sequence[str] = PROFILED_COLUMNS,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain summary statistics for the given columns per UTC change date."""
    values_df = updates.dropDuplicates(["update_id"]).select(
        utc_date(col("changed_at")).alias("change_date"),
        posexplode(array(*(as_double(name) for name in names))).alias("slot", "value"),
    )
    value_count, *statistics = summary_aggregates(col("value"))
    column_name = collection_literal(list(names), "array<string>")[col("slot")].alias(
        "column_name"
    )
    null_count = count_if(col("value").isNull()).alias("n_missing")
    profile_df = values_df.groupBy("change_date", column_name).agg(
        value_count, null_count, *statistics
    )
    table = get_daily_profile_table(updates.sparkSession, target)
    return _upsert_aggregate(
        profile_df, ["change_date", "column_name"], table, target, every
    )


def get_daily_errors_table(spark: SparkSession, target: str) -> Table:
    """Return the table maintained by ``monitor_errors``."""
    return Table(spark, f"{target}/errors")


def monitor_errors(
    log: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Maintain regression metrics per model and UTC date from the prediction log."""
    score_date = utc_date(col("scored_at"))
    predictions_df = log.dropDuplicates(["score_id"]).withColumn(
        "score_date", score_date
    )
    metrics_df = compute_regression_metrics(
        predictions_df, "price", "predicted", ["model_name", "score_date"]
    )
    table = get_daily_errors_table(log.sparkSession, target)
    return _upsert_aggregate(
        metrics_df, ["model_name", "score_date"], table, target, every
    )


def get_encoder_totals_table(spark: SparkSession, target: str) -> Table:
    """Return the table maintained by ``aggregate_category_totals``."""
    return Table(spark, f"{target}/totals")


def aggregate_category_totals(
    rows: DataFrame,
    names: Sequence[str],
    label: str,
    target: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the row count ``n`` and label sum ``total`` per category of the given columns."""
    totals_df = compute_category_totals(rows, names, label).select(
        collection_literal(list(names), "array<string>")[col(COLUMN_INDEX)].alias(
            "column_name"
        ),
        col(CATEGORY).alias("category"),
        "n",
        "total",
    )
    table = get_encoder_totals_table(rows.sparkSession, target)
    return _upsert_aggregate(
        totals_df, ["column_name", "category"], table, target, every
    )


def with_category_codes(totals_df: DataFrame) -> DataFrame:
    """Add each category's target encoding as ``category_code``.

    Encodings are not stored because they all depend on the prior, which every new row changes.
    """
    prior = totals_df.agg(global_label_mean()).scalar()
    return totals_df.withColumn("category_code", inference_encoding(prior))


def _upsert_aggregate(
    aggregate_df: DataFrame,
    keys: Sequence[str],
    table: Table,
    target: str,
    every: str | None,
) -> StreamingQuery:
    """Upsert each micro-batch's updated rows into ``table``, keeping the latest row per key."""
    rule = MergeRule(keys, newest=[_BATCH_COLUMN], hidden=[_BATCH_COLUMN])

    def upsert_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        table.merge(
            batch_df.withColumn(_BATCH_COLUMN, lit(load_id.number).cast("bigint")),
            rule,
            load_id,
        )

    return start_stateful(aggregate_df, target, upsert_batch, every, "update")
