"""Retrain the price model with current listings and publish it only if it scores better."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by

from lintel import listings, schemas
from lintel.features.stage import load_stage
from lintel.functions.values import create_small_dataframe
from lintel.jobs import pricing
from lintel.jobs.preparation import read_listings
from lintel.jobs.status import Notify, report_job_status
from lintel.listings import FLAT_ID, LIVE_RULES, PRICE
from lintel.models.boosting import BoostingParams
from lintel.models.validation import evaluate
from lintel.operators.cleaning import clean
from lintel.operators.splits import IN_HOLDOUT_COL, assign_latest_holdout
from lintel.sources.inputs import Source, read_source
from lintel.sources.tables import Table
from lintel.workspace import map_concurrently, materialize, scratch_scope

_MSE = "neg_mean_squared_error"
_REPORT_SCHEMA = (
    "model_name string, n_train bigint, n_holdout bigint, train_rmse double, logged_rmse double, "
    "holdout_r2 double, is_published boolean"
)


def retrain_price_model(
    spark: SparkSession,
    training_table: Source,
    flats: Source,
    buildings: Source,
    candidates: str,
    model: str,
    *,
    label: str = PRICE,
    loss: str = "RMSE",
    boosting: BoostingParams | None = None,
    notify: Notify | None = None,
) -> DataFrame:
    """Train with and without the current listings, and publish the better model to ``model``.

    The latest 20% of the cleaned listings are held out from both models. The new model is published
    only if its holdout R-squared is strictly higher. Both are saved with their loss logs under
    ``candidates`` as ``old`` and ``new``, alongside the returned ``report``.
    """
    with report_job_status("retrain_price_model", notify), scratch_scope():
        historical_df = read_source(spark, training_table, schemas.TRAINING)
        current_df = listings.drop_building_id(read_listings(spark, flats, buildings))
        cleaned_df = listings.as_model_input(
            clean(current_df, FLAT_ID, LIVE_RULES).survivors()
        )
        cleaned_df = cleaned_df.withColumnRenamed(FLAT_ID, pricing.KEY)
        split_df = materialize(
            assign_latest_holdout(cleaned_df, pricing.KEY, allow_empty=True)
        )
        new_train_df = split_df.filter(~col(IN_HOLDOUT_COL)).drop(IN_HOLDOUT_COL)
        training_sets = {
            "old": historical_df,
            "new": historical_df.unionByName(new_train_df),
        }

        def fit_and_evaluate(name: str) -> dict:
            train_df = pricing.with_label(training_sets[name], label)
            path = f"{candidates}/{name}"
            fitted = pricing.fit_price_model(
                spark, train_df, path, label=label, loss=loss, boosting=boosting
            )
            train_metrics = evaluate(fitted.transform(train_df), label, [_MSE])
            holdout_metrics = evaluate(
                fitted.transform(split_df.filter(IN_HOLDOUT_COL)), label, ["r2"]
            )
            loss_log_df = pricing.loss_log(spark, path).read()
            return {
                "model_name": name,
                "n_train": train_metrics["n_rows"],
                "n_holdout": holdout_metrics["n_rows"],
                "train_rmse": math.sqrt(-train_metrics[_MSE]),
                "logged_rmse": loss_log_df.agg(max_by("rmse", "round_no")).first()[0],
                "holdout_r2": holdout_metrics["r2"],
            }

        old_result, new_result = results = map_concurrently(
            spark, fit_and_evaluate, training_sets
        )
        scores = old_result["holdout_r2"], new_result["holdout_r2"]
        best_result = (
            new_result if None not in scores and scores[1] > scores[0] else old_result
        )
        best_path = f"{candidates}/{best_result['model_name']}"
        best_loss_log_df = pricing.loss_log(spark, best_path).read()
        pricing.save_with_log(load_stage(spark, best_path), best_loss_log_df, model)
        results = [
            result | {"is_published": result is best_result} for result in results
        ]
        return Table(spark, f"{candidates}/report").replace(
            create_small_dataframe(spark, results, _REPORT_SCHEMA)
        )
