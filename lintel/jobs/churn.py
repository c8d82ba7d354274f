"""Jobs for training, evaluating and scoring with the churn model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr

from lintel import schemas
from lintel.features.stage import load_stage, save_stage
from lintel.jobs.status import LOG, Notify, report_job_status
from lintel.models.boosting import PREDICTED, SCORE, BoostedClassifier, BoostingParams
from lintel.models.validation import cross_validate, summarize_folds
from lintel.operators.metrics import compute_classification_metrics
from lintel.operators.splits import (
    IN_HOLDOUT_COL,
    assign_stratified_folds,
    assign_stratified_holdout,
)
from lintel.sources.inputs import Source, read_source
from lintel.sources.tables import JSON, Table
from lintel.subscribers import (
    KEY,
    TARGET,
    build_churn_preprocessor,
    get_labelled_subscribers,
    select_model_columns,
)
from lintel.workspace import materialize, run_concurrently, scratch_scope

CHURN_METRICS = ("f1", "roc_auc")


def build_churn_estimator(
    train_df: DataFrame, boosting: BoostingParams | None = None
) -> BoostedClassifier:
    """Build an unfitted, class-balanced churn model, inferring column roles from ``train_df``."""
    return BoostedClassifier(
        build_churn_preprocessor(train_df), boosting or BoostingParams()
    )


def evaluate_on_holdout(
    spark: SparkSession,
    subscribers: Source,
    target: str,
    *,
    share: float = 0.25,
    split_seed: int = 42,
    boosting: BoostingParams | None = None,
    notify: Notify | None = None,
) -> DataFrame:
    """Fit on a stratified random training split and score all labelled subscribers.

    Writes the scores to ``<target>/scores``. Writes the split sizes and the holdout confusion
    counts, F1 and ROC AUC, computed from predicted labels, to ``<target>/summary``.
    """
    with report_job_status("evaluate_on_holdout", notify), scratch_scope():
        labelled_df = _read_labelled_subscribers(spark, subscribers)
        split_df = materialize(
            assign_stratified_holdout(labelled_df, KEY, TARGET, share, split_seed)
        )
        train_df = split_df.filter(~col(IN_HOLDOUT_COL))
        scored_df = (
            build_churn_estimator(train_df, boosting).fit(train_df).transform(split_df)
        )
        scored_df = scored_df.select(KEY, TARGET, IN_HOLDOUT_COL, SCORE, PREDICTED)
        scored_df = Table(spark, f"{target}/scores").replace(scored_df)
        summary_df = compute_classification_metrics(
            scored_df.filter(IN_HOLDOUT_COL), TARGET, SCORE
        ).select(
            scored_df.agg(count_if(~col(IN_HOLDOUT_COL))).scalar().alias("n_train"),
            expr("tp + fp + fn + tn AS n_holdout"),
            expr("tp + fn AS n_positive"),
            "*",
        )
        _publish(summary_df, f"{target}/summary")
        return scored_df


def cross_validate_churn_model(
    spark: SparkSession,
    subscribers: Source,
    target: str,
    *,
    folds: int = 5,
    metrics: Sequence[str] = CHURN_METRICS,
    boosting: BoostingParams | None = None,
    parallel: int = 5,
    notify: Notify | None = None,
) -> DataFrame:
    """Run stratified k-fold cross-validation and return the metrics for each fold.

    Column roles are inferred once from all rows. Encoders, class weights and trees are refitted on
    each fold's training split. Mean metrics and timings are written to ``<target>/summary``.
    """
    with report_job_status("cross_validate_churn_model", notify), scratch_scope():
        labelled_df = _read_labelled_subscribers(spark, subscribers)
        estimator, folds_df = run_concurrently(
            spark,
            lambda: build_churn_estimator(labelled_df, boosting),
            lambda: materialize(
                assign_stratified_folds(
                    select_model_columns(labelled_df), KEY, TARGET, folds
                )
            ),
        )
        fold_metrics_df = cross_validate(
            estimator, folds_df, TARGET, folds, metrics, parallel
        )
        fold_metrics_df = Table(spark, f"{target}/folds").replace(fold_metrics_df)
        _publish(
            summarize_folds(fold_metrics_df, metrics, places=2), f"{target}/summary"
        )
        return fold_metrics_df


def fit_churn_model(
    spark: SparkSession,
    subscribers: Source,
    target: str,
    *,
    boosting: BoostingParams | None = None,
    notify: Notify | None = None,
) -> None:
    """Fit on all labelled subscribers and save the encoders, scaling and trees as one artifact."""
    with report_job_status("fit_churn_model", notify), scratch_scope():
        labelled_df = _read_labelled_subscribers(spark, subscribers)
        save_stage(
            spark, build_churn_estimator(labelled_df, boosting).fit(labelled_df), target
        )


def score_subscribers(
    spark: SparkSession,
    model: str,
    subscribers: Source,
    target: str,
    *,
    notify: Notify | None = None,
) -> DataFrame:
    """Write the saved model's churn score for every new subscriber, even with unseen categories."""
    with report_job_status("score_subscribers", notify):
        subscribers_df = read_source(spark, subscribers, schemas.NEW_SUBSCRIBERS)
        scored_df = load_stage(spark, model).transform(subscribers_df)
        return Table(spark, target).replace(
            scored_df.select(KEY, "contract_type", SCORE, PREDICTED)
        )


def prepare_new_subscribers(
    spark: SparkSession,
    preprocessor_path: str,
    subscribers: Source,
    quarantine_path: str,
    *,
    notify: Notify | None = None,
) -> DataFrame:
    """Apply a saved preprocessor to new subscribers and return named features in long format.

    Subscribers with a one-hot category not seen in training cannot be encoded correctly. They are
    written to ``quarantine_path`` instead, with the offending column named in ``unseen_column``.
    """
    with report_job_status("prepare_new_subscribers", notify):
        preprocessor = load_stage(spark, preprocessor_path)
        subscribers_df = read_source(spark, subscribers, schemas.NEW_SUBSCRIBERS)
        unseen_col = preprocessor.indicator.unseen_column()
        quarantined_df = subscribers_df.filter(unseen_col.isNotNull()).withColumn(
            "unseen_column", unseen_col
        )
        Table(spark, quarantine_path).replace(quarantined_df)
        return preprocessor.to_long(
            preprocessor.transform(subscribers_df.filter(unseen_col.isNull())), KEY
        )


def _read_labelled_subscribers(spark: SparkSession, subscribers: Source) -> DataFrame:
    return get_labelled_subscribers(
        read_source(spark, subscribers, schemas.SUBSCRIBERS)
    )


def _publish(summary_df: DataFrame, path: str) -> None:
    written_df = Table(summary_df.sparkSession, path, file_format=JSON).replace(
        summary_df
    )
    LOG.info("churn model scores: %s", written_df.first().asDict())
