"""Queries that assign folds, holdouts and class weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lintel.operators import splits
from lintel.sources.inputs import read_table
from lintel.subscribers import KEY, TARGET, get_labelled_subscribers

FOLDS = 5


def kfold_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each flat a row position and a contiguous fold."""
    return splits.assign_contiguous_folds(
        read_table(spark, data_dir, "flats").select("id"), "id", FOLDS
    )


def stratified_kfold_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each labelled subscriber to a fold, preserving class proportions."""
    return splits.assign_stratified_folds(
        _read_labels(spark, data_dir), KEY, TARGET, FOLDS
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out a seeded 25% sample of labelled subscribers, with exact per-class counts."""
    return splits.assign_stratified_holdout(_read_labels(spark, data_dir), KEY, TARGET)


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each labelled subscriber so that both classes have the same total weight."""
    labels_df = _read_labels(spark, data_dir)
    class_counts = splits.count_rows_by_class(labels_df, TARGET)
    return labels_df.withColumn(
        "weight", splits.compute_class_weight(TARGET, class_counts)
    )


def _read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_labelled_subscribers(read_table(spark, data_dir, "users_churn")).select(
        KEY, TARGET
    )
