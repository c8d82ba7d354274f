"""Queries that evaluate the logged predictions of earlier models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lintel.operators import metrics
from lintel.operators.ordering import RangeBoundaries
from lintel.sources.inputs import read_table
from lintel.sources.tables import JSON, Table
from lintel.workspace import create_scratch_dir

MODEL_AND_FOLD = ("model_name", "fold")

# Maps each key in the published JSON to the per-fold metric it averages.
PUBLISHED_METRIC_NAMES = {
    "test_r2": "r2",
    "test_neg_mean_squared_error": "neg_mse",
    "test_neg_mean_absolute_percentage_error": "neg_mape",
}


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute R-squared, negative MSE and negative MAPE per price model and fold."""
    predictions = (
        read_table(spark, data_dir, "price_scores").drop("scored_at").distinct()
    )
    return metrics.compute_regression_metrics(
        predictions, "price", "predicted", MODEL_AND_FOLD
    )


def mean_fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each price model's rounded mean fold metrics as JSON and read them back."""
    fold_metrics = regression_metrics(spark, data_dir)
    mean_metrics = metrics.average_fold_metrics(
        fold_metrics, PUBLISHED_METRIC_NAMES, places=3, by=["model_name"]
    )
    return Table(spark, create_scratch_dir(spark), file_format=JSON).replace(
        mean_metrics
    )


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix, F1 and balanced accuracy per churn model and fold."""
    predictions = read_table(spark, data_dir, "churn_scores").distinct()
    return metrics.compute_classification_metrics(
        predictions, "target", "score", MODEL_AND_FOLD
    )


def roc_auc_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC per churn model and fold."""
    predictions = read_table(spark, data_dir, "churn_scores")
    boundaries = RangeBoundaries.of(predictions, "score")
    return metrics.roc_auc(
        predictions.distinct(), "target", "score", MODEL_AND_FOLD, boundaries
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each churn model's ROC AUC across all folds, to within 0.001."""
    predictions = read_table(spark, data_dir, "churn_scores").drop("fold").distinct()
    return metrics.estimate_roc_auc(predictions, "target", "score", ["model_name"])


def choose_churn_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cutoff that maximizes F1 for each churn model, and also report F1 at 0.5."""
    predictions = read_table(spark, data_dir, "churn_scores").drop("fold")
    boundaries = RangeBoundaries.of(predictions, "score")
    return metrics.find_best_cutoffs(
        predictions.distinct(), "target", "score", ["model_name"], boundaries
    )
