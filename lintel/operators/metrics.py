"""Prediction evaluation metrics, computed overall or per group."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bround,
    coalesce,
    col,
    expr,
    lit,
    max_by,
    min_by,
    struct,
    try_divide,
    when,
)

from lintel.functions import scores
from lintel.functions.statistics import log_bin_id
from lintel.functions.values import column, as_double
from lintel.operators.joins import lookup_join
from lintel.operators.ordering import RANGE_COL, RangeBoundaries, add_running_totals
from lintel.workspace import materialize

_BUCKET_COL = "_cell"
_NUM_SUB_BUCKETS = 4096


def compute_regression_metrics(
    rows: DataFrame, label: str, predicted: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_rows``, ``r2``, ``neg_mse`` and ``neg_mape``.

    Rows with a missing label or prediction are ignored. This is a single aggregation, so it also
    works on a streaming DataFrame.
    """
    y_true = as_double(label)
    y_pred = as_double(predicted)
    return (
        rows.filter(y_true.isNotNull() & y_pred.isNotNull())
        .groupBy(*map(column, by))
        .agg(
            F.count("*").alias("n_rows"),
            scores.r2(y_true, y_pred).alias("r2"),
            scores.neg_mse(y_true, y_pred).alias("neg_mse"),
            scores.neg_mape(y_true, y_pred).alias("neg_mape"),
        )
    )


def compute_classification_metrics(
    rows: DataFrame, label: str, score: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute confusion counts, ``f1`` and ``auc_labels`` from the thresholded ``score``."""
    y_true = column(label)
    y_pred = scores.decision(column(score))
    counts = scores.confusion_counts(y_true, y_pred)
    return (
        _filter_valid_scores(rows, label, score)
        .groupBy(*map(column, by))
        .agg(
            *(count.alias(name) for name, count in counts.items()),
            scores.f1(y_true, y_pred).alias("f1"),
            scores.auc_labels(y_true, y_pred).alias("auc_labels"),
        )
    )


def average_fold_metrics(
    fold_metrics_df: DataFrame,
    names: Mapping[str, str],
    places: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``n_folds`` and the unweighted mean of each metric, rounded half to even.

    ``names`` maps each output column name to the metric column it averages.
    """
    means = [
        bround(avg(column(source)), places).alias(name)
        for name, source in names.items()
    ]
    return fold_metrics_df.groupBy(*map(column, by)).agg(
        F.count("*").cast("int").alias("n_folds"), *means
    )


def roc_auc(
    rows: DataFrame,
    label: str,
    score: str,
    by: Sequence[str] = (),
    ranges: RangeBoundaries | None = None,
) -> DataFrame:
    """Compute ``n_positive``, ``n_negative`` and the exact ``roc_auc`` (null if a class is absent).

    The AUC is the fraction of positive-negative pairs that the score ranks correctly, with ties
    counting as one half. Pairs are counted without being generated. Pass precomputed score
    ``ranges`` if ``rows`` is expensive to scan.
    """
    return roc_auc_of_counts(_to_class_counts(rows, label, score, by), by, ranges)


def roc_auc_of_counts(
    counts: DataFrame, by: Sequence[str] = (), ranges: RangeBoundaries | None = None
) -> DataFrame:
    """Compute ``roc_auc`` from ``score``, ``n_positive`` and ``n_negative`` columns.

    Pairs are counted first within each score range and then across ranges, so no task sorts more
    than one range, even for the largest group. Without ``by``, Spark warns about an unpartitioned
    window; that window only processes one row per range.
    """
    ranges = ranges or RangeBoundaries.of(counts, "score")
    per_score_df = ranges.assign(
        _aggregate_score_blocks(counts, by, col("score")), "score"
    )
    return _finish(
        _merge_score_blocks(_merge_score_blocks(per_score_df, [*by, RANGE_COL]), by), by
    )


def estimate_roc_auc(
    rows: DataFrame, label: str, score: str, by: Sequence[str], tolerance: float = 0.001
) -> DataFrame:
    """Estimate ``roc_auc`` to within ``tolerance`` using a score histogram instead of ranks.

    Only untied pairs in the same bucket contribute error, which gives each group a hard error
    bound. If that bound exceeds the tolerance, the dense buckets are split in another scan. A group
    has at most ``1 / (2 * tolerance)`` of those, and input rows are never materialized or sorted.
    """
    if tolerance <= 0:
        raise ValueError("the tolerance must be positive; roc_auc is exact")
    counts = _to_class_counts(rows, label, score, by).withColumn(
        _BUCKET_COL, log_bin_id(col("score"))
    )
    group_window = Window.partitionBy(*map(column, by))
    positives, negatives = (
        F.sum(name).over(group_window) for name in ("n_positive", "n_negative")
    )
    needs_split = (
        (F.sum("doubt").over(group_window) > tolerance * positives * negatives)
        & (col("n_positive") > 2 * tolerance * positives)
        & (col("doubt") > 0)
    )
    buckets_df = _aggregate_score_blocks(counts, by, col(_BUCKET_COL))
    while True:
        buckets_df = materialize(buckets_df.withColumn("_heavy", needs_split))
        bounds = (
            col("score").alias("_lowest"),
            "_highest",
            col("_block").alias(_BUCKET_COL),
        )
        dense_df = buckets_df.filter("_heavy").select(*map(column, by), *bounds)
        if dense_df.isEmpty():
            return _finish(_merge_score_blocks(buckets_df, by), by)
        counts = lookup_join(
            counts, dense_df, [*by, _BUCKET_COL], spread_by=["score"], match_nulls=True
        )
        sub_bucket = expr(
            f"floor((score - _lowest) / (_highest - _lowest) * {_NUM_SUB_BUCKETS})"
        )
        bucket_key = struct(col("_lowest").alias("parent"), sub_bucket.alias("part"))
        counts = counts.withColumn(_BUCKET_COL, bucket_key).drop("_lowest", "_highest")
        resolved_df = buckets_df.filter("NOT _heavy").drop("_block", "_heavy")
        buckets_df = _aggregate_score_blocks(counts, by, col(_BUCKET_COL)).unionByName(
            resolved_df, allowMissingColumns=True
        )


def find_best_cutoffs(
    rows: DataFrame,
    label: str,
    score: str,
    by: Sequence[str],
    ranges: RangeBoundaries | None = None,
) -> DataFrame:
    """Find the ``cutoff`` that maximizes ``f1`` per group, predicting 1 for ``score >= cutoff``.

    Every distinct score is evaluated, and ties are broken by the largest cutoff. Confusion counts
    are reported at that cutoff, and ``default_f1`` is the F1 at a threshold of 0.5.
    """
    counts = _to_class_counts(rows, label, score, by)
    class_counts = {"positive": col("n_positive"), "negative": col("n_negative")}
    cumulative_df = add_running_totals(
        _aggregate_score_blocks(counts, by, col("score")),
        ["score"],
        {"_sums": by},
        before=class_counts,
        overall={f"all_{name}": count for name, count in class_counts.items()},
        ranges=ranges or RangeBoundaries.of(counts, "score"),
    )
    fn = col("_sums.positive")
    tn = col("_sums.negative")
    tp = col("_sums.all_positive") - fn
    fp = col("_sums.all_negative") - tn
    f1 = 2 * tp / (2 * tp + fp + fn)
    fields = {"cutoff": col("score"), "tp": tp, "fp": fp, "fn": fn, "tn": tn, "f1": f1}
    cutoff_metrics = struct(*(value.alias(name) for name, value in fields.items()))
    default_f1 = min_by(f1, when(scores.decision(col("score")) == 1, col("score")))
    best_df = cumulative_df.groupBy(*map(column, by)).agg(
        max_by(cutoff_metrics, struct(f1, "score")).alias("best"),
        coalesce(default_f1, lit(0.0)).alias("default_f1"),
    )
    return best_df.select(*map(column, by), "best.*", "default_f1")


def _filter_valid_scores(rows: DataFrame, label: str, score: str) -> DataFrame:
    return rows.filter(column(label).isin(0, 1) & as_double(score).isNotNull())


def _to_class_counts(
    rows: DataFrame, label: str, score: str, by: Sequence[str]
) -> DataFrame:
    positive = column(label).cast("int")
    return _filter_valid_scores(rows, label, score).select(
        *map(column, by),
        column(score).cast("double").alias("score"),
        positive.alias("n_positive"),
        (1 - positive).alias("n_negative"),
    )


def _count_pairs() -> Column:
    # Cast to double because the product of two large counts overflows a 64-bit integer.
    return col("n_positive").cast("double") * col("n_negative")


def _aggregate_score_blocks(
    counts: DataFrame, by: Sequence[str], block: Column
) -> DataFrame:
    """Aggregate class counts into one row per group and score block.

    Pairs within a block count as ties; ``doubt`` is an upper bound on the resulting error.
    """
    blocks_df = counts.groupBy(*map(column, by), block.alias("_block")).agg(
        F.sum("n_positive").alias("n_positive"),
        F.sum("n_negative").alias("n_negative"),
        F.min("score").alias("score"),
        F.max("score").alias("_highest"),
    )
    error_bound = when(col("score") < col("_highest"), _count_pairs() / 2).otherwise(
        0.0
    )
    return blocks_df.withColumns({"wins": _count_pairs() / 2, "doubt": error_bound})


def _merge_score_blocks(blocks_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge each group's score blocks, adding cross-block concordant pairs to ``wins``."""
    keys = [column(name) for name in by]
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("score")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    negatives_below = coalesce(F.sum("n_negative").over(preceding_window), lit(0))
    return (
        blocks_df.withColumn(
            "wins", col("wins") + col("n_positive").cast("double") * negatives_below
        )
        .groupBy(*keys)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("n_positive", "n_negative", "wins", "doubt")
            ),
            F.min("score").alias("score"),
        )
    )


def _finish(merged_df: DataFrame, by: Sequence[str]) -> DataFrame:
    auc = try_divide("wins", _count_pairs()).alias("roc_auc")
    return merged_df.select(*map(column, by), "n_positive", "n_negative", auc)
